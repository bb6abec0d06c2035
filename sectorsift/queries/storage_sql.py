"""DuckDB reference SQL for the table contents produced by the storage queries."""

from sectorsift.queries.evaluation_sql import PREFIX_SCORES

LIVE_AND_BACKUP = """
SELECT 'live' AS store, row_no, entity_id, batch_id, text, code FROM corpus
WHERE code IS NOT NULL OR batch_id < (SELECT max(batch_id) FROM corpus)
UNION ALL
SELECT 'backup', row_no, entity_id, batch_id, text, code FROM corpus
"""

UNLISTED_ROWS = """
SELECT row_no, entity_id, batch_id, text, code
FROM corpus ANTI JOIN (FROM id_lists WHERE list_name = 'bad') USING (entity_id)
"""

ACCUMULATED_RESULTS = f"""
SELECT run_id, depth, n_rows, accuracy,
       if(dense_rank() OVER (ORDER BY run_id DESC) <= 2, 2, 1) AS attempt
FROM ({PREFIX_SCORES})
"""
