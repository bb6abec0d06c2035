"""DuckDB reference SQL for the deduplication queries."""

from sectorsift.queries.fragments_sql import usable

_MEMBERS = """(
    SELECT *,
           count(*) OVER page AS group_size,
           row_number() OVER (page ORDER BY row_no) AS member_no,
           EXISTS (FROM id_lists l WHERE l.entity_id = c.entity_id AND list_name = 'bad') AS bad,
           EXISTS (FROM id_lists l WHERE l.entity_id = c.entity_id AND list_name = 'preferred')
               AS preferred
    FROM corpus c
    WHERE text IS NOT NULL
    WINDOW page AS (PARTITION BY text)
)"""

_OWNERSHIP_DECISIONS = f"""(
    SELECT row_no, entity_id,
           CASE WHEN bool_or(bad) OVER page THEN 'bad'
                WHEN bool_or(preferred) OVER page THEN 'preferred'
                WHEN group_size >= 10 THEN 'large'
                WHEN group_size >= 2 THEN 'small'
                ELSE 'single' END AS rule,
           CASE rule WHEN 'bad' THEN true
                     WHEN 'preferred' THEN row_no <> min(row_no) FILTER (preferred) OVER page
                     WHEN 'large' THEN member_no > 2
                     WHEN 'small' THEN entity_id <> min(entity_id) OVER page
                     ELSE false END AS marked
    FROM {_MEMBERS}
    WINDOW page AS (PARTITION BY text)
)"""

OWNERS_CORPUS = f"(FROM corpus ANTI JOIN (FROM {_OWNERSHIP_DECISIONS} WHERE marked) USING (entity_id))"

UNSHARED_CORPUS = f"""(
    FROM corpus ANTI JOIN (FROM {_MEMBERS} WHERE group_size > 1) USING (entity_id)
)"""

GROUP_MEMBERS = f"""
SELECT row_no, entity_id, sha256(text) AS text_hash, group_size, member_no FROM {_MEMBERS}
"""

LARGE_GROUPS = f"""
SELECT sha256(text) AS text_hash, count(*) AS n_rows, count(DISTINCT entity_id) AS n_entities,
       count(DISTINCT code) AS n_codes, arg_min(entity_id, row_no) AS example_entity_id,
       bool_or(bad) AS has_bad, bool_or(preferred) AS has_preferred
FROM {_MEMBERS}
WHERE group_size >= 10
GROUP BY text
"""

UNSHARED_ROWS = f"SELECT row_no, entity_id, code FROM {UNSHARED_CORPUS}"

OWNERSHIP_RESULTS = f"""
SELECT row_no, entity_id, rule, row_no IN (SELECT row_no FROM {OWNERS_CORPUS}) AS kept
FROM corpus LEFT JOIN {_OWNERSHIP_DECISIONS} USING (row_no, entity_id)
"""

UNBLOCKED_ROWS = f"""
SELECT row_no, entity_id, code
FROM corpus
ANTI JOIN (FROM corpus SEMI JOIN (FROM {_MEMBERS} WHERE bad) USING (text)) USING (entity_id)
"""

POLICY_COMPARISON = f"""
WITH verdicts AS (
    SELECT *, 'none' AS policy, true AS kept FROM corpus
    UNION ALL SELECT *, 'heuristic', row_no IN (SELECT row_no FROM {OWNERS_CORPUS}) FROM corpus
    UNION ALL SELECT *, 'drop_all', row_no IN (SELECT row_no FROM {UNSHARED_CORPUS}) FROM corpus
)
SELECT policy, root, count(*) FILTER (kept) AS n_rows,
       count(DISTINCT entity_id) FILTER (kept) AS n_entities,
       count(DISTINCT code) FILTER (kept) AS n_codes, n_rows / count(*) AS kept_share
FROM {usable("verdicts")}
GROUP BY policy, root
"""
