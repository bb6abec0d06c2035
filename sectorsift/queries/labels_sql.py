"""DuckDB reference SQL for the label queries that involve no random sampling."""

from sectorsift.queries.fragments_sql import repaired, zero_pad_digits, usable

_LATEST_CODES = """
FROM company_codes
WHERE code IS NOT NULL
WINDOW newest_first AS (PARTITION BY entity_id ORDER BY recorded_at DESC NULLS LAST, code)
QUALIFY row_number() OVER newest_first = 1
"""

LABELLED_PAGES = f"""
SELECT row_no, entity_id, code FROM harvest LEFT JOIN ({_LATEST_CODES}) USING (entity_id)
"""

RELABELLED_CORPUS = f"""
SELECT row_no, entity_id, text, corpus.code AS previous_code, register.code
FROM corpus LEFT JOIN ({_LATEST_CODES}) AS register USING (entity_id)
"""

CODE_VALIDATION_RESULTS = f"""
SELECT row_no, {repaired("code")} AS repaired, {zero_pad_digits("code")} AS repaired_strict,
       CASE WHEN code IS NULL THEN 'missing'
            WHEN repaired LIKE 'X%' THEN 'placeholder'
            WHEN regexp_matches(repaired, '^[0-9]') THEN 'usable'
            ELSE 'invalid' END AS verdict
FROM corpus
"""

CLASS_DISTRIBUTION = f"""
WITH codes AS (SELECT {repaired("code")} AS code FROM corpus WHERE code IS NOT NULL)
SELECT level, prefix, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
       count(*) / (SELECT count(*) FROM codes) AS share
FROM (
    SELECT code, unnest(['total', 'root', 'second', 'code']) AS level,
           unnest(['', code[:1], code[:2], code]) AS prefix
    FROM codes
)
GROUP BY level, prefix
"""

_SIZE_AGGREGATES = "count(*) AS n_classes, min(n) AS smallest, max(n) AS largest, median(n)::DOUBLE AS median"

CLASS_SIZES = f"""
SELECT 'root' AS level, {_SIZE_AGGREGATES} FROM (SELECT count(*) AS n FROM {usable()} GROUP BY root)
UNION ALL
SELECT 'code', {_SIZE_AGGREGATES} FROM (SELECT count(*) AS n FROM corpus WHERE code IS NOT NULL GROUP BY code)
"""

LABEL_NUMBERS = """
SELECT row_no, code, (dense_rank() OVER (ORDER BY code) - 1)::INT AS label_id,
       (count(DISTINCT code) OVER ())::INT AS n_labels
FROM corpus
WHERE code IS NOT NULL
"""

_ROUTED = f"""(
    SELECT row_no, unnest([1, 2, 3]) AS level, unnest(['', code[:1], code[:2]]) AS node,
           unnest([code[1:1], code[2:2], code[3:]]) AS target
    FROM {usable()}
)"""

WEIGHTED_TARGETS = f"""
SELECT *, count(*) OVER whole / count(DISTINCT target) OVER whole / count(*) OVER part AS weight
FROM {_ROUTED}
WINDOW whole AS (PARTITION BY level, node), part AS (PARTITION BY level, node, target)
"""

NODE_SIZES = f"""
SELECT level, node, sum(n)::BIGINT AS n_rows, count(*) AS n_targets, min(n) AS smallest_class,
       count(*) > 1 AS trainable
FROM (SELECT level, node, target, count(*) AS n FROM {_ROUTED} GROUP BY ALL)
GROUP BY level, node
"""
