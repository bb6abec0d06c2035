"""DuckDB reference SQL for the expected query results, materialising every word window."""

UNREPEATED_WORDS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS spelled FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(spelled) = 13
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY spelled)
), removed AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_LOWER_WORDS = r"""
regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)
"""

BENCHMARK_HITS = f"""
WITH texts AS (
    SELECT doc_id, {_LOWER_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_LOWER_WORDS} AS words, least(len(words), 13) AS n
    FROM benchmark
), item_windows AS (
    SELECT item_id, n,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
            AS spelled
    FROM items WHERE n > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS onward FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS place
    FROM windows JOIN item_windows ON word = split_part(spelled, ' ', 1)
    WHERE starts_with(onward || ' ', spelled || ' ')
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
