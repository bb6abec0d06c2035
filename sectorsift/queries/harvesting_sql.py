"""DuckDB reference SQL for the harvesting queries that need no HTML parsing."""

URL_LIST = "SELECT line_no, entity_id, nullif(url, '') AS url FROM company_urls"

BATCHED_LINES = """
SELECT line_no, entity_id, rank // 10000 AS batch_id, (rank % 10000)::INT AS place
FROM (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS rank FROM company_urls)
"""

LATEST_FETCHES = """
SELECT url, fetch_id, fetched_at, status, CASE WHEN status IN (200, 304) THEN html END AS html
FROM fetches
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

CURRENT_PAGES = f"SELECT url, fetch_id, status, html FROM ({LATEST_FETCHES})"

HOME_PAGES = f"""
WITH parts AS (
    SELECT *, regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)', ['scheme', 'host']) AS p
    FROM company_urls
), lines AS (
    SELECT line_no, entity_id, lower(nullif(p.scheme, '')) || '://' || p.host || '/' AS origin
    FROM parts
)
SELECT lines.*, status, html FROM lines LEFT JOIN ({LATEST_FETCHES}) ON url = origin
"""

MERGED_PAGES = """
SELECT row_no, entity_id, batch_id,
       arg_max(html, row_no) FILTER (html IS NOT NULL) OVER company AS html,
       max(row_no) FILTER (html IS NOT NULL) OVER company AS source_row_no
FROM harvest
WINDOW company AS (PARTITION BY batch_id, entity_id)
"""
