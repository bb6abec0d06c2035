"""DuckDB reference SQL for the final output of streaming queries with no batch equivalent."""

from sectorsift.queries.cleaning_sql import (
    filter_long_labelled,
    scrubbed,
    without_stopwords,
)

HOURLY_COVERAGE = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, count(*) AS n_fetches,
       count(html) FILTER (status IN (200, 304)) AS n_pages,
       100 * n_pages / n_fetches AS scraped_pct
FROM (SELECT DISTINCT * FROM fetches)
GROUP BY hour_start
"""

CONTENT_WORDS = f"""
SELECT row_no, entity_id, code, text FROM {without_stopwords(filter_long_labelled(scrubbed("corpus")))}
"""
