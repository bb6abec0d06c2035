"""DuckDB reference SQL for the TF-IDF queries."""

from sectorsift.queries.cleaning_sql import (
    as_ngrams,
    filter_long_labelled,
    normalised,
    without_noise,
)
from sectorsift.queries.duplicates_sql import UNSHARED_CORPUS
from sectorsift.queries.fragments_sql import terms, usable


def term_frequencies(table: str) -> str:
    """Return a subquery with the term frequency ``tf`` for each row and term."""
    return f"""(
        SELECT row_no, term, count(*) AS tf
        FROM (SELECT row_no, unnest({terms("text")}) AS term FROM {table})
        GROUP BY ALL
    )"""


def _vocabulary(table: str) -> str:
    return f"""(
        SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term))::INT AS term_rank,
               sum(tf)::BIGINT AS total_count, count(*) AS doc_count
        FROM {term_frequencies(table)}
        GROUP BY term
        QUALIFY term_rank <= 50000
    )"""


def _tfidf_weights(fit_table: str, transform_table: str) -> str:
    return f"""(
        SELECT row_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_no)) AS weight
        FROM (
            SELECT row_no, term, (1 + ln(tf))
                   * (ln((1 + (SELECT count(*) FROM {fit_table})) / (1 + doc_count)) + 1) AS raw
            FROM {term_frequencies(transform_table)} JOIN {_vocabulary(fit_table)} USING (term)
        )
    )"""


TOP_TERMS = f"SELECT * FROM {_vocabulary('corpus')}"

TERM_WEIGHTS = f"SELECT * FROM {_tfidf_weights('corpus', 'corpus')}"

UNLABELLED_TERM_WEIGHTS = f"""
WITH labelled AS (FROM corpus WHERE code IS NOT NULL), others AS (FROM corpus WHERE code IS NULL)
SELECT * FROM {_tfidf_weights("labelled", "others")}
"""

NGRAM_WEIGHT_SUMMARY = f"""
WITH grams AS MATERIALIZED (FROM {as_ngrams("corpus")})
SELECT row_no, count(weight) AS n_terms, coalesce(sum(weight), 0) AS weight_sum,
       coalesce(max(weight), 0) AS max_weight
FROM corpus LEFT JOIN {_tfidf_weights("grams", "grams")} USING (row_no)
GROUP BY row_no
"""

TOP_TERMS_BY_GROUP = f"""
WITH cleaned AS MATERIALIZED (FROM {filter_long_labelled(without_noise(normalised(UNSHARED_CORPUS)))})
SELECT root,
       (row_number() OVER (PARTITION BY root ORDER BY round(sum(weight), 9) DESC, term))::INT
           AS term_rank,
       term, sum(weight) AS score
FROM {usable("cleaned")} JOIN {_tfidf_weights("cleaned", "cleaned")} USING (row_no)
GROUP BY root, term
QUALIFY term_rank <= 10
"""
