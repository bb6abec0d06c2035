"""DuckDB reference SQL for the cleaning queries that do not require HTML parsing.

Each step takes a SQL table expression and returns a subquery with the text column transformed.
"""

from sectorsift.queries.duplicates_sql import OWNERS_CORPUS, UNSHARED_CORPUS
from sectorsift.queries.fragments_sql import WHITESPACE_CHARS, lower, tokens, words


def _rewrite(table: str, text_expr: str) -> str:
    return f"(SELECT * REPLACE ({text_expr} AS text) FROM {table})"


def _rewrite_with(table: str, entries_query: str, text_expr: str) -> str:
    """Like ``_rewrite``, but expose the result of ``entries_query`` as the column ``entries``."""
    source = f"(SELECT *, ({entries_query}) AS entries FROM {table})"
    return f"(SELECT * EXCLUDE (entries) FROM {_rewrite(source, text_expr)})"


def _join_with_spaces(array_expr: str) -> str:
    return f"CASE WHEN text IS NOT NULL THEN coalesce(array_to_string({array_expr}, ' '), '') END"


def normalised(table: str) -> str:
    """Lowercase the text and remove digits and punctuation."""
    strip_pattern = r"[\p{Nd}[:punct:]©°”“‘’€¬±¹£«®]"
    return _rewrite(
        table, f"regexp_replace({lower('text')}, '{strip_pattern}', '', 'g')"
    )


def without_boilerplate(table: str) -> str:
    """Remove each cookie, copyright and script term in turn."""
    terms_query = """
        SELECT list(' ' || term || ' ' ORDER BY list_name, pos)
        FROM term_lists WHERE list_name IN ('cookie', 'copyright', 'script')
    """
    replace_expr = "list_reduce(list_prepend(text, entries), lambda t, term: replace(t, term, ' '))"
    return _rewrite_with(table, terms_query, replace_expr)


def without_noise(table: str) -> str:
    """Remove single-letter tokens, then collapse whitespace."""
    without_single_letters = f"regexp_replace(text, '[{WHITESPACE_CHARS}]+[a-zA-Z][{WHITESPACE_CHARS}]+', ' ', 'g')"
    return _rewrite(
        table,
        f"regexp_replace({without_single_letters}, '[{WHITESPACE_CHARS}]+', ' ', 'g')",
    )


def filter_long_labelled(table: str) -> str:
    """Keep the labelled rows that have at least 20 words."""
    return f"(FROM {table} WHERE code IS NOT NULL AND len({words('text')}) >= 20)"


def scrubbed(table: str) -> str:
    """Normalise the text, then remove boilerplate and noise."""
    return without_noise(without_boilerplate(normalised(table)))


def without_stopwords(table: str) -> str:
    """Remove stop words."""
    stopwords_query = (
        "SELECT coalesce(list(term), []) FROM term_lists WHERE list_name = 'stop'"
    )
    filtered_tokens = (
        f"[t FOR t IN {tokens('text')} IF NOT list_contains(entries, {lower('t')})]"
    )
    return _rewrite_with(table, stopwords_query, _join_with_spaces(filtered_tokens))


_SUFFIX_PATTERN = "^(.{3,}?)(?:heid|ingen|ing|lijk|baar|end|ig|en|e|s)$"
_STEM = rf"""
CASE WHEN t LIKE '%___heden' THEN t[:-6] || 'heid' ELSE regexp_replace(t, '{_SUFFIX_PATTERN}', '\1') END
"""
_LOWER_TOKENS = f"[{lower('w')} FOR w IN {tokens('text')}]"


def _stemmed(table: str) -> str:
    return _rewrite(table, _join_with_spaces(f"[{_STEM} FOR t IN {_LOWER_TOKENS}]"))


def _lemmatised(table: str) -> str:
    lemmas_query = f"""
        SELECT list(coalesce((SELECT min(lemma) FROM lexicon WHERE form = t), t) ORDER BY pos)
        FROM unnest({tokens("text")}) WITH ORDINALITY AS pieces(t, pos)
    """
    return _rewrite_with(table, lemmas_query, _join_with_spaces("entries"))


def as_ngrams(table: str) -> str:
    """Convert the text to sorted, distinct character n-grams of length 3 to 6."""
    collapsed_text = (
        f"regexp_replace({lower('text')}, '[{WHITESPACE_CHARS}]{{2,}}', ' ', 'g')"
    )
    source = _rewrite(table, f"if(length(text) < 6, '', {collapsed_text})")
    # Splitting the text into length-n chunks from each of its first n offsets yields all n-grams.
    chunk_exprs = ", ".join(
        f"regexp_extract_all(text[{start}:], '(?s).{{{size}}}')"
        for size in range(3, 7)
        for start in range(1, size + 1)
    )
    ngrams = f"[replace(g, ' ', '_') FOR g IN list_sort(list_distinct(flatten([{chunk_exprs}])))]"
    return _rewrite(source, _join_with_spaces(ngrams))


_NGRAM_SUMMARY = (
    "len(regexp_extract_all(text, '[^ ]+')) AS n_grams, sha256(text) AS text_sha256"
)

NORMALISED_TEXTS = f"SELECT row_no, text FROM {normalised('corpus')}"
TEXTS_WITHOUT_BOILERPLATE = f"SELECT row_no, text FROM {without_boilerplate('corpus')}"
TEXTS_WITHOUT_NOISE = f"SELECT row_no, text FROM {without_noise('corpus')}"
TEXTS_WITHOUT_STOPWORDS = f"SELECT row_no, text FROM {without_stopwords('corpus')}"
STEMMED_TEXTS = f"SELECT row_no, text FROM {_stemmed('corpus')}"
LEMMATISED_TEXTS = f"SELECT row_no, text FROM {_lemmatised('corpus')}"
NGRAM_FINGERPRINTS = f"SELECT row_no, {_NGRAM_SUMMARY} FROM {as_ngrams('corpus')}"

TEXTS_STEMMED_BY_TABLE = f"""
WITH stems AS (
    SELECT {lower("form")} AS t, min({lower("lemma")}) AS stem FROM lexicon GROUP BY 1
), forms AS (
    SELECT row_no, unnest(pieces) AS t, generate_subscripts(pieces, 1) AS pos
    FROM (SELECT row_no, {_LOWER_TOKENS} AS pieces FROM corpus)
), stemmed AS (
    SELECT row_no, string_agg(coalesce(stem, {_STEM}), ' ' ORDER BY pos) AS joined, count(stem) AS n
    FROM forms LEFT JOIN stems USING (t) GROUP BY row_no
)
SELECT row_no, coalesce(joined, text[:0]) AS text, coalesce(n, 0)::INT AS n_listed
FROM corpus LEFT JOIN stemmed USING (row_no)
"""

NGRAM_CORPUS = f"""
SELECT row_no, entity_id, code, {_NGRAM_SUMMARY} FROM {as_ngrams(without_noise("corpus"))}
"""

TOKENS = f"""
SELECT row_no, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS token
FROM (SELECT row_no, {tokens("text")} AS pieces FROM corpus)
"""

LONG_LABELLED_ROWS = f"""
SELECT row_no, entity_id, code, len({words("text")})::INT AS n_words FROM {filter_long_labelled("corpus")}
"""

REMOVALS_BY_BATCH = f"""
WITH fates AS (
    SELECT batch_id,
           CASE WHEN row_no NOT IN (SELECT row_no FROM {OWNERS_CORPUS}) THEN 'duplicate'
                WHEN code IS NULL THEN 'unlabelled'
                WHEN len({words("text")}) >= 20 THEN 'kept'
                ELSE 'short' END AS fate
    FROM {scrubbed("corpus")}
)
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (fate = 'duplicate') AS n_duplicate,
       count(*) FILTER (fate = 'unlabelled') AS n_unlabelled,
       count(*) FILTER (fate = 'short') AS n_short,
       count(*) FILTER (fate = 'kept') AS n_kept
FROM fates
GROUP BY batch_id
"""

VARIANT_FINGERPRINTS = f"""
WITH plain AS MATERIALIZED (FROM {filter_long_labelled(scrubbed("corpus"))}),
owned AS MATERIALIZED (FROM plain SEMI JOIN {OWNERS_CORPUS} USING (row_no)),
content AS MATERIALIZED (FROM {without_stopwords("owned")})
SELECT variant_id, row_no, entity_id, code, sha256(text) AS text_sha256 FROM (
    SELECT 1 AS variant_id, * FROM content
    UNION ALL SELECT 2, * FROM owned
    UNION ALL SELECT 3, * FROM plain SEMI JOIN {UNSHARED_CORPUS} USING (row_no)
    UNION ALL SELECT 4, * FROM plain
    UNION ALL SELECT 5, * FROM {_lemmatised("owned")}
    UNION ALL SELECT 6, * FROM {_stemmed("owned")}
    UNION ALL SELECT 7, * FROM {_stemmed("content")}
    UNION ALL SELECT 8, * FROM {_lemmatised("content")}
    UNION ALL SELECT 9, * FROM {as_ngrams("owned")}
)
"""
