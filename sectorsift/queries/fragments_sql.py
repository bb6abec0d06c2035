"""Shared DuckDB expressions and subqueries for the reference SQL."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
WORD_CHARS = r"\p{L}\p{N}_"


def lower(text: str) -> str:
    """Lowercase with full Unicode case mapping; DuckDB mishandles dotted İ and final sigma."""
    sigma_expr = rf"regexp_replace({text}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def words(text: str) -> str:
    """Split text on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def tokens(text: str) -> str:
    """Tokenise text into words and punctuation marks."""
    return f"regexp_extract_all({text}, '[{WORD_CHARS}]+|[^{WHITESPACE_CHARS}]')"


def terms(text: str) -> str:
    """Extract lowercase TF-IDF terms of at least two word characters."""
    return f"regexp_extract_all({lower(text)}, '[{WORD_CHARS}]{{2,}}')"


def repaired(code: str) -> str:
    """Left-pad any four-character code with a zero."""
    return f"CASE WHEN length({code}) = 4 THEN '0' || {code} ELSE {code} END"


def zero_pad_digits(code: str) -> str:
    """Left-pad a code with a zero if it consists of exactly four digits."""
    return f"CASE WHEN regexp_full_match({code}, '[0-9]{{4}}') THEN '0' || {code} ELSE {code} END"


def usable(table: str = "corpus") -> str:
    """Select rows whose zero-padded code starts with a digit, and add that digit as ``root``."""
    return f"""(
        SELECT *, code[1] AS root
        FROM (SELECT * REPLACE ({repaired("code")} AS code) FROM {table})
        WHERE regexp_matches(code, '^[0-9]')
    )"""
