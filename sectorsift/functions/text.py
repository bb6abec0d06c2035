"""Text normalisation and tokenisation. All expressions run in the JVM and propagate nulls."""

import json
import string
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class bodies. Java's built-in \s and \w match ASCII only.
_SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
_WORD = r"\w\p{L}\p{N}"

# ASCII punctuation, and the quotes and symbols that are common on company pages.
PUNCTUATION = string.punctuation + "©°”“‘’€¬±¹£«®"

# Common Dutch suffixes mapped to their replacements.
DUTCH_SUFFIXES = {
    "heden": "heid",
    "heid": "",
    "ingen": "",
    "ing": "",
    "lijk": "",
    "baar": "",
    "end": "",
    "ig": "",
    "en": "",
    "e": "",
    "s": "",
}


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _string_array(values: Sequence[str]) -> Column:
    """Build an array literal, passing it to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas inside ``func`` reference it."""
    return F.transform(F.array(value), func)[0]


def words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return _extract_matches(text, f"[^{_SPACE}]+")


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words."""
    return F.array_size(words(text))


def tokens(text: Column) -> Column:
    """Tokenise into runs of letters, numbers and underscores, plus each other visible character."""
    return _extract_matches(text, f"[{_WORD}]+|[^{_SPACE}]")


def terms(text: Column) -> Column:
    """Return the lower-cased runs of two or more letters, numbers or underscores."""
    return _extract_matches(F.lower(text), f"[{_WORD}]{{2,}}+")


def prepare_term_text(text: Column) -> Column:
    """Lower-case text and replace non-ASCII delimiters with spaces, preserving its ``terms``."""
    return F.regexp_replace(F.lower(text), rf"[^\x00-\x7f{_WORD}]", " ")


def remove_digits(text: Column) -> Column:
    """Remove all Unicode decimal digits, including those inside words."""
    return F.regexp_replace(text, r"\p{Nd}+", "")


def remove_punctuation(text: Column, characters: str = PUNCTUATION) -> Column:
    """Remove ``characters`` without leaving a space, so that "e-mail" becomes "email"."""
    escaped = "".join(rf"\x{{{ord(character):x}}}" for character in characters)
    return F.regexp_replace(text, f"[{escaped}]+", "")


def normalise(text: Column) -> Column:
    """Lower-case the text, then remove digits and punctuation."""
    return remove_punctuation(remove_digits(F.lower(text)))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of two or more whitespace characters with one space."""
    return F.regexp_replace(text, f"[{_SPACE}]{{2,}}+", " ")


def remove_noise(text: Column) -> Column:
    """Normalise whitespace to single spaces and drop single ASCII letters between them.

    Matches do not overlap on a space, so "aa b c d ee" becomes "aa c ee".
    """
    normalised = F.regexp_replace(text, f"[{_SPACE}](?:[{_SPACE}]++|(?<! ))", " ")
    return F.regexp_replace(normalised, " [a-zA-Z] ", " ")


def remove_terms(text: Column, unwanted: Sequence[str]) -> Column:
    """Replace " term " with a space, in one left-to-right pass per entry of ``unwanted``.

    Terms are matched literally and need a plain space on both sides. A term can only match if the
    text contains its first word, so prefiltering on first words skips nearly all passes.
    """
    if not unwanted:
        return text
    term_array = _string_array(unwanted)
    first_words = _string_array(sorted({term.partition(" ")[0] for term in unwanted}))
    space = F.lit(" ")

    def remove_term(acc: Column, term: Column) -> Column:
        return F.replace(acc, F.concat(space, term, space), space)

    def find_candidates(matched_words: Column) -> Column:
        return F.filter(
            term_array,
            lambda t: F.array_contains(matched_words, F.substring_index(t, " ", 1)),
        )

    def remove_candidates(input_text: Column) -> Column:
        matched_words = F.array_intersect(F.split(input_text, " "), first_words)
        return F.aggregate(
            _evaluate_once(matched_words, find_candidates), input_text, remove_term
        )

    return _evaluate_once(text, remove_candidates)


def remove_stopwords(text: Column, stopwords: Collection[str]) -> Column:
    """Drop ``tokens`` whose lower-case form is a stop word, and join the rest with spaces."""
    filtered_tokens = F.filter(
        tokens(text), lambda token: ~F.lower(token).isin(sorted(set(stopwords)))
    )
    return F.array_join(filtered_tokens, " ")


def lower_tokens(text: Column) -> Column:
    """Return the lower-cased ``tokens``."""
    return F.transform(tokens(text), lambda token: F.lower(token))


def stem_token(
    token: Column, endings: Mapping[str, str] = DUTCH_SUFFIXES, min_stem: int = 3
) -> Column:
    """Replace the longest matching suffix that leaves at least ``min_stem`` characters."""
    result = token
    for suffix in sorted(endings, key=len):
        stem_length = F.length(token) - len(suffix)
        replaced = F.concat(F.left(token, stem_length), F.lit(endings[suffix]))
        result = F.when(
            token.endswith(suffix) & (stem_length >= min_stem), replaced
        ).otherwise(result)
    return result


def stem(
    text: Column, endings: Mapping[str, str] = DUTCH_SUFFIXES, min_stem: int = 3
) -> Column:
    """Lower-case each token, apply ``stem_token`` and join the stems with spaces."""
    stems = F.transform(
        lower_tokens(text), lambda token: stem_token(token, endings, min_stem)
    )
    return F.array_join(stems, " ")


def fingerprint(text: Column) -> Column:
    """Return the lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text, 256)
