"""Small test corpora and reference implementations of the operators.

All texts here are synthetic.
"""

import hashlib
import itertools
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorsift.sources.tables import table_path
from tests.support import as_tuples, assert_rows_equal, read_rows

Doc = tuple[int | None, str | None]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_CONFLICTING_COLUMNS = (
    "variant row others spans kept count value shard draw group_size n_words score label a.b _ __"
).split()

# Two distinct words that collide under the library's fast hash.
HASH_COLLISION_PAIR = "$[u178-\\|_*4k_n7", "$@~.7-*)|z!7kjqj"


def random_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_docs() -> list[Doc]:
    """Return documents with null, blank and very long texts, null ids, and duplicate rows and ids."""
    shared_text = random_text(-1, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (9004, f"{random_text(-2, 60_000)} {'x' * 50_000} {shared_text}."),
        (9005, shared_text),
        (9005, shared_text),
        (9006, shared_text.upper()),
        (9007, f"É é 😀\0 {shared_text}\n"),
        (9007, random_text(-3, 30)),
        (None, shared_text),
        (None, None),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def corpus(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names may collide with an operator's."""
    docs_df = table(spark, docs, "doc_id long, text string")
    return docs_df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def load_sample_docs(data_dir: str) -> list[Doc]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, as_tuples(expected))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def near_duplicates(docs: Sequence[Doc], shingle_size: int) -> list[tuple]:
    """Compare all pairs and return each row's id, shingle count, component id and keep flag."""
    doc_words = [split_words(lower(text)) for _, text in docs]
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words)))) if words else set()
        for words in doc_words
    ]
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    valid_docs = [
        (doc[0], shingles)
        for doc, shingles in zip(docs, shingle_sets)
        if shingles and doc[0] is not None
    ]
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        valid_docs, 2
    ):
        n_shared = len(left_set & right_set)
        if (
            100 * n_shared >= 80 * (len(left_set) + len(right_set) - n_shared)
            and right_id not in components[left_id]
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def remove_duplicate_windows(docs: Sequence[Doc], window_size: int) -> list[list[str]]:
    """Return each row's words after removing windows that occur in a document with a smaller id."""
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in docs:
        for window in (
            windows(split_words(text), window_size) if doc_id is not None else ()
        ):
            doc_ids_by_window[window].add(doc_id)
    deduplicated = []
    for doc_id, text in docs:
        words, dropped_positions = split_words(text), set()
        for start, window in enumerate(windows(words, window_size)):
            if doc_id is not None and min(doc_ids_by_window[window]) < doc_id:
                dropped_positions.update(range(start, start + window_size))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in dropped_positions]
        )
    return deduplicated


def contamination(
    docs: Sequence[Doc], items: Sequence[Doc], window_size: int
) -> list[tuple]:
    """Return each row's id, word count, matched word count, matched item ids and contamination flag."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for window in windows(words, min(window_size, len(words))):
                item_ids_by_window[window].add(item_id)
    rows = []
    window_lengths = set(map(len, item_ids_by_window))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in window_lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_window[window] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids)),
                is_contaminated,
            )
        )
    return rows


def find_periodic_runs(
    words: Sequence[str], min_words: int = 6, min_periods: int = 4
) -> list[tuple]:
    """Find periodic runs by brute force and return each run's start, length and period."""
    period_by_run = {}
    word_ids = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_periods + 1):
        match_mask = np.r_[False, word_ids[period:] == word_ids[:-period], False]
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_periods * period):
                period_by_run.setdefault((start, end + period - start), period)
    return sorted(
        ((*run, period) for run, period in period_by_run.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words: Sequence[str], runs: Iterable[tuple]) -> list[str]:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def summarise_runs(doc_id: int | None, words: Sequence[str]) -> tuple:
    runs = find_periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        sha256(runs_csv),
        sha256(" ".join(collapse_runs(words, runs))),
    )
