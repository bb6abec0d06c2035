"""Tests for byte-level BPE, using tiktoken as the reference. All texts are synthetic."""

import base64
import hashlib
import random
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken

from sectorsift.llm import bpe, queries, tables
from sectorsift.llm.splitting import split_words
from sectorsift.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    encode_word,
    load_standard_vocabulary,
)
from tests.llm.support import (
    corpus,
    edge_case_docs,
    random_text,
    load_sample_docs,
    sha256,
    table,
)
from tests.support import assert_rows_equal, executed_plan, simulate_executor_loss


@pytest.fixture(scope="module")
def vocabulary(spark, tokenizer_dir):
    return load_standard_vocabulary(spark, str(tokenizer_dir))


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("block_bytes", [1, 2**25])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids, block_bytes
):
    rng = random.Random(0)
    characters = map(chr, range(0, sys.maxunicode, 7))
    assigned_chars = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    edge_case_fragments = [*"aab  \n\t\x1c\x85\u3000'1é", "'s", "'LL", "<|endoftext|>"]
    docs = [(i, "".join(rng.choices(edge_case_fragments, k=80))) for i in range(40)]
    docs += [
        (40, "a".join(assigned_chars)),
        *((i, random_text(i, 30_000, 5000)) for i in range(41, 48)),
    ]
    docs += edge_case_docs()
    encoded_df = bpe.encode(corpus(spark, docs).coalesce(2), vocabulary, block_bytes)
    decoded_df = bpe.decode(encoded_df, vocabulary)
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in docs
    ]
    assert_rows_equal(decoded_df, expected)
    simulate_executor_loss(spark)
    assert_rows_equal(decoded_df, expected)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+"])
def test_split_words_matches_regex_findall(pattern):
    rng = random.Random(1)
    fragments = [
        *"'''  \n\t\x00\x1c\x85\xa0\u3000strevmldS1²é語😀.",
        "'ll",
        "'re",
        "'ve",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 14)) for i in range(30_000)]
    texts += [
        None,
        "".join(chr(n) for n in range(sys.maxunicode + 1) if n >> 11 != 0x1B),
    ]
    expected = [
        [word.encode() for word in regex.findall(pattern, text or "")] for text in texts
    ]
    assert split_words(pa.array(texts)[5:], pattern).to_pylist() == expected[5:]


def test_split_words_is_zero_copy_for_standard_pattern():
    texts = pa.array(["it's  two", "words"])
    words = split_words(texts, SPLIT_PATTERN).values
    assert words.buffers()[2].address == texts.buffers()[2].address


def test_batch_encoding_matches_single_word_encoding(vocabulary):
    rng = random.Random(2)
    alphabets = b"a", b"ab ", b"theinrso", bytes(range(256))
    words = [
        bytes(rng.choices(alphabet, k=i % 40))
        for alphabet in alphabets
        for i in range(2000)
    ]
    expected = [encode_word(word, vocabulary.ranks.value) for word in words]
    assert vocabulary.encode_words(pa.array(words)[3:]).to_pylist() == expected[3:]


def test_texts_are_split_once_and_layouts_are_shuffled_once(
    spark, vocabulary, sample_dir
):
    docs_df = tables.load(spark, sample_dir, "documents")
    plan = executed_plan(bpe.encode(docs_df, vocabulary))
    assert plan.count("ReusedExchange") == 1 and plan.count("ShuffleQueryStage") == 3


def test_task_and_bucket_counts_scale_with_input_size(spark, vocabulary, expected_ids):
    docs = [(i, random_text(i, 400)[:1000].ljust(1000)) for i in range(26)]
    encoded_df = bpe.encode(corpus(spark, docs), vocabulary, task_bytes=100)
    assert_rows_equal(
        encoded_df, [(doc_id, expected_ids(text)) for doc_id, text in docs]
    )
    assert ", 260), REPARTITION_BY_NUM" in executed_plan(encoded_df)


def test_handles_all_empty_texts_and_empty_input(spark, vocabulary):
    assert_rows_equal(
        bpe.encode(corpus(spark, [(1, None), (2, "")]), vocabulary), [(1, []), (2, [])]
    )
    assert (
        bpe.decode(bpe.encode(corpus(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[64, 65], None, [64, None], [-1], [50_256], []]
    decoded_df = bpe.decode(
        table(spark, enumerate(token_id_lists), "n long, token_ids array<int>"),
        vocabulary,
    )
    assert_rows_equal(
        decoded_df.drop("token_ids"), enumerate([b"ab", None, None, None, None, b""])
    )


def test_vocabulary_must_cover_all_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary(spark, str(tmp_path / "ranks"))


def test_query_matches_tiktoken(spark, sample_dir, expected_ids):
    expected = []
    for doc_id, text in load_sample_docs(sample_dir):
        token_ids = expected_ids(text)
        digest = hashlib.sha256(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        ).hexdigest()
        expected.append((doc_id, len(token_ids), digest, sha256(text or "")))
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)
