"""Tests for PII detection. All names, numbers, addresses and keys are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sectorsift.llm import queries
from sectorsift.llm.label_model import Reliability, fit_label_model
from sectorsift.llm.personal_data import find_personal_data, fit_span_classifier, redact
from tests.llm.support import corpus, edge_case_docs, load_sample_docs, sha256, table
from tests.support import assert_rows_equal, executed_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
EXAMPLES_SCHEMA = (
    "example struct<votes array<int>, traits array<int>, label double>, count long"
)

PII_CASES = {
    "Write to jane.doe@gmail.com today.": "Write to [EMAIL] today.",
    "Mail jane [at] example [dot] org today.": "Mail [EMAIL] today.",
    "Call +1 (212) 555-0187 now.": "Call [PHONE] now.",
    "Call (212) 555-0187 now.": "Call [PHONE] now.",
    "Paid by card 4111 1111 1111 1111.": "Paid by card [CARD].",
    "Mistyped card 4111 1111 1111 1112.": "Mistyped card [CARD].",
    "Login from 2001:db8::8a2e:370:7334 seen.": "Login from [IP] seen.",
    "Use account BE68 5390 0754 7034 please.": "Use account [IBAN] please.",
    "Her SSN is 123-45-6789.": "Her SSN is [SSN].",
    'Set token = "a1b2c3d4e5f6a7b8c9d0e1f2" there.': 'Set token = "[SECRET]" there.',
    "She was born on 12/03/1984.": "She was born on [BIRTHDATE].",
    "He lives at 12 Maple Street, upstairs.": "He lives at [ADDRESS], upstairs.",
    "😀 Dear Maria Peeters, hello.": "😀 Dear [NAME], hello.",
    "\ufeffAsk Mr. Smith first.": "\ufeffAsk Mr. [NAME] first.",
}
NON_PII_TEXTS = [
    "It is under the General Public License, at Martin University.",
    "Get version 10.0.19041.1348 or order 4532 7788 1020 3041.",
    "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8, published 12/03/1984.",
    "In 1984 some 25 000 people sang Tralala Tralala Tralala.",
    "Fill in 000-00-0000 if unknown.",
]


def is_valid(kind: str, span: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", span)]
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in span.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_high_confidence_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_classifier(
        corpus(spark, enumerate([*PII_CASES, *NON_PII_TEXTS] * 5))
    )


def test_label_model_learns_reliabilities_without_labels(spark):
    rng, example_counts = random.Random(0), Counter()
    vote_rates = {
        "good": (0.9, 0.05),
        "fair": (0.6, 0.2),
        "against": (0.1, 0.7),
        "liar": (0.3, 0.5),
    }
    for _ in range(50_000):
        is_marked = rng.random() < 0.5
        is_negative = rng.random() < (0.27 if is_marked else 0.73)
        fired = (rng.random() < rates[is_negative] for rates in vote_rates.values())
        votes = tuple(2 * labeler + vote for labeler, vote in enumerate(fired))
        example_counts[votes, (0, 1) if is_marked else (0,)] += 1
    examples_df = table(
        spark,
        [((*example, None), n) for example, n in example_counts.items()],
        EXAMPLES_SCHEMA,
    )
    priors = dict.fromkeys(vote_rates, Reliability(0.6, 0.3)) | {
        "against": Reliability(0.3, 0.6)
    }
    label_model = fit_label_model(
        examples_df, priors, ["any", "marked"], tolerance=0.01
    )

    for name in ("good", "fair", "against"):
        assert label_model.reliabilities[name] == pytest.approx(
            vote_rates[name], abs=0.03
        )
    assert label_model.reliabilities["liar"].evidence() == [0, 0]
    assert label_model.weights == pytest.approx({"any": -1, "marked": 2}, abs=0.15)


def test_redacts_pii_without_false_positives(spark, model):
    expected = PII_CASES | {text: text for text in [*NON_PII_TEXTS, "", None]}
    result_df = find_personal_data(corpus(spark, enumerate(expected)), model)
    assert (
        dict(result_df.select("text", redact(F.col("text"), F.col("spans"))).collect())
        == expected
    )


def test_high_confidence_spans_equal_validated_regex_matches(spark, model):
    rng = random.Random(1)
    fragments = [
        *"1 25 007 256 . . . @ @ + - _ ( ) a b.c é 😀".split(),
        " ",
        "\n",
        "1.2.3.4",
    ]
    fragments += ["4111111111111111", "+32 475 12 34 56", "x@y.z"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "+378282246310005",
        "1.2.3." + "0" * 30 + "4",
        "9.1.2.3.999.1.2.3.4",
    ]
    for row in find_personal_data(corpus(spark, enumerate(texts)), model).collect():
        assert [
            span[:3] for span in row.spans if span.certain
        ] == find_high_confidence_spans(row.text)
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )


def test_overlapping_spans_are_fully_redacted(spark):
    spans = [("card", 1, 4), ("phone", 2, 7), ("ip", 3, 5)]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    df = table(spark, [("<123456>", spans)], schema)
    assert_rows_equal(
        df.select(redact(F.col("text"), F.col("spans"))), [("<[CARD][PHONE]>",)]
    )


def test_long_adversarial_texts_do_not_hang_or_overflow(spark, model):
    fragments = ["x", "7", "7 ", "0.", "+1", "a@", "a-", "Ab", "Ab ", "f:", "("]
    texts = [f"+1 @ [at] {fragment * 60_000}" for fragment in fragments]
    texts += ["a@b" + ".c" * 60_000, "a@b.cc " * 20_000]
    result_df = find_personal_data(
        corpus(spark, enumerate(texts)).repartition(8), model
    )
    n_high_confidence = F.size(F.filter("spans", lambda span: span["certain"]))
    expected = [0, 0, 0, 15_000, 0, 0, 0, 0, 0, 0, 0, 1, 20_000]
    assert_rows_equal(
        result_df.select("doc_id", n_high_confidence), enumerate(expected)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    untrained_model = fit_span_classifier(corpus(spark, []))
    result_df = find_personal_data(corpus(spark, edge_case_docs()), untrained_model)
    expected = [(doc_id, [], "extra") for doc_id, _ in edge_case_docs()]
    assert_rows_equal(result_df.select("doc_id", "spans", "score"), expected)
    assert result_df.limit(0).collect() == []


def test_query_keeps_all_high_confidence_spans_without_python_udfs(spark, sample_dir):
    result_df = queries.personal_data_spans(spark, sample_dir)
    expected = []
    reference_spans = {}
    for doc_id, text in load_sample_docs(sample_dir):
        spans = find_high_confidence_spans(text)
        reference_spans[doc_id] = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append((doc_id, *counts, sha256(",".join(reference_spans[doc_id]))))
    assert_rows_equal(result_df.drop("spans"), expected)

    extra_span_counts = Counter()
    for row in result_df.collect():
        spans = set(filter(None, row.spans.split(",")))
        assert spans >= set(reference_spans[row.doc_id])
        extra_span_counts.update(
            span.partition(":")[0] for span in spans - set(reference_spans[row.doc_id])
        )
    assert extra_span_counts["secret"] and not extra_span_counts["name"]
    assert not any(
        name in executed_plan(result_df) for name in ("Python", "Arrow", "RDD")
    )
