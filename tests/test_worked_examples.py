"""Tests for evaluation and labelling on small datasets with hand-computed results."""

import math
from datetime import UTC, datetime

import pytest

from sectorsift.queries import evaluation, labels
from tests.support import assert_rows_equal, write_rows

# Run 1 is hierarchical. Runs 2 and 3 are flat, with scores for the classes 1110, 47110 and 47190.
PREDICTIONS = [
    (1, "test", "47110", "47110", None),
    (1, "test", "47110", "47190", None),
    (1, "test", "47110", "01110", None),
    (1, "test", "01110", "", None),
    (1, "test", None, "62010", None),
    (2, "test", "1110", None, [0.5, 0.5, 0.1]),
    (2, "test", "47110", None, [9.0, None, math.nan]),
    (2, "validation", "47110", None, [None, 0.2]),
    (2, "test", "47110", None, []),
    (2, "test", "47110", None, [0.0, 0.0, 0.0, 1.0]),
    (3, "test", "47190", None, [0.0, 0.0, 1.0]),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    numbered_rows = [(n, run, 7, *rest) for n, (run, *rest) in enumerate(PREDICTIONS)]
    write_rows(path, "predictions", numbered_rows)
    write_rows(
        path,
        "term_lists",
        [("label", *e) for e in enumerate(["1110", "47110", "47190"])],
    )
    return str(path)


def test_confusion_matrix(spark, folder):
    counts = {("4", "4"): 2, ("4", "0"): 1, ("0", ""): 1}
    roots = ["", "0", "4"]
    expected = [
        (1, actual, predicted, counts.get((actual, predicted), 0))
        for actual in roots
        for predicted in roots
    ]
    assert_rows_equal(evaluation.confusion_matrix(spark, folder), expected)


def test_class_report(spark, folder):
    expected = [
        (1, "", 0, 1, 0, 0.0, None),
        (1, "01110", 1, 1, 0, 0.0, ""),
        (1, "47110", 3, 1, 1, 0.5, "01110"),
        (1, "47190", 0, 1, 0, 0.0, None),
    ]
    assert_rows_equal(evaluation.class_report(spark, folder), expected)


def test_argmax_label(spark, folder):
    expected = [
        (5, 2, 0, "01110"),
        (6, 2, 2, "47190"),
        (7, 2, 1, "47110"),
        (8, 2, None, None),
        (9, 2, 3, None),
        (10, 3, 2, "47190"),
    ]
    assert_rows_equal(evaluation.argmax_label(spark, folder), expected)


def test_score_metrics(spark, folder):
    expected = [(2, "test", depth, 2, 1.0, 1.0) for depth in (1, 2, 3)]
    expected += [(2, "test", depth, 2, 0.5, 0.5) for depth in (4, 5)]
    for run_split in [(2, "validation"), (3, "test")]:
        expected += [(*run_split, depth, 1, 1.0, 1.0) for depth in range(1, 6)]
    assert_rows_equal(evaluation.score_metrics(spark, folder), expected)


def test_run_ranking(spark, folder):
    shallow_ranking = [(1, 4, 0.5, 3), (2, 2, 1.0, 1), (3, 1, 1.0, 1)]
    deep_ranking = [(1, 4, 0.25, 3), (2, 2, 0.5, 2), (3, 1, 1.0, 1)]
    expected = [
        (depth, *run)
        for depth in range(1, 6)
        for run in (shallow_ranking if depth < 4 else deep_ranking)
    ]
    assert_rows_equal(evaluation.run_ranking(spark, folder), expected)


def test_attach_labels(spark, tmp_path):
    earlier_ts = datetime(2020, 1, 1, tzinfo=UTC)
    later_ts = datetime(2021, 1, 1, tzinfo=UTC)
    register = [
        (1, "47110", earlier_ts),
        (1, "1110", later_ts),
        (2, "9", later_ts),
        (2, "", later_ts),
    ]
    register += [
        (3, "62010", earlier_ts),
        (3, None, later_ts),
        (3, "01110", None),
        (4, None, later_ts),
    ]
    write_rows(tmp_path, "company_codes", register * 2)
    write_rows(tmp_path, "harvest", [(n, max(n, 1), 0, None) for n in range(6)])
    codes = ["1110", "1110", "", "62010", None, None]
    expected = [(n, max(n, 1), code) for n, code in enumerate(codes)]
    assert_rows_equal(labels.attach_labels(spark, str(tmp_path)), expected)
