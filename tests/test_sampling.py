"""Samples and splits have exact sizes, are unbiased, and do not depend on the data layout."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from sectorsift.queries import labels
from tests.brute_force import is_usable_code, pad_code
from tests.support import assert_rows_equal, read_rows


def _read_codes(data_dir: str) -> dict[int, str]:
    return {
        r["row_no"]: r["code"]
        for r in read_rows(data_dir, "corpus")
        if r["code"] is not None
    }


@pytest.mark.slow_job
def test_cap_per_root_and_rebalancing_reports(spark, data_dir):
    codes = {
        row_no: pad_code(code)
        for row_no, code in _read_codes(data_dir).items()
        if is_usable_code(code)
    }
    root_counts = Counter(code[0] for code in codes.values())
    df = labels.cap_per_root(spark, data_dir)
    caps = (6660, 20)
    expected = [
        (cap, n, c[0], min(cap, root_counts[c[0]]))
        for cap in caps
        for n, c in codes.items()
    ]
    assert_rows_equal(df.drop("kept"), expected)

    sampled_rows = df.filter("kept").collect()
    assert Counter((row.cap, row.root) for row in sampled_rows) == {
        (c, r): n for c, _, r, n in expected
    }
    sampled_counts = Counter((row.cap, codes[row.row_no]) for row in sampled_rows)
    label_stats = [
        (cap, code, count, sampled_counts[cap, code], sampled_counts[cap, code] == 0)
        for cap in caps
        for code, count in Counter(codes.values()).items()
    ]
    assert_rows_equal(labels.lost_labels(spark, data_dir), label_stats)

    totals = defaultdict(lambda: np.zeros(5, int))
    for cap, code, n_before, n_after, is_lost in label_stats:
        totals[cap, code[0]] += n_before, n_after, 1, is_lost, is_lost * n_before
    expected_report = [(*key, *sums.tolist()) for key, sums in totals.items()]
    assert_rows_equal(labels.rebalancing_report(spark, data_dir), expected_report)


def test_cap_at_median(spark, data_dir):
    codes = _read_codes(data_dir)
    df = labels.cap_at_median(spark, data_dir)
    class_sizes = Counter(codes.values())
    cap = int(statistics.median(class_sizes.values()))
    assert_rows_equal(
        df.drop("kept"),
        [(n, c, cap, min(cap, class_sizes[c])) for n, c in codes.items()],
    )
    sampled_counts = df.filter("kept").groupBy("code").count()
    assert_rows_equal(
        sampled_counts, [(code, min(cap, size)) for code, size in class_sizes.items()]
    )


def test_train_test_split(spark, data_dir):
    codes = _read_codes(data_dir)
    df = labels.train_test_split(spark, data_dir)
    n_test = math.ceil(len(codes) / 5)
    assert_rows_equal(df.drop("split"), [(*row, n_test) for row in codes.items()])
    assert_rows_equal(
        df.groupBy("split").count(), [("test", n_test), ("train", len(codes) - n_test)]
    )
