"""DuckDB reference SQL for the evaluation queries."""

from sectorsift.queries.fragments_sql import zero_pad_digits

_LABELLED_PREDICTIONS = (
    "(FROM predictions WHERE code IS NOT NULL AND predicted IS NOT NULL)"
)


def _slices(code: str) -> str:
    slice_bounds = ("1:1", "1:2", "1:3", "1:4", "1:5", "1:1", "2:2", "3:5")
    return f"unnest([{', '.join(f'{code}[{bounds}]' for bounds in slice_bounds)}])"


def _confusion_counts(table: str, group_by: str) -> str:
    return f"""(
        SELECT *, count(*) AS n FROM (
            SELECT {group_by},
                   unnest(['prefix_1', 'prefix_2', 'prefix_3', 'prefix_4', 'prefix_5',
                           'segment_1', 'segment_2', 'segment_345']) AS slice,
                   {_slices("code")} AS truth, {_slices("predicted")} AS answer
            FROM {table}
        )
        GROUP BY ALL
    )"""


def _scores(table: str, group_by: str = "run_id") -> str:
    return f"""(
        SELECT {group_by}, slice, sum(n)::BIGINT AS n_rows,
               sum(if(truth = answer, n, 0)) / n_rows AS accuracy,
               sum(if(truth = answer, t * 2 * n / (t + p), 0)) / n_rows AS weighted_f1
        FROM (
            SELECT *, sum(n) OVER (PARTITION BY {group_by}, slice, truth) AS t,
                      sum(n) OVER (PARTITION BY {group_by}, slice, answer) AS p
            FROM {_confusion_counts(table, group_by)}
        )
        GROUP BY {group_by}, slice
    )"""


def _scores_by_depth(table: str, group_by: str = "run_id") -> str:
    return f"""
        SELECT {group_by}, slice[-1]::INT AS depth, n_rows, accuracy, weighted_f1
        FROM {_scores(table, group_by)} WHERE slice LIKE 'prefix%'
    """


DECODED_SCORES = f"""
SELECT prediction_id, run_id, label_id, {zero_pad_digits("term")} AS predicted
FROM (
    SELECT *, CASE WHEN list_max(scores) IS NOT NULL
                   THEN list_position(scores, list_max(scores)) - 1 END::INT AS label_id
    FROM predictions WHERE scores IS NOT NULL
)
LEFT JOIN term_lists ON list_name = 'label' AND pos = label_id
"""

ROOT_CONFUSION = f"""
WITH pairs AS (
    SELECT run_id, code[:1] AS true_root, predicted[:1] AS predicted_root FROM {_LABELLED_PREDICTIONS}
),
roots AS (SELECT DISTINCT run_id, unnest([true_root, predicted_root]) AS root FROM pairs)
SELECT a.run_id, a.root AS true_root, b.root AS predicted_root, count(p.run_id) AS n_rows
FROM roots a
JOIN roots b USING (run_id)
LEFT JOIN pairs p ON p.run_id = a.run_id AND p.true_root = a.root AND p.predicted_root = b.root
GROUP BY ALL
"""

PREFIX_SCORES = _scores_by_depth(_LABELLED_PREDICTIONS)

SEGMENT_SCORES = f"""
SELECT run_id, split_part(slice, '_', 2) AS segment, n_rows, accuracy, weighted_f1
FROM {_scores(_LABELLED_PREDICTIONS)} WHERE slice LIKE 'segment%'
"""

# Computes Kendall's tau-b pairwise from its definition, which is only feasible for small tables.
RANK_AGREEMENT = f"""
WITH cells AS MATERIALIZED (FROM {_confusion_counts(_LABELLED_PREDICTIONS, "run_id")})
SELECT run_id, slice,
       sum(n * x * y) / nullif(sqrt(sum(n * x * x)::DOUBLE * sum(n * y * y)), 0) AS tau
FROM (
    SELECT run_id, slice, a.n * b.n AS n,
           (a.truth > b.truth)::INT - (a.truth < b.truth)::INT AS x,
           (a.answer > b.answer)::INT - (a.answer < b.answer)::INT AS y
    FROM cells a JOIN cells b USING (run_id, slice)
)
GROUP BY run_id, slice
"""

FLAT_RUN_SCORES = f"""
WITH answered AS (
    SELECT p.run_id, split, {zero_pad_digits("code")} AS code, d.predicted
    FROM predictions p JOIN ({DECODED_SCORES}) d USING (prediction_id)
    WHERE code IS NOT NULL AND d.predicted IS NOT NULL
)
{_scores_by_depth("answered", "run_id, split")}
"""

_REPORT_COLUMNS = ", ".join(
    f"if(bool_or(places = '{suffix}'), max(value) FILTER (places = '{suffix}'), 0) "
    f"AS depth_{suffix}"
    for suffix in (1, 2, 3, 4, 5, 345)
)

METRICS_BY_DEPTH = f"""
SELECT run_id, if(slice LIKE 'segment%', 'segment_', '') || measure AS metric, {_REPORT_COLUMNS}
FROM (
    SELECT run_id, slice, split_part(slice, '_', 2) AS places,
           unnest(['accuracy', 'f1', 'tau']) AS measure,
           unnest([accuracy, weighted_f1, tau]) AS value
    FROM {_scores(_LABELLED_PREDICTIONS)} JOIN ({RANK_AGREEMENT}) USING (run_id, slice)
)
GROUP BY run_id, metric
"""

SCORES_BY_CODE = f"""
WITH used AS (FROM {_LABELLED_PREDICTIONS}),
truths AS (
    SELECT run_id, code, count(*) AS n_true, count(*) FILTER (code = predicted) AS n_right
    FROM used GROUP BY run_id, code
),
answers AS (SELECT run_id, predicted AS code, count(*) AS n_predicted FROM used GROUP BY 1, 2),
mistakes AS (
    SELECT run_id, code, predicted AS mistaken_for FROM used WHERE code <> predicted
    GROUP BY run_id, code, predicted
    QUALIFY row_number() OVER (PARTITION BY run_id, code ORDER BY count(*) DESC, predicted) = 1
),
counts AS (
    SELECT run_id, code, coalesce(n_true, 0) AS n_true, coalesce(n_predicted, 0) AS n_predicted,
           coalesce(n_right, 0) AS n_right
    FROM truths FULL JOIN answers USING (run_id, code)
)
SELECT counts.*, 2 * n_right / (n_true + n_predicted) AS f1, mistaken_for
FROM counts LEFT JOIN mistakes USING (run_id, code)
"""

RANKED_RUNS = f"""
WITH tested AS (
    SELECT p.run_id, code, coalesce(p.predicted, d.predicted) AS answer
    FROM predictions p LEFT JOIN ({DECODED_SCORES}) d USING (prediction_id)
    WHERE split = 'test'
), answered AS (
    SELECT run_id, {zero_pad_digits("code")} AS code, {zero_pad_digits("answer")} AS predicted
    FROM tested WHERE code IS NOT NULL AND answer IS NOT NULL
)
SELECT depth, run_id, n_rows, accuracy,
       (rank() OVER (PARTITION BY depth ORDER BY accuracy DESC))::INT AS run_rank
FROM ({_scores_by_depth("answered")})
"""
