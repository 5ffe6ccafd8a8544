"""DuckDB SQL equivalents of the ``runs`` queries."""

from mienframe.queries.project_sql import BATCHES_CTE
from mienframe.queries.scores_sql import ACCURACY

RUNNING_METRICS = f"""
WITH {BATCHES_CTE}
SELECT run_id, epoch, batch_index, (sum(n_rows) OVER so_far)::BIGINT AS rows_seen,
    sum(mean_loss * n_rows) OVER so_far / greatest(rows_seen, 1) AS avg_loss,
    100 * sum(n_correct) OVER so_far / greatest(rows_seen, 1) AS avg_acc
FROM batches WHERE complete AND phase = 'train'
WINDOW so_far AS (PARTITION BY run_id, epoch ORDER BY batch_index)
QUALIFY batch_index % 50 = 0
"""


def _phase_metrics_sql(phase: str) -> str:
    def sum_sql(expr: str) -> str:
        return f"coalesce(sum({expr}) FILTER (complete AND phase = '{phase}'), 0)"

    return f"""{sum_sql("n_rows")}::BIGINT AS {phase}_rows,
    {sum_sql("mean_loss * n_rows")} / greatest({phase}_rows, 1) AS {phase}_loss,
    100 * {sum_sql("n_correct")} / greatest({phase}_rows, 1) AS {phase}_acc"""


EPOCH_METRICS = f"""
WITH {BATCHES_CTE}
SELECT run_id, epoch, {_phase_metrics_sql("train")}, {_phase_metrics_sql("val")},
    count(*) FILTER (NOT complete) AS n_skipped
FROM batches GROUP BY run_id, epoch
"""


def _curve_points_sql(phase: str, metric: str) -> str:
    return f"""
SELECT * FROM (
    SELECT run_id, '{phase}' AS phase, '{metric}' AS metric,
        generate_subscripts({phase}_{metric}, 1)::INTEGER AS epoch,
        unnest({phase}_{metric}) AS metric_value
    FROM run_histories
) WHERE isfinite(metric_value)
"""


LEARNING_CURVES = "UNION ALL".join(
    _curve_points_sql(phase, metric)
    for phase in ("train", "val")
    for metric in ("loss", "acc")
)

BEST_EPOCHS = f"""
SELECT *, epoch = max(epoch) OVER (PARTITION BY run_id) AS kept
FROM (
    SELECT run_id, epoch, metric_value AS val_acc,
        greatest(0, max(metric_value) OVER earlier) AS previous_best
    FROM ({_curve_points_sql("val", "acc")})
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
) WHERE val_acc > previous_best
"""

EARLY_STOP = f"""
WITH points AS (
    SELECT *, min(epoch) FILTER (metric_value >= 85) OVER (PARTITION BY run_id) AS stop_epoch
    FROM ({_curve_points_sql("val", "acc")})
),
runs AS (SELECT run_id, len(coalesce(val_acc, []))::INTEGER AS n_epochs FROM run_histories)
SELECT run_id, n_epochs, stop_epoch, coalesce(stop_epoch, n_epochs) AS epochs_kept,
    greatest(0, max(metric_value) FILTER (epoch <= coalesce(stop_epoch, n_epochs))) AS best_kept,
    greatest(0, max(metric_value)) AS best_overall
FROM runs LEFT JOIN points USING (run_id) GROUP BY run_id, n_epochs, stop_epoch
"""

RUN_LEADERBOARD = f"""
WITH ranked AS (
    SELECT run_id, rank() OVER (ORDER BY val_acc DESC) AS place,
        epoch AS best_epoch, val_acc AS best_val_acc
    FROM ({BEST_EPOCHS}) WHERE kept
)
SELECT run_id, place, best_epoch, best_val_acc, coalesce(n_rows, 0) AS n_test,
    CASE WHEN n_rows > 0 THEN accuracy END AS test_acc
FROM (SELECT run_id FROM run_histories UNION SELECT run_id FROM sample_scores)
LEFT JOIN ranked USING (run_id) LEFT JOIN ({ACCURACY}) USING (run_id)
"""

LATEST_HISTORIES = """
WITH winners AS (
    SELECT * FROM run_histories
    QUALIFY row_number() OVER (PARTITION BY out_dir ORDER BY saved_at DESC, run_id DESC) = 1
),
epochs AS (
    SELECT *, unnest(generate_series(
        1, greatest(len(train_loss), len(train_acc), len(val_loss), len(val_acc)))) AS epoch
    FROM winners
)
SELECT out_dir, epoch::INTEGER AS epoch, run_id,
    CASE WHEN isfinite(train_loss[epoch]) THEN train_loss[epoch] END AS train_loss,
    CASE WHEN isfinite(train_acc[epoch]) THEN train_acc[epoch] END AS train_acc,
    CASE WHEN isfinite(val_loss[epoch]) THEN val_loss[epoch] END AS val_loss,
    CASE WHEN isfinite(val_acc[epoch]) THEN val_acc[epoch] END AS val_acc
FROM epochs
"""
