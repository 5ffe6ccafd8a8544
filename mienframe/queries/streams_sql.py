"""DuckDB SQL for the results of the ``streams`` jobs after all input has been processed."""

from mienframe.queries.project_sql import (
    BATCHES_CTE,
    FACES_CTE,
    SCORES_CTE,
    SPLITS,
    class_name_sql,
)
from mienframe.queries.runs_sql import EPOCH_METRICS

CLASS_COUNTS_AND_WEIGHTS = f"""
WITH {FACES_CTE},
counts AS (
    SELECT label, count(*) FILTER (usage_tag = 'train') AS n_train,
        count(*) FILTER (usage_tag = 'val') AS n_val, count(*) FILTER (usage_tag = 'test') AS n_test
    FROM faces WHERE label IS NOT NULL AND usage_tag IN {SPLITS} GROUP BY label
)
SELECT label, {class_name_sql("counts.label")} AS class_name, n_train, n_val, n_test,
    (1 / nullif(n_train, 0)) / avg(1 / nullif(n_train, 0)) OVER () AS weight
FROM counts
"""

TRAINING_PROGRESS = f"""
WITH {BATCHES_CTE},
sizes AS (SELECT run_id, count(*) AS n_batches FROM batches GROUP BY run_id)
SELECT run_id, n_batches, max(epoch) AS last_epoch, max(val_acc) AS best_val_acc,
    first(epoch ORDER BY val_acc DESC, epoch) FILTER (val_acc > 0) AS best_epoch,
    min(epoch) FILTER (val_acc >= 85) AS stop_epoch
FROM ({EPOCH_METRICS}) JOIN sizes USING (run_id) GROUP BY run_id, n_batches
"""

CONFUSION_COUNTS = f"""
WITH {SCORES_CTE}
SELECT run_id, label, pred, count(*) AS n FROM scores
WHERE gradable AND label <= 4 AND pred <= 4 GROUP BY run_id, label, pred
"""

HOURLY_PREDICTIONS = f"""
WITH {SCORES_CTE}
SELECT date_trunc('hour', make_timestamp(epoch_us(scored_at))) AS hour_start, pred,
    {class_name_sql("pred")} AS pred_name, count(*) AS n, avg(confidence) AS mean_confidence
FROM scores WHERE z IS NOT NULL GROUP BY hour_start, pred
"""
