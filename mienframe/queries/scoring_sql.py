"""DuckDB SQL equivalents of the ``scoring`` queries that do not require a backbone."""

from mienframe.queries.project_sql import HEAD_PREDICTIONS_CTE, HEADS_CTE

LINEAR_HEAD = f"""
WITH {HEAD_PREDICTIONS_CTE}
SELECT sample_id, unnest([0, 1, 2, 3, 4]) AS class_id, unnest(z) AS logit
FROM logits WHERE checkpoint_name = 'deployed'
"""

VALIDATE_CHECKPOINTS = f"""
WITH {HEAD_PREDICTIONS_CTE},
totals AS (
    SELECT checkpoint_name, count(*) AS n, avg(loss) AS loss,
        100 * count(*) FILTER (pred = label) / count(*) AS accuracy
    FROM applied WHERE usage_tag = 'val' AND gradable GROUP BY checkpoint_name
)
SELECT checkpoint_name, sound,
    CASE WHEN sound THEN coalesce(n, 0) END AS n_rows,
    CASE WHEN sound THEN coalesce(loss, 0) END AS val_loss,
    CASE WHEN sound THEN coalesce(accuracy, 0) END AS val_acc,
    coalesce(accuracy, 0) > 0
        AND row_number() OVER (ORDER BY accuracy DESC NULLS LAST, checkpoint_name) = 1 AS is_best
FROM heads LEFT JOIN totals USING (checkpoint_name)
"""

LOADED_CHECKPOINTS = f"""
WITH {HEADS_CTE}
SELECT checkpoint_name, class_id, unnest(range(64))::INTEGER AS feature_no,
    unnest(class_weights) AS weight, bias
FROM (
    SELECT checkpoint_name, unnest([0, 1, 2, 3, 4]) AS class_id,
        unnest(weights) AS class_weights, unnest(bias) AS bias
    FROM heads WHERE sound
)
"""
