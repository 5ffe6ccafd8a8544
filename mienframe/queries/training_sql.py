"""DuckDB SQL equivalent of the single-pass ``training`` query."""

from mienframe.queries.project_sql import HEAD_PREDICTIONS_CTE

HEAD_GRADIENT = f"""
WITH {HEAD_PREDICTIONS_CTE},
cells AS (
    SELECT (n // 65)::INTEGER AS class_id, (n % 65)::INTEGER AS feature_no FROM range(325) t(n)
),
errors AS (
    SELECT label, list_append(x, 1) AS x, unnest([0, 1, 2, 3, 4]) AS class_id,
        exp(unnest(z) - peak) / mass AS p
    FROM applied WHERE checkpoint_name = 'deployed' AND usage_tag = 'train' AND gradable
),
terms AS (
    SELECT class_id, unnest(range(65)) AS feature_no,
        (p - (label = class_id)::INTEGER) * unnest(x) AS term
    FROM errors
)
SELECT class_id, feature_no, coalesce(avg(term), 0) AS gradient
FROM cells LEFT JOIN terms USING (class_id, feature_no) GROUP BY class_id, feature_no
"""
