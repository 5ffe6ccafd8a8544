"""DuckDB SQL equivalents of the ``scores`` queries."""

from mienframe.queries.project_sql import SCORES_CTE, class_name_sql

_NAMED_SCORES_CTE = f"""{SCORES_CTE},
named AS (
    SELECT *, {class_name_sql("scores.label")} AS true_name, {class_name_sql("scores.pred")} AS pred_name
    FROM scores WHERE z IS NOT NULL
)"""

SOFTMAX = f"""
WITH {SCORES_CTE}
SELECT run_id, row_index, unnest(range(len(z)))::INTEGER AS class_id,
    exp(unnest(z) - peak) / mass AS probability
FROM scores
"""

TOP_CLASS = f"WITH {_NAMED_SCORES_CTE} SELECT run_id, row_index, pred, pred_name, confidence FROM named"

CAPTION = f"""
WITH {_NAMED_SCORES_CTE}
SELECT run_id, row_index,
    pred_name || ' (' || round_even(confidence, 0)::INTEGER || '%)' AS image_caption,
    'True: ' || true_name || ' | Pred: ' || image_caption AS row_caption,
    pred || ' (' || pred_name || ') conf=' || round_even(confidence, 1)::DECIMAL(4, 1) || '%'
        AS report_line
FROM named
"""

ACCURACY = f"""
WITH {SCORES_CTE}
SELECT run_id, count(*) FILTER (gradable) AS n_rows, count(*) FILTER (NOT gradable) AS n_skipped,
    count(*) FILTER (pred = label) AS n_correct, 100 * n_correct / greatest(n_rows, 1) AS accuracy
FROM scores GROUP BY run_id
"""

CROSS_ENTROPY = f"""
WITH {SCORES_CTE}
SELECT run_id, count(*) FILTER (gradable) AS n_rows,
    coalesce(avg(loss) FILTER (gradable), 0) AS loss
FROM scores GROUP BY run_id
"""

CONFUSION_MATRIX = f"""
WITH {SCORES_CTE},
grid AS (SELECT DISTINCT run_id, unnest([0, 1, 2, 3, 4]) AS label FROM scores)
SELECT run_id, label, {class_name_sql("grid.label")} AS true_name,
    count(*) FILTER (pred = 0) AS anger, count(*) FILTER (pred = 1) AS disgust,
    count(*) FILTER (pred = 2) AS sad, count(*) FILTER (pred = 3) AS happiness,
    count(*) FILTER (pred = 4) AS surprise
FROM grid LEFT JOIN (SELECT * FROM scores WHERE gradable) USING (run_id, label)
GROUP BY run_id, label
"""

CLASS_RECALL_PRECISION = f"""
WITH {SCORES_CTE},
graded AS (SELECT * FROM scores WHERE gradable),
truths AS (
    SELECT run_id, label AS class_id, count(*) AS n, count(*) FILTER (pred = label) AS hits
    FROM graded GROUP BY ALL
),
guesses AS (SELECT run_id, pred AS class_id, count(*) AS n FROM graded GROUP BY ALL),
mistakes AS (
    SELECT run_id, label AS class_id, pred AS mistaken_for FROM graded WHERE pred <> label
    GROUP BY run_id, label, pred
    QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY count(*) DESC, pred) = 1
)
SELECT run_id, class_id, {class_name_sql("class_id")} AS class_name,
    coalesce(truths.n, 0) AS n_true, coalesce(guesses.n, 0) AS n_pred,
    100 * hits / truths.n AS recall_pct, 100 * coalesce(hits, 0) / guesses.n AS precision_pct,
    mistaken_for
FROM truths FULL JOIN guesses USING (run_id, class_id) LEFT JOIN mistakes USING (run_id, class_id)
"""

SAMPLE_PREDICTIONS = f"""
WITH {_NAMED_SCORES_CTE}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY row_index) - 1)::INTEGER AS sample_no,
    row_index, true_name, pred_name, confidence
FROM named WHERE gradable QUALIFY sample_no < 5
"""

WORST_PREDICTIONS = f"""
WITH {_NAMED_SCORES_CTE}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY round(loss, 6) DESC, row_index))::INTEGER
        AS place,
    row_index, true_name, pred_name, loss
FROM named WHERE gradable AND pred <> label QUALIFY place <= 5
"""
