"""Shared DuckDB CTEs and SQL fragments for the other ``*_sql`` modules."""

# face_rows with an integer label parsed from the emotion column.
FACES_CTE = r"""faces AS (
    SELECT *, try_cast(regexp_extract(emotion, '-?[0-9]+') AS INTEGER) AS label FROM face_rows
)"""

# faces with pixel tokens, plus the side length and greyscale values of each valid image.
IMAGES_CTE = rf"""{FACES_CTE},
tokens AS (
    SELECT *, regexp_extract_all(coalesce(pixels, ''), '[^[:space:]]+') AS tokens FROM faces
),
checked AS (
    SELECT *, CASE
        WHEN len(tokens) = 0 THEN 'empty'
        WHEN sqrt(len(tokens)) <> floor(sqrt(len(tokens))) THEN 'not_square'
        WHEN NOT regexp_full_match(pixels, '[0-9[:space:]]+') THEN 'bad_value'
        WHEN len(list_filter(tokens, lambda t: try_cast(t AS UTINYINT) IS NULL)) > 0
            THEN 'bad_value'
        ELSE 'ok' END AS decoding
    FROM tokens
),
images AS (
    SELECT *,
        CASE WHEN decoding = 'ok' THEN sqrt(len(tokens))::INTEGER END AS side,
        CASE WHEN decoding = 'ok' THEN try_cast(tokens AS INTEGER[]) END AS grey
    FROM checked
)"""

MISSING_VALUES = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"

SPLITS = "('train', 'val', 'test')"


def all_finite(values: str) -> str:
    return f"len(list_filter({values}, lambda v: isfinite(v))) = len({values})"


def class_name_sql(label: str) -> str:
    lookup_sql = (
        f"SELECT known.class_name FROM class_names known WHERE known.label = {label}"
    )
    return f"coalesce(({lookup_sql}), ({label})::VARCHAR)"


def evaluate_predictions_sql(source: str) -> str:
    """Build a subquery that adds pred, confidence, gradable and loss to ``source``.

    ``source`` must hold its logits in a ``DOUBLE[]`` column named ``z``.
    """
    return f"""(
    SELECT *,
        (list_position(z, peak) - 1)::INTEGER AS pred,
        100 * (1 / mass) AS confidence,
        coalesce(label BETWEEN 0 AND len(z) - 1, false) AS gradable,
        ln(mass) + (peak - z[label::BIGINT + 1]) AS loss
    FROM (
        SELECT *, list_sum(list_transform(z, lambda v: exp(v - peak))) AS mass
        FROM (SELECT *, list_max(z) AS peak FROM {source})
    )
)"""


# Deduplicated sample_scores; z is null unless the logits are non-empty and finite.
SCORES_CTE = f"""finite AS (
    SELECT DISTINCT run_id, row_index, label, scored_at,
        CASE WHEN len(logits) > 0 AND {all_finite("logits")} THEN logits::DOUBLE[] END AS z
    FROM sample_scores
),
scores AS {evaluate_predictions_sql("finite")}"""

# Deduplicated batch_logs.
BATCHES_CTE = """batches AS (
    SELECT DISTINCT *, coalesce(isfinite(mean_loss) AND n_correct IS NOT NULL, false) AS complete
    FROM batch_logs
)"""

# head_checkpoints with a validity flag (sound): the expected shape and only finite values.
HEADS_CTE = f"""heads AS (
    SELECT *, coalesce(
        len(bias) = 5 AND {all_finite("bias")} AND len(weights) = 5
        AND len(list_filter(weights, lambda w: len(w) = 64 AND {all_finite("w")})) = 5,
        false) AS sound
    FROM head_checkpoints
)"""

# Predictions from every valid head for every face_features row with a valid feature vector.
HEAD_PREDICTIONS_CTE = f"""{HEADS_CTE},
logits AS (
    SELECT checkpoint_name, sample_id, usage_tag, label, x,
        list_transform(bias, lambda b, c:
            b + list_sum(list_transform(x, lambda v, j: v * weights[c][j]))) AS z
    FROM (
        SELECT *, features::DOUBLE[] AS x FROM face_features
        WHERE len(features) = 64 AND {all_finite("features")}
    ) JOIN heads ON sound
),
applied AS {evaluate_predictions_sql("logits")}"""
