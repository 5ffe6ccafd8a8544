"""DuckDB SQL reference queries for ``datasets``."""

from mienframe.queries.project_sql import (
    FACES_CTE,
    IMAGES_CTE,
    MISSING_VALUES,
    SPLITS,
    class_name_sql,
)

CHECK_REQUIRED = f"""
SELECT source_file, count(*) AS n_rows,
    count(*) FILTER (coalesce(emotion, '') IN {MISSING_VALUES}) AS missing_labels,
    count(*) FILTER (coalesce(pixels, '') IN {MISSING_VALUES}) AS missing_pixels,
    CASE WHEN missing_labels > 0 THEN 'missing_label'
         WHEN missing_pixels > 0 THEN 'missing_pixels' ELSE 'ok' END AS verdict
FROM face_rows GROUP BY source_file
"""

COERCE_LABELS = rf"""
WITH present AS (
    SELECT *, bool_and(regexp_full_match(emotion, '[[:space:]]*[+-]?[0-9]+(\.[0-9]+)?[[:space:]]*'))
        OVER (PARTITION BY source_file) AS plain
    FROM face_rows WHERE emotion NOT IN {MISSING_VALUES}
)
SELECT row_id, source_file, if(plain, 'numeric', 'digits') AS label_rule,
    try_cast(if(plain, regexp_extract(emotion, '[+-]?[0-9]+'), regexp_extract(emotion, '[0-9]+'))
        AS INTEGER) AS label
FROM present
"""

EXTRACT_LABELS = f"""
WITH {FACES_CTE} SELECT row_id, label, {class_name_sql("faces.label")} AS class_name FROM faces
"""

INFER_SIDE = f"""
WITH {IMAGES_CTE},
sized AS (
    SELECT source_file, row_id, len(tokens)::INTEGER AS size,
        first(size) OVER (PARTITION BY source_file ORDER BY row_id) AS n_tokens
    FROM tokens
)
SELECT source_file, min(row_id) AS first_row_id, n_tokens,
    CASE WHEN n_tokens > 0 AND sqrt(n_tokens) = floor(sqrt(n_tokens))
         THEN sqrt(n_tokens)::INTEGER END AS side,
    count(*) AS n_rows, count(*) FILTER (size <> n_tokens) AS n_other
FROM sized GROUP BY source_file, n_tokens
"""

DECODE_PIXELS = f"""
WITH {IMAGES_CTE}
SELECT row_id, decoding AS status, side,
    array_to_string(list_transform(range(side), lambda y:
        array_to_string(grey[y * side + 1 : (y + 1) * side], ' ')), ';') AS image,
    list_avg(grey) AS mean_pixel
FROM images
"""

INGEST_FACES = f"""
WITH {IMAGES_CTE},
verdicts AS (
    SELECT *, CASE
        WHEN coalesce(emotion, '') IN {MISSING_VALUES} THEN 'missing_label'
        WHEN coalesce(pixels, '') IN {MISSING_VALUES} THEN 'missing_pixels'
        WHEN label IS NULL THEN 'bad_label'
        WHEN decoding <> 'ok' THEN 'bad_pixels' ELSE 'ok' END AS status
    FROM images
)
SELECT source_file, status, count(*) AS n_rows,
    (sum(label) FILTER (status = 'ok'))::BIGINT AS label_sum,
    (sum(list_sum(grey)) FILTER (status = 'ok'))::BIGINT AS pixel_sum
FROM verdicts GROUP BY source_file, status
"""

SELECT_ROWS_BY_POSITION = """
WITH test AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS total
    FROM face_rows WHERE usage_tag = 'test'
),
addresses AS (SELECT *, unnest([pos, pos - total]) AS row_index FROM test)
SELECT request_id, pos IS NOT NULL AS found, pos, row_id, emotion, pixels
FROM (SELECT DISTINCT request_id, row_index FROM row_requests) LEFT JOIN addresses USING (row_index)
"""

WRITE_SPLITS = f"""
SELECT row_id, usage_tag AS split, nullif(source_file, '') AS source_file,
    nullif(emotion, '') AS emotion, nullif(pixels, '') AS pixels
FROM face_rows WHERE usage_tag IN {SPLITS}
"""

UNION_SPLITS = f"""
SELECT split, source_file, count(*) AS n_rows,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    sum(length(coalesce(pixels, '')))::BIGINT AS pixel_chars
FROM ({WRITE_SPLITS}) GROUP BY split, source_file
"""
