"""DuckDB SQL equivalents of the ``sampling`` queries that do not use randomness."""

from mienframe.queries.project_sql import IMAGES_CTE, SPLITS

ASSIGN_BATCHES = """
WITH numbered AS (
    SELECT row_id, usage_tag AS split,
        row_number() OVER (PARTITION BY usage_tag ORDER BY row_id) - 1 AS pos,
        pos // if(usage_tag = 'val', 32, 64) AS batch_id
    FROM face_rows WHERE usage_tag IN ('val', 'test')
)
SELECT *, (count(*) OVER (PARTITION BY split, batch_id))::INTEGER AS batch_rows FROM numbered
"""

BATCH_PROFILE = f"""
WITH {IMAGES_CTE},
numbered AS (
    SELECT usage_tag AS split, label, decoding,
        (row_number() OVER (PARTITION BY usage_tag ORDER BY row_id) - 1) // 32 AS batch_id
    FROM images WHERE usage_tag IN {SPLITS} AND label IS NOT NULL
)
SELECT split, batch_id, count(*)::INTEGER AS n_rows, count(DISTINCT label)::INTEGER AS n_labels,
    array_to_string(list_sort(list(DISTINCT label)), ' ') AS labels,
    (count(*) FILTER (decoding <> 'ok'))::INTEGER AS n_bad_images
FROM numbered GROUP BY split, batch_id
"""
