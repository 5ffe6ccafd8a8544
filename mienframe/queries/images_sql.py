"""DuckDB SQL reference queries for the ``images`` transforms that only rearrange pixels."""

from mienframe.queries.project_sql import IMAGES_CTE

TO_RGB = f"""
WITH {IMAGES_CTE}
SELECT row_id, side AS height, side AS width, 3 AS channels,
    array_to_string(flatten(list_transform(grey, lambda v: [v, v, v])), ' ') AS rgb
FROM images WHERE decoding = 'ok'
"""

TOP_HALF_TURNED = f"""
WITH {IMAGES_CTE},
cells AS (
    SELECT row_id, side, unnest(grey) AS v, unnest(range(side * side)) AS place
    FROM images WHERE decoding = 'ok'
)
SELECT row_id, side AS height, (side + 1) // 2 AS width,
    string_agg(v::VARCHAR, ' ' ORDER BY place % side, place DESC) AS pixels
FROM cells WHERE place // side < (side + 1) // 2 GROUP BY row_id, side
"""
