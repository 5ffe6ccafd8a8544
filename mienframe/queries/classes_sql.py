"""DuckDB SQL reference queries for ``classes``."""

from mienframe.queries.project_sql import FACES_CTE, SPLITS, class_name_sql

CLASS_LIST = f"""
WITH {FACES_CTE}
SELECT DISTINCT label, {class_name_sql("faces.label")} AS class_name FROM faces WHERE label IS NOT NULL
"""

CLASS_MANIFEST = f"""
WITH {FACES_CTE}
SELECT source_file, count(*)::INTEGER AS n_classes,
    '{{"classes":[' || string_agg(label::VARCHAR, ',' ORDER BY label) || '],"class_to_index":{{'
        || string_agg('"' || label || '":' || label, ',' ORDER BY label) || '}}}}' AS manifest
FROM (SELECT DISTINCT source_file, label FROM faces WHERE label IS NOT NULL) GROUP BY source_file
"""

CLASS_DISTRIBUTION = f"""
WITH {FACES_CTE},
counts AS (
    SELECT usage_tag AS split, label, count(*) AS n FROM faces
    WHERE label IS NOT NULL AND usage_tag IN {SPLITS} GROUP BY usage_tag, label
    UNION ALL
    SELECT 'all', label, count(*) FROM faces WHERE label IS NOT NULL GROUP BY label
)
SELECT split, label, {class_name_sql("counts.label")} AS class_name, n,
    (sum(n) OVER (PARTITION BY split))::BIGINT AS split_size, n / split_size AS share
FROM counts
"""

DATASET_META = f"""
WITH {FACES_CTE}
SELECT source_file,
    count(DISTINCT label) FILTER (usage_tag = 'train') AS num_classes,
    count(label) FILTER (usage_tag = 'train') AS train_len,
    count(label) FILTER (usage_tag = 'val') AS val_len,
    count(label) FILTER (usage_tag = 'test') AS test_len,
    ceil(train_len / 32)::BIGINT AS train_batches
FROM faces GROUP BY source_file
"""

CLASS_WEIGHTS = f"""
WITH {FACES_CTE}
SELECT label, n, (1 / n) / avg(1 / n) OVER () AS weight
FROM (
    SELECT label, count(*) AS n FROM faces
    WHERE usage_tag = 'train' AND label IS NOT NULL GROUP BY label
)
"""

ATTACH_WEIGHTS = f"""
WITH {FACES_CTE}
SELECT row_id, label, weight, weight / sum(weight) OVER () AS draw_chance
FROM faces JOIN ({CLASS_WEIGHTS}) USING (label) WHERE usage_tag = 'train'
"""
