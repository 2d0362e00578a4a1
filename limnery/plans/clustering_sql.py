"""DuckDB SQL reference queries for the jobs in ``clustering``."""

from limnery.plans.shared_sql import VECTORS, cluster_means_sql, nearest_center_sql

_ITERATION_CTES = ",".join(f"""
centers_{iteration + 1} AS MATERIALIZED (
    SELECT cluster_id, coalesce(moved.size, 0) AS size, coalesce(moved.mean, center) AS center
    FROM centers_{iteration}
    LEFT JOIN {cluster_means_sql(nearest_center_sql("vectors", f"centers_{iteration}"))} AS moved USING (cluster_id)
)""" for iteration in range(5))

FIXED_KMEANS_SQL = f"""
WITH vectors AS MATERIALIZED {VECTORS},
centers_0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY md5('42:' || caption_id), caption_id) - 1 AS cluster_id,
        embedding::DOUBLE[] AS center
    FROM vectors
    QUALIFY cluster_id < 50
),{_ITERATION_CTES}
SELECT * FROM centers_5
"""
