"""DuckDB SQL reference queries for the jobs in ``centers``."""

from limnery.plans.shared_sql import (
    ASSIGNED_VECTORS,
    CENTERS,
    KNOWN_CLUSTERS,
    TEXTS,
    cluster_means_sql,
    squared_distance,
)

ASSIGNMENTS_SQL = f"SELECT caption_id, cluster_id, sq_distance FROM {ASSIGNED_VECTORS}"

UPDATED_CENTERS_SQL = f"""
WITH members AS MATERIALIZED {ASSIGNED_VECTORS}
SELECT * EXCLUDE (center), sqrt({squared_distance("center", "new_center")}) AS shift
FROM (
    SELECT cluster_id, center, coalesce(size, 0) AS size, coalesce(cost, 0) AS cost,
        coalesce(mean, center::DOUBLE[]) AS new_center
    FROM {CENTERS}
    LEFT JOIN {cluster_means_sql("members")} USING (cluster_id)
    LEFT JOIN (SELECT cluster_id, sum(sq_distance) AS cost FROM members GROUP BY ALL) USING (cluster_id)
)
"""

CENTRAL_CAPTIONS_SQL = f"""
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY sq_distance, caption_id)::INT AS closeness_rank,
    label, caption_id, image_id, caption, sq_distance
FROM {ASSIGNED_VECTORS} JOIN {TEXTS} USING (caption_id) LEFT JOIN cluster_labels USING (cluster_id)
QUALIFY closeness_rank <= 5
"""

CARRIED_LABELS_SQL = f"""
WITH old_labels AS (
    SELECT caption_id, label
    FROM {TEXTS} JOIN {KNOWN_CLUSTERS} USING (image_id, caption) JOIN cluster_labels USING (cluster_id)
),
ballots AS MATERIALIZED (SELECT cluster_id, label FROM {ASSIGNED_VECTORS} LEFT JOIN old_labels USING (caption_id)),
turnout AS (SELECT cluster_id, count(*) AS size, count(label) AS voters FROM ballots GROUP BY cluster_id),
winners AS (
    SELECT cluster_id, label, count(*) AS votes
    FROM ballots
    WHERE label IS NOT NULL
    GROUP BY cluster_id, label
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY votes DESC, label) = 1
)
SELECT cluster_id, coalesce(size, 0) AS size, coalesce(voters, 0) AS voters, label, coalesce(votes, 0) AS votes
FROM {CENTERS} LEFT JOIN turnout USING (cluster_id) LEFT JOIN winners USING (cluster_id)
"""
