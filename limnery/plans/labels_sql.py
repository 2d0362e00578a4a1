"""DuckDB reference queries for the jobs in ``labels``."""

CLUSTER_COUNTS_SQL = (
    "SELECT cluster_id, count(*) AS captions FROM cluster_rows GROUP BY cluster_id"
)

LABEL_COUNTS_SQL = """
SELECT label, count(*) AS captions, row_number() OVER (ORDER BY count(*) DESC, label)::INT AS bar_position
FROM cluster_rows JOIN cluster_labels USING (cluster_id)
WHERE label IS NOT NULL
GROUP BY label
"""

LABEL_COVERAGE_SQL = f"""
SELECT cluster_id, label, coalesce(sizes.captions, 0) AS captions,
    CASE WHEN sizes.captions IS NULL THEN 'unused' WHEN label IS NULL THEN 'unmapped' ELSE 'labeled' END AS status
FROM ({CLUSTER_COUNTS_SQL}) AS sizes FULL JOIN cluster_labels USING (cluster_id)
"""

LABELED_ROWS_SQL = """
SELECT image_id, caption, cluster_id, label FROM cluster_rows LEFT JOIN cluster_labels USING (cluster_id)
"""

IDS_BY_SIZE_SQL = """
SELECT cluster_id,
    row_number() OVER (ORDER BY count(*) DESC, min(image_id) NULLS LAST, cluster_id) - 1 AS new_cluster_id,
    count(*) AS captions, label
FROM cluster_rows LEFT JOIN cluster_labels USING (cluster_id)
GROUP BY cluster_id, label
"""
