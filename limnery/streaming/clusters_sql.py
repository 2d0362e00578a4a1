"""DuckDB reference queries for the final results of the streaming jobs in ``clusters``."""

from limnery.plans.shared_sql import ASSIGNED_VECTORS

LABELED_ASSIGNMENTS_SQL = f"""
SELECT caption_id, cluster_id, label, sq_distance FROM {ASSIGNED_VECTORS} LEFT JOIN cluster_labels USING (cluster_id)
"""

RUNNING_LABEL_COUNTS_SQL = """
SELECT label, count(*) AS captions, count(DISTINCT cluster_id) AS clusters
FROM cluster_rows LEFT JOIN cluster_labels USING (cluster_id)
GROUP BY label
"""
