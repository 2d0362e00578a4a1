"""DuckDB SQL reference queries for the jobs in ``cluster_files``."""

EXPORTED_ROWS_SQL = (
    "SELECT image_id, nullif(caption, '') AS caption, cluster_id FROM cluster_rows"
)
