"""DuckDB reference queries for the final results of the streaming jobs in ``progress``."""

from limnery.plans.shared_sql import LATEST_RENDERS, VALID_EXAMPLES

HOURLY_LOSS_SQL = f"""
SELECT run_id, to_timestamp(3600 * floor(epoch(logged_at) / 3600)) AS hour_start,
    count(*) AS examples, max(step) AS last_step, sum(squared_error) / sum(elements) AS mse
FROM {VALID_EXAMPLES}
GROUP BY ALL
"""

GRID_COMPLETION_SQL = """
SELECT entry_id, sum(tries)::BIGINT AS attempts, count(done_at)::INT AS cells_done,
    CASE WHEN count(done_at) = 4 THEN max(done_at) END AS completed_at
FROM (
    SELECT entry_id, count(DISTINCT render_id) AS tries, min(finished_at) FILTER (image IS NOT NULL) AS done_at
    FROM render_results
    WHERE checkpoint_step = 200000 AND num_steps IN (50, 75) AND guidance IN (5.0, 7.5)
    GROUP BY entry_id, num_steps, guidance
)
GROUP BY entry_id
"""

CURRENT_RENDERS_SQL = f"""
SELECT entry_id, checkpoint_step, num_steps, guidance, render_id, finished_at, octet_length(image) AS image_bytes
FROM {LATEST_RENDERS}
"""
