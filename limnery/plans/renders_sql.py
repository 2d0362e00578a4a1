"""DuckDB reference queries for the jobs in ``renders``."""

from limnery.plans.shared_sql import CHECKPOINT_STEPS, LATEST_RENDERS, PROMPTS

PENDING_RENDERS_SQL = f"""
WITH settings(checkpoint_step, num_steps, guidance) AS (
    SELECT unnest({CHECKPOINT_STEPS}), 32, 7.5::DOUBLE
    UNION ALL
    VALUES (200000, 50, 5.0), (200000, 50, 7.5), (200000, 75, 5.0), (200000, 75, 7.5)
)
SELECT entry_id, checkpoint_step, num_steps, guidance, workspace_id, prompt,
    count(DISTINCT render_id) AS failed_attempts
FROM (SELECT * FROM {PROMPTS}, settings)
LEFT JOIN render_results USING (entry_id, checkpoint_step, num_steps, guidance)
GROUP BY ALL
HAVING count(image) = 0
"""

RENDER_MANIFEST_SQL = f"""
SELECT render_id, workspace_id, entry_id,
    printf('workspace_%d/entry_%d_render_%d.png', workspace_id, entry_id, render_id) AS path,
    octet_length(image) AS image_bytes, sha256(image) AS sha256
FROM {LATEST_RENDERS} JOIN prompt_entries USING (entry_id)
"""

CHECKPOINT_COMPARISON_SQL = f"""
SELECT entry_id, workspace_id, prompt,
    max(render_id) FILTER (checkpoint_step = 40000) AS step_40000,
    max(render_id) FILTER (checkpoint_step = 80000) AS step_80000,
    max(render_id) FILTER (checkpoint_step = 120000) AS step_120000,
    max(render_id) FILTER (checkpoint_step = 160000) AS step_160000,
    max(render_id) FILTER (checkpoint_step = 200000) AS step_200000
FROM {PROMPTS} LEFT JOIN (SELECT * FROM {LATEST_RENDERS} WHERE num_steps = 32 AND guidance = 7.5) USING (entry_id)
GROUP BY ALL
"""

PARAMETER_GRID_SQL = f"""
SELECT entry_id, num_steps, workspace_id, prompt, 'steps=' || num_steps AS row_label,
    max(render_id) FILTER (guidance = 5.0) AS g_5_0,
    max(render_id) FILTER (guidance = 7.5) AS g_7_5
FROM (SELECT *, unnest([50, 75]) AS num_steps FROM {PROMPTS})
LEFT JOIN (SELECT * FROM {LATEST_RENDERS} WHERE checkpoint_step = 200000) USING (entry_id, num_steps)
GROUP BY ALL
"""
