"""DuckDB reference queries for the jobs in ``workspaces``."""

from limnery.plans.shared_sql import CHECKPOINT_STEPS, PROMPTS, slug

_WORKSPACES = "(SELECT workspace_id FROM folder_entries UNION SELECT workspace_id FROM prompt_entries)"

NEXT_RUN_FOLDERS_SQL = f"""
WITH wanted AS (SELECT workspace_id, unnest({CHECKPOINT_STEPS}) AS checkpoint_step FROM {_WORKSPACES}),
found AS (
    SELECT workspace_id, split_part(entry_name, '_', 3) AS step, split_part(entry_name, '_', 4)::BIGINT AS number
    FROM folder_entries
    WHERE folder = 'prompt_grids' AND regexp_full_match(entry_name, 'prompt_grids_[0-9]+_[0-9]{{1,18}}')
)
SELECT wanted.workspace_id, checkpoint_step,
    count(number) AS runs,
    coalesce(max(number) + 1, 0) AS next_number,
    'prompt_grids_' || checkpoint_step || '_' || next_number AS folder_name
FROM wanted LEFT JOIN found ON wanted.workspace_id = found.workspace_id AND step = checkpoint_step::VARCHAR
GROUP BY wanted.workspace_id, checkpoint_step
"""

CHECKPOINT_INVENTORY_SQL = f"""
WITH found AS (
    SELECT DISTINCT workspace_id, entry_name[11:]::BIGINT AS step
    FROM folder_entries
    WHERE folder = 'model' AND regexp_full_match(entry_name, 'unet_step_[0-9]{{6,18}}')
)
SELECT workspace_id, checkpoints, latest_step,
    list_filter({CHECKPOINT_STEPS}, lambda step: NOT list_contains(steps, step)) AS missing_steps
FROM (
    SELECT workspace_id, count(step) AS checkpoints, max(step) AS latest_step, list(step) AS steps
    FROM {_WORKSPACES} LEFT JOIN found USING (workspace_id)
    GROUP BY workspace_id
)
"""

SLUG_COLLISIONS_SQL = f"""
SELECT workspace_id, {slug("prompt")} AS slug,
    count(*) AS prompts, count(DISTINCT prompt) AS distinct_phrases, max(entry_id) AS surviving_entry_id
FROM {PROMPTS}
GROUP BY workspace_id, slug
HAVING count(*) > 1
"""
