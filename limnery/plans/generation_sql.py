"""DuckDB SQL reference queries for the jobs in ``generation``, excluding the model-dependent ``image_bytes``."""

from limnery.plans.shared_sql import CHECKPOINT_STEPS, PROMPTS, slug
from limnery.plans.workspaces_sql import NEXT_RUN_FOLDERS_SQL

_COMBINATIONS = """(
    WITH phrases AS (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, kind ORDER BY entry_id) - 1 AS number
        FROM prompt_entries
        WHERE phrase IS NOT NULL
    )
    SELECT *, subject || ' ' || style || ' ' || setting AS prompt
    FROM (SELECT workspace_id, number AS subject_no, phrase AS subject FROM phrases WHERE kind = 'subject')
    JOIN (SELECT workspace_id, number AS style_no, phrase AS style FROM phrases WHERE kind = 'style')
        USING (workspace_id)
    JOIN (SELECT workspace_id, number AS setting_no, phrase AS setting FROM phrases WHERE kind = 'setting')
        USING (workspace_id)
)"""


def _build_sheet_layout_sql(
    prompts_sql: str, order_by: str, num_columns: int, file_prefix: str, num_steps: int
) -> str:
    return f"""
    WITH filled AS (
        SELECT workspace_id, row_number() OVER (PARTITION BY workspace_id ORDER BY {order_by}) - 1 AS cell,
            prompt, {num_steps} AS num_steps, 7.5::DOUBLE AS guidance
        FROM {prompts_sql}
    ),
    cells AS (
        SELECT workspace_id, unnest(range({num_columns} * ceil(count(*) / {num_columns})::BIGINT)) AS cell
        FROM filled
        GROUP BY workspace_id
    )
    SELECT workspace_id, cell, cell // {num_columns} AS row_idx, (cell % {num_columns})::INT AS col_idx,
        prompt, num_steps, guidance,
        CASE WHEN prompt IS NOT NULL THEN printf('{file_prefix}_%03d.png', cell) END AS file_name
    FROM cells LEFT JOIN filled USING (workspace_id, cell)
    """


MATRIX_LAYOUT_SQL = f"""
SELECT workspace_id, subject_no::INT AS row_idx, setting_no::INT AS col_idx, prompt,
    150 AS num_steps, 7.5::DOUBLE AS guidance,
    'matrix_subj' || subject_no || '_sett' || setting_no || '_' || tag || '.png' AS file_name,
    'prompt_matrix_' || tag || '_plot.png' AS sheet_name,
    CASE WHEN setting_no = 0 THEN subject END AS row_label,
    CASE WHEN subject_no = 0 THEN setting END AS col_title
FROM (SELECT *, replace(substring(style, 1, 15), ' ', '_') AS tag FROM {_COMBINATIONS})
WHERE style_no = 0
"""

COMBINATION_LAYOUT_SQL = _build_sheet_layout_sql(
    _COMBINATIONS, "subject_no, style_no, setting_no", 5, "all_combo", 150
)

LIST_LAYOUT_SQL = _build_sheet_layout_sql(PROMPTS, "entry_id", 2, "specific", 50)

PARAMETER_LAYOUT_SQL = f"""
SELECT entry_id, row_idx, col_idx, workspace_id, prompt, num_steps, guidance::DOUBLE AS guidance,
    folder_name || '/' || {slug("prompt")} || '.png' AS sheet_path,
    CASE WHEN col_idx = 0 THEN 'steps=' || num_steps END AS row_label,
    CASE WHEN row_idx = 0 THEN 'g=' || guidance END AS col_title
FROM {PROMPTS}
JOIN (SELECT * FROM ({NEXT_RUN_FOLDERS_SQL}) WHERE checkpoint_step = 200000) USING (workspace_id)
JOIN (SELECT * FROM folder_entries WHERE folder = 'model' AND entry_name = 'unet_step_200000') USING (workspace_id),
(VALUES (0, 0, 50, 5.0), (0, 1, 50, 7.5), (1, 0, 75, 5.0), (1, 1, 75, 7.5))
    AS grid(row_idx, col_idx, num_steps, guidance)
"""

EVOLUTION_LAYOUT_SQL = f"""
WITH checkpoints AS (
    SELECT *, printf('unet_step_%06d', checkpoint_step) AS checkpoint_name
    FROM (SELECT unnest({CHECKPOINT_STEPS}) AS checkpoint_step, unnest(range(5))::INT AS row_idx)
),
ready AS (
    SELECT workspace_id
    FROM folder_entries JOIN checkpoints ON folder = 'model' AND entry_name = checkpoint_name
    GROUP BY workspace_id
    HAVING count(*) = 5
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY entry_id) - 1 AS col_idx
    FROM {PROMPTS} JOIN ready USING (workspace_id)
)
SELECT entry_id, checkpoint_step, workspace_id, checkpoint_name, row_idx, col_idx, prompt,
    32 AS num_steps, 7.5::DOUBLE AS guidance,
    CASE WHEN col_idx = 0 THEN 'step ' || checkpoint_step END AS row_label,
    CASE WHEN row_idx = 0 THEN prompt END AS col_title
FROM numbered, checkpoints
"""
