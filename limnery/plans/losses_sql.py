"""DuckDB reference queries for the jobs in ``losses``."""

from limnery.plans.shared_sql import ASSIGNED_VECTORS, VALID_EXAMPLES, OUTPUT_ERRORS

LOSS_PER_STEP_SQL = f"""
SELECT run_id, step,
    count(*) FILTER (usable) AS examples,
    count(*) FILTER (NOT usable) AS skipped,
    sum(squared_error) / sum(elements) AS mse
FROM {OUTPUT_ERRORS}
GROUP BY run_id, step
"""

LOSS_BY_TIMESTEP_SQL = f"""
SELECT run_id,
    (40000 * ceil(step / 40000))::BIGINT AS checkpoint_step,
    (100 * floor(timestep / 100))::INT AS timestep_from,
    count(*) AS examples,
    sum(logged.elements)::BIGINT AS elements,
    sum(squared_error) / sum(logged.elements) AS mse
FROM {VALID_EXAMPLES} AS logged
GROUP BY ALL
"""

LOSS_BY_LABEL_SQL = f"""
SELECT run_id, label, count(*) AS examples, sum(squared_error) / sum(elements) AS mse
FROM {VALID_EXAMPLES} LEFT JOIN {ASSIGNED_VECTORS} USING (caption_id) LEFT JOIN cluster_labels USING (cluster_id)
GROUP BY run_id, label
"""
