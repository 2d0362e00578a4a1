"""DuckDB reference queries for the jobs in ``batches``."""

from limnery.plans.shared_sql import KNOWN_CLUSTERS, NESTED_ROWS

_RUN_CTES = f"""
items AS MATERIALIZED (
    SELECT caption_id, image_id, caption, octet_length(image) AS image_bytes
    FROM {NESTED_ROWS}
    WHERE split = 'train' AND caption IS NOT NULL AND image IS NOT NULL
),
run AS (SELECT count(*) AS total, (count(*) + 15) // 16 AS epoch_steps FROM items HAVING count(*) > 0)
"""

# Requires an ``epochs`` CTE listing the ``epoch`` numbers to include.
_VISITS_CTE = """
visits AS (
    SELECT *, position // 8 AS batch, epoch * epoch_steps + position // 16 + 1 AS step
    FROM (
        SELECT epoch::INT AS epoch, caption_id, epoch_steps, row_number() OVER (
            PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || caption_id), caption_id
        ) - 1 AS position
        FROM items, epochs, run
    )
)
"""

BATCH_PLAN_SQL = f"""
WITH {_RUN_CTES}, epochs AS (SELECT unnest([0, 1]) AS epoch), {_VISITS_CTE}
SELECT epoch, caption_id, position, batch, step FROM visits
"""

TRAINING_BATCHES_SQL = f"""
WITH {_RUN_CTES}, epochs AS (SELECT 0 AS epoch), {_VISITS_CTE}
SELECT batch, step,
    list(caption_id ORDER BY position) AS caption_ids,
    list(caption ORDER BY position) AS captions,
    sum(image_bytes)::BIGINT AS image_bytes
FROM visits JOIN items USING (caption_id)
GROUP BY batch, step
"""

STEP_SCHEDULE_SQL = f"""
WITH {_RUN_CTES},
steps AS (
    SELECT step, ((step - 1) // epoch_steps)::INT AS epoch,
        if(step % epoch_steps = 0, total - 16 * (epoch_steps - 1), 16)::INT AS samples
    FROM (SELECT *, unnest(range(1, least(200000, 999 * epoch_steps) + 1)) AS step FROM run)
)
SELECT *,
    (sum(samples) OVER (ORDER BY step))::BIGINT AS samples_seen,
    CASE
        WHEN step - 1 < 20000 THEN 1e-4 * ((step - 1) / 20000)
        ELSE 5e-5 * (1 + cos(pi() * (step - 1 - 20000) / 180000))
    END AS learning_rate,
    CASE WHEN step % 40000 = 0 THEN printf('unet_step_%06d', step) END AS checkpoint_name
FROM steps
"""

SAMPLES_SEEN_SQL = f"""
WITH {_RUN_CTES}, epochs AS (SELECT unnest(range(least(999, 200000 // epoch_steps + 1))) AS epoch FROM run), {_VISITS_CTE},
clusters AS (SELECT caption_id, cluster_id FROM items LEFT JOIN {KNOWN_CLUSTERS} USING (image_id, caption))
SELECT (40000 * ceil(step / 40000))::BIGINT AS checkpoint_step, cluster_id, label,
    count(*) AS visits, count(DISTINCT caption_id) AS captions
FROM visits JOIN clusters USING (caption_id) LEFT JOIN cluster_labels USING (cluster_id)
WHERE step <= 200000
GROUP BY ALL
"""

EPOCH_REMAINDERS_SQL = f"""
WITH {_RUN_CTES},
restarts AS (
    SELECT checkpoint_step, checkpoint_step // epoch_steps AS epoch
    FROM (SELECT *, unnest([40000, 80000, 120000, 160000]::BIGINT[]) AS checkpoint_step FROM run)
),
epochs AS (SELECT DISTINCT epoch FROM restarts), {_VISITS_CTE}
SELECT checkpoint_step, caption_id, visits.epoch, position, batch, step
FROM visits JOIN restarts ON visits.epoch = restarts.epoch AND step > checkpoint_step
"""
