"""DuckDB reference queries for the jobs in ``samples``."""

from limnery.plans.shared_sql import TRAINING_TEXTS

SHUFFLED_CAPTIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY md5('42:' || caption_id), caption_id) - 1 AS position FROM {TRAINING_TEXTS}
"""

CAPTION_SAMPLE_SQL = f"SELECT * FROM ({SHUFFLED_CAPTIONS_SQL}) WHERE position < 1000"

NESTED_SAMPLES_SQL = f"""
SELECT caption_id, image_id, caption,
    CASE WHEN position < 1000 THEN 1000 WHEN position < 50000 THEN 50000 ELSE 300000 END AS smallest_sample
FROM ({SHUFFLED_CAPTIONS_SQL})
WHERE position < 300000
"""

FIRST_CAPTIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY caption_id) - 1 AS position FROM {TRAINING_TEXTS} QUALIFY position < 1000
"""
