"""DuckDB SQL reference queries for the jobs in ``encodings``."""

from limnery.plans.shared_sql import TRAINING_TEXTS, words

WORD_HASH_VECTORS_SQL = f"""
WITH hashed AS (
    SELECT caption_id, image_id, list_transform({words("caption")}, lambda word: {{
        'slot': ('0x' || md5(word)[1:8])::BIGINT % 64,
        'sign': 1 - 2 * (('0x' || md5(word)[16])::INT % 2)
    }}) AS hits
    FROM {TRAINING_TEXTS}
),
summed AS (
    SELECT caption_id, image_id, list_transform(range(64), lambda slot:
        coalesce(list_sum(list_transform(hits, lambda hit: if(hit.slot = slot, hit.sign, 0))), 0)::DOUBLE
    ) AS sums
    FROM hashed
)
SELECT caption_id, image_id, list_transform(sums, lambda x: if(norm = 0, 0, x / norm)::FLOAT) AS embedding
FROM (SELECT *, sqrt(list_dot_product(sums, sums)) AS norm FROM summed)
"""
