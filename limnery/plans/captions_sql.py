"""DuckDB reference queries for the jobs in ``captions``."""

from limnery.plans.shared_sql import LIST_ROWS, NESTED_ROWS, TEXTS

LEAN_CAPTIONS_SQL = (
    f"SELECT caption_id, image_id, caption FROM {NESTED_ROWS} WHERE split = 'train'"
)

LEAN_LIST_CAPTIONS_SQL = (
    f"SELECT caption_id, image_id, caption FROM {LIST_ROWS} WHERE split = 'train'"
)

MERGED_RELEASES_SQL = f"""
SELECT caption_id,
    coalesce(later.image_id, earlier.image_id) AS image_id,
    coalesce(later.split, earlier.split) AS split,
    coalesce(later.caption, earlier.caption) AS caption,
    CASE
        WHEN later.caption IS NULL THEN 'kept'
        WHEN earlier.caption IS NULL THEN 'inserted'
        WHEN (earlier.image_id, earlier.split, earlier.caption) = (later.image_id, later.split, later.caption)
            THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM {TEXTS} AS earlier
FULL JOIN (SELECT * FROM {LIST_ROWS} WHERE caption IS NOT NULL) AS later USING (caption_id)
"""

DATASET_SIZES_SQL = """
WITH delivered AS (
    SELECT 'nested' AS layout, split, caption_id, image_id, sentences.raw AS caption FROM caption_records
    UNION ALL
    SELECT 'list', split, caption_id, image_id, sentences_raw[1] FROM caption_lists
)
SELECT layout, split,
    count(*) AS delivered_rows,
    count(DISTINCT caption_id) AS captions,
    count(DISTINCT image_id) AS images,
    count(DISTINCT caption_id) FILTER (caption IS NOT NULL) AS captions_with_text,
    max(per_image) AS max_captions_per_image
FROM (SELECT *, count(DISTINCT caption_id) OVER (PARTITION BY layout, split, image_id) AS per_image FROM delivered)
GROUP BY layout, split
"""
