"""DuckDB reference queries for the final results of the streaming jobs in ``captions``."""

from limnery.plans.encodings_sql import WORD_HASH_VECTORS_SQL
from limnery.plans.shared_sql import NESTED_ROWS

LANDED_CAPTIONS_SQL = f"""
SELECT caption_id, image_id, split, caption, octet_length(image) AS image_bytes
FROM {NESTED_ROWS}
WHERE caption IS NOT NULL AND image IS NOT NULL
"""

STREAMED_VECTORS_SQL = WORD_HASH_VECTORS_SQL
