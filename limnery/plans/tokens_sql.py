"""DuckDB reference queries for the jobs in ``tokens``."""

from limnery.plans.shared_sql import TEXTS, TRAINING_TEXTS, words

VOCABULARY_SQL = f"""
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) + 3)::INT AS token_id, count(*) AS occurrences
FROM (SELECT unnest({words("caption")}) AS word FROM {TRAINING_TEXTS})
GROUP BY word
"""

TOKENIZED_CAPTIONS_SQL = f"""
WITH captions AS (SELECT caption_id, split, {words("caption")} AS words FROM {TEXTS}),
slots AS (SELECT caption_id, unnest(words) AS word, generate_subscripts(words, 1) AS slot FROM captions),
sequences AS (
    SELECT caption_id, list(coalesce(token_id, 3) ORDER BY slot) AS ids
    FROM slots LEFT JOIN ({VOCABULARY_SQL}) USING (word)
    WHERE slot <= 75
    GROUP BY caption_id
)
SELECT caption_id, split,
    list_resize([1] || coalesce(ids, []) || [2], 77, 0) AS input_ids,
    list_transform(input_ids, lambda id: (id <> 0)::INT) AS attention_mask,
    len(words) > 75 AS truncated
FROM captions LEFT JOIN sequences USING (caption_id)
"""

PADDED_SOURCE_IDS_SQL = """
SELECT caption_id,
    list_resize([49406] || ids[1:75], 77, 49407) AS input_ids,
    list_transform(range(77), lambda slot: (slot < len(ids) + 2)::INT) AS attention_mask,
    len(ids) > 75 AS truncated
FROM (
    SELECT DISTINCT caption_id, list_filter(sentences.token_ids, lambda id: id IS NOT NULL) AS ids
    FROM caption_records
    WHERE sentences.token_ids IS NOT NULL
)
"""

TRUNCATION_SQL = f"""
SELECT split,
    count(*) AS captions,
    count(*) FILTER (n = 0) AS wordless,
    count(*) FILTER (n > 75) AS truncated,
    sum(greatest(n - 75, 0))::BIGINT AS words_lost,
    max(n)::INT AS max_words,
    sum(77 - (least(n, 75) + 2)) / (77 * count(*)) AS padding_share
FROM (SELECT split, len({words("caption")}) AS n FROM {TEXTS})
GROUP BY split
"""
