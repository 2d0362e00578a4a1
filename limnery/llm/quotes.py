"""Reconstruct reply threads from quoted text, using only built-in DataFrame functions.

Lines starting with ``>`` are quotes, and each marker adds one nesting level. Quoted sentences and
lines are normalised, hashed and joined to the earliest message in the conversation that contains
them unquoted, which identifies each message's parent. Quotes are then removed, since the parent
precedes its reply in the output.

Conversations can be arbitrarily large: no step collects a whole conversation into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.llm.documents import clean_text
from limnery.llm.reply_order import order_depth_first
from limnery.operators.joins import lookup
from limnery.operators.ordering import with_sorted_position
from limnery.runtime.store import drop_staged, stage

_QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[ \t]*+>"
_QUOTED_PASSAGE_PATTERN = r"(?md)^(>++).*+(?:\n\1(?!>).*+)*+"
_QUOTED_LINE_OR_ATTRIBUTION_PATTERN = (
    r"(?md)^(?:>.*+|.*+(?<=(?:wrote|writes|said):[ \t]{0,8})(?=\s*+>))\n?"
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"

# Composite key of a message. Rows that match on all of these columns are duplicates.
_MESSAGE_KEY = ["conversation", "slot", "digest"]


def link_replies(messages: DataFrame, min_quote_chars: int = 12) -> DataFrame:
    """Return one row per message with its thread position, given (``conv_id``, ``turn``, ``role``, ``text``).

    Quotes and the "... wrote:" lines above them are removed from ``text``. ``position`` is the 0-based
    depth-first index, with siblings ordered by turn. ``parent_turn`` is the turn of the parent message
    and ``depth`` is the number of ancestors. ``quote_level`` is the nesting level of the quote that
    identified the parent, or null if the parent defaults to the previous message. ``n_quotes`` is the
    number of quoted passages.

    The parent is the earlier message quoted at the lowest nesting level. Ties are broken by the most
    quoted characters, then by the latest message. Sentences and lines with fewer than
    ``min_quote_chars`` alphanumeric characters are ignored when matching.

    Null text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turns
    sort first. Duplicate rows are dropped; distinct messages with the same turn are ordered by hash.
    """
    parsed = stage(_parse_messages(messages, min_quote_chars))
    numbered = with_sorted_position(
        parsed.select(*_MESSAGE_KEY, "turn").distinct(),
        "conversation",
        "turn",
        "digest",
    )
    numbered = numbered.withColumnRenamed("position", "message")
    conversation_stats = numbered.groupBy("conversation").agg(
        F.min("message").alias("top"), F.count("*").alias("size")
    )

    hashed = _deduplicate_messages(parsed, "fragments").join(
        numbered.drop("turn"), _MESSAGE_KEY
    )
    fragments = stage(hashed.select("conversation", "message", F.inline("fragments")))
    previous_message = F.when(F.col("message") > F.col("top"), F.col("message") - 1)
    tree = lookup(numbered, conversation_stats, ["conversation"]).join(
        _resolve_quoted_messages(fragments), "message", "left"
    )
    tree = stage(tree.withColumn("parent", F.coalesce("original", previous_message)))
    drop_staged(fragments)

    # Give each root message a unique negative join key, which matches no message and avoids skew on null.
    parent_key = F.coalesce("parent", -1 - F.col("message")).alias("parent")
    positions = tree.select(*_MESSAGE_KEY, "message", "quote_level", parent_key)
    positions = lookup(
        positions,
        numbered.select("message", "turn").toDF("parent", "parent_turn"),
        ["parent"],
    )
    positions = stage(positions.join(order_depth_first(tree), "message"))
    drop_staged(tree)
    texts = _deduplicate_messages(parsed, "conv_id", "turn", "role", "text", "n_quotes")
    output_columns = (
        "conv_id",
        "position",
        "turn",
        "parent_turn",
        "depth",
        "role",
        "text",
        "quote_level",
        "n_quotes",
    )
    return texts.join(positions, _MESSAGE_KEY).select(*output_columns)


def format_conversations(threaded: DataFrame, page_messages: int = 256) -> DataFrame:
    """Format the output of ``link_replies`` as chat transcripts of up to ``page_messages`` messages per row.

    Each row has ``conv_id``, ``page``, ``n_messages``, ``n_linked`` (messages linked by a quote),
    ``turns`` and ``parent_turns`` in reply order, and ``transcript``. Each message is rendered as a
    ``<|role|>`` line followed by its text. A null role is rendered as ``unknown``.
    """
    require_positive(page_messages=page_messages)
    formatted = F.format_string(
        "<|%s|>\n%s", F.coalesce("role", F.lit("unknown")), "text"
    )
    message = F.struct("position", "turn", "parent_turn", formatted.alias("written"))
    pages = threaded.groupBy(
        "conv_id", F.floor(F.col("position") / page_messages).alias("page")
    )
    counts = F.count("*").alias("n_messages"), F.count("quote_level").alias("n_linked")
    aggregated = pages.agg(
        *counts, F.sort_array(F.collect_list(message)).alias("messages")
    )
    turn_columns = {
        "turns": F.col("messages.turn"),
        "parent_turns": F.col("messages.parent_turn"),
    }
    return aggregated.withColumns(
        {**turn_columns, "transcript": F.array_join("messages.written", "\n")}
    ).drop("messages")


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Compute each row's message key, unquoted ``text``, and hashed ``fragments`` of that text and its quotes.

    A quote is a run of consecutive lines at the same nesting level, including their markers.
    """

    def hash_quote_fragments(quote: Column) -> Column:
        return _hash_fragments(
            quote, F.length(F.regexp_extract(quote, "^>+", 0)), min_chars
        )

    df = messages.select("conv_id", "turn", F.col("role").cast("string"), clean_text())
    normalised_text = F.regexp_replace(
        F.regexp_replace("text", r"\r\n?", "\n"), _QUOTE_MARKER_PATTERN, ">"
    )
    key_columns = {
        "conversation": F.to_json(F.array("conv_id")),
        "slot": F.to_json(F.array("turn")),
        "digest": F.xxhash64(F.isnull("role"), "role", "text"),
    }
    unquoted_text = F.btrim(
        F.regexp_replace("tidy", _QUOTED_LINE_OR_ATTRIBUTION_PATTERN, ""),
        F.lit(" \t\n"),
    )
    quotes = F.regexp_extract_all("tidy", F.lit(_QUOTED_PASSAGE_PATTERN), 0)
    df = df.withColumns({**key_columns, "tidy": normalised_text}).withColumns(
        {"text": unquoted_text, "quotes": quotes}
    )
    quoted_fragments = F.flatten(F.transform("quotes", hash_quote_fragments))
    fragments = F.concat(
        _hash_fragments(F.col("text"), F.lit(0), min_chars), quoted_fragments
    )
    return df.withColumns({"fragments": fragments, "n_quotes": F.size("quotes")}).drop(
        "tidy", "quotes"
    )


def _deduplicate_messages(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the message key and ``columns``, with one row per message.

    Duplicates are pruned before the shuffle, which a later join on the message key reuses.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_MESSAGE_KEY).orderBy("digest")
    )
    return (
        parsed.select(*_MESSAGE_KEY, *columns, row_number.alias("copy"))
        .filter(F.col("copy") == 1)
        .drop("copy")
    )


def _resolve_quoted_messages(fragments: DataFrame) -> DataFrame:
    """Return the parent (``original``) and ``quote_level`` of each ``message`` that has a matched quote."""
    # Even a very common sentence has a single original, so the join yields at most one row per quoted fragment.
    join_keys = ["conversation", "hash"]
    is_unquoted = F.col("level") == 0
    originals = (
        fragments.filter(is_unquoted)
        .groupBy(*join_keys)
        .agg(F.min("message").alias("original"))
    )
    matches = lookup(
        fragments.filter(~is_unquoted), originals, join_keys, "inner"
    ).filter(F.col("original") < F.col("message"))
    candidates = matches.groupBy("message", "level", "original").agg(
        F.sum("chars").alias("chars")
    )
    best_candidate = F.max(
        F.struct((-F.col("level")).alias("height"), "chars", "original")
    ).alias("best")
    quote_level = (-F.col("best.height")).alias("quote_level")
    return (
        candidates.groupBy("message")
        .agg(best_candidate)
        .select("message", "best.original", quote_level)
    )


def _hash_fragments(passage: Column, level: Column, min_chars: int) -> Column:
    """Hash a passage's sentences and lines after normalising them to lower-case alphanumerics.

    Sentences still match when a quote is re-wrapped, and lines still match when it is truncated mid-sentence.
    """
    fragments = F.concat(
        F.split(passage, _SENTENCE_END_PATTERN), F.split(passage, "\n")
    )
    normalised = F.array_distinct(
        F.transform(
            fragments, lambda x: F.lower(F.regexp_replace(x, r"[^\p{L}\p{N}]+", ""))
        )
    )
    return F.transform(
        F.filter(normalised, lambda x: F.length(x) >= max(min_chars, 1)),
        lambda x: F.struct(
            level.alias("level"),
            F.xxhash64(x).alias("hash"),
            F.length(x).alias("chars"),
        ),
    )
