"""Jobs that run each corpus operator on the full tables in a data directory and report one row per input.

Reports contain counts and digests instead of the full text, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.errors import InputError
from limnery.llm.decontamination import decontaminate
from limnery.llm.inner_products import quantize_vector, top_inner_products
from limnery.llm.jaccard import find_near_duplicate_groups
from limnery.llm.language import fit_language_model, identify_languages
from limnery.llm.packing import SequenceCapacity, pack_pieces
from limnery.llm.quality import fit_quality_model, score_quality
from limnery.llm.quotes import format_conversations, link_replies
from limnery.llm.secrets import BASE_KINDS, scan_secrets
from limnery.llm.substrings import remove_repeated_passages
from limnery.llm.tables import read_corpus_table
from limnery.llm.token_ids import tokenize_into_pieces
from limnery.llm.toxicity import fit_toxicity_model, score_toxicity

_TOKENIZER_NAME = "byte_bpe_50k.json"


def document_languages(
    spark: SparkSession, data_dir: str, *, switch_penalty: float = 8.0
) -> DataFrame:
    """Predict the language of each document and of its spans.

    A quarter of the documents are excluded from training and flagged ``held_out`` for measuring accuracy.
    """
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, switch_penalty).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def benchmark_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = 10,
    min_coverage: float = 1.0,
) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and the number of items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark, min_words, min_coverage).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def threaded_conversations(
    spark: SparkSession, data_dir: str, *, page_messages: int = 256
) -> DataFrame:
    """Format each conversation as a chat transcript in reply order, with quoted text removed."""
    return format_conversations(
        link_replies(read_corpus_table(spark, data_dir, "conversations")), page_messages
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Label each document with the smallest id in its group of exact and near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words, min_percent).select(
        "doc_id", "n_shingles", "component_id"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the exact top-k neighbours by inner product of each embedding whose id is a multiple of ``query_every``.

    Components are first quantized to ``floor(scale * x)``, so that scores and ties are the same on any machine.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize_vector("embedding", scale)
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity and identify its toxic sentences.

    A quarter of the documents are flagged ``held_out``, and their labels are excluded from training.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold).select(
        *_prediction_columns(held_out, threshold), "toxic_sentences"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Assign each document piece to a training sequence and report a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or default_tokenizer_file(), capacity.max_tokens
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 20
) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, with a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document for quality, using its text and its ``n_chars`` metadata.

    A fifth of the documents are flagged ``held_out``, and their labels are excluded from training.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs,
        _read_labels(spark, data_dir, "quality").filter(~held_out),
        metadata=["n_chars"],
    )
    return score_quality(docs, model).select(*_prediction_columns(held_out, threshold))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to a folder that holds {_TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_NAME)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
