"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but
the last preserve their input columns, so they can also be run and persisted individually.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnery.llm.decontamination import decontaminate
from limnery.llm.documents import clean_text, text_fingerprint
from limnery.llm.jaccard import find_near_duplicate_groups
from limnery.llm.jobs import default_tokenizer_file
from limnery.llm.language import fit_language_model, identify_languages
from limnery.llm.packing import pack_pieces
from limnery.llm.secrets import scan_secrets
from limnery.llm.tables import read_corpus_table
from limnery.llm.token_ids import tokenize_into_pieces
from limnery.runtime.store import drop_staged, stage

MIN_LANGUAGE_SCORE = 0.4
MAX_BENCHMARK_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null texts) or a language score below the threshold.

    The model is fitted on documents with a ``lang`` label. If none are labeled, only the letter check applies.
    """
    model = fit_language_model(docs)
    scored_df = identify_languages(_wrap_rows(docs), model)
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else F.col("n_letters") > 0
    )
    return scored_df.filter(is_accepted).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Texts with no words never match other texts. One row is kept per id, and rows with a null id are dropped.
    """
    min_ids = (
        find_near_duplicate_groups(docs)
        .filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(text_fingerprint())
    )
    unique_df = (
        _wrap_rows(docs)
        .withColumn("text", clean_text())
        .withColumn("copy", row_num)
        .filter(F.col("copy") == 1)
    )
    return unique_df.join(min_ids, "doc_id", "left_semi").select("row.*")


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated. Null texts stay null."""
    hits_df = decontaminate(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(
        hits_df.filter(F.col("n_hit") <= MAX_BENCHMARK_SHARE * F.col("n_words")),
        F.col("kept_text"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null texts stay null."""
    return _replace_text(scan_secrets(_wrap_rows(docs)), F.col("redacted_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and sequence position. A null text yields one token."""
    pieces_df = tokenize_into_pieces(docs, default_tokenizer_file())
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_df = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        drop_staged(previous_df)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text plus a ``row`` struct that protects the input columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _replace_text(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Unwrap the rows and replace ``text``, recomputing ``n_chars`` (if present) where the text changed."""
    row = F.col("row").withField("text", new_text)
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        n_chars = F.when(
            new_text.eqNullSafe(F.col("text")), F.col("row.n_chars")
        ).otherwise(F.length(new_text))
        row = row.withField("n_chars", n_chars)
    return wrapped_df.select(row.alias("row")).select("row.*")
