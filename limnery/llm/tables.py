"""Schemas and reader for a project's corpus tables, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Any extra columns in the files are ignored."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )
