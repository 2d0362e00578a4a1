"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = "found earlier digest row copy key score label position length rank start check size root spans block".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "é",
    "日本語のテキスト",
    "\0",
    "a b c",
]


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words. Different seeds produce sequences with no long n-grams in common."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples or texts numbered from 0, and add the conflicting columns."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    return add_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    ).repartition(num_partitions)


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add any ``CONFLICTING_COLUMNS`` that are not already present."""
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id LONG, label INT").coalesce(1)
