"""List the input files of a file-based DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAMES_PER_TASK = 4_096


def decode_file_uri(uri: Column) -> Column:
    """Decode a percent-encoded file URI to Hadoop's path string format."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"\A(\w+):///", "$1:/"
    )


def list_source_files(source_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file, including empty files, which produce no rows when read.

    The listing is parallelized directly in the JVM, since fetching it into Python takes one Py4J call per name.
    """
    spark = source_df.sparkSession
    scala = source_df.sparkSession._jvm.scala
    uris = scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    uris = scala.jdk.javaapi.CollectionConverters.asJava(uris)
    uris_rdd = spark._jsc.parallelize(uris, len(uris) // _NAMES_PER_TASK + 1).rdd()
    uris_dataset = spark._jsparkSession.createDataset(
        uris_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris_dataset.toDF(), spark).select(
        decode_file_uri(F.col("value")).alias("file_name")
    )
