"""Jobs that fit k-means. The ``centers`` table they write is a drop-in replacement for ``cluster_centers``."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import (
    CLUSTERING_SAMPLE_SIZE,
    NUM_CLUSTERS,
    ENCODER_BATCH_SIZE,
    KMEANS_N_INIT,
    SEED,
    VECTOR_DIMS,
)
from limnery.errors import EmptyInputError, InputError
from limnery.functions.arrays import is_valid_vector
from limnery.functions.status import BAD_VECTOR, status_from_check, filter_valid_rows
from limnery.models import SentenceEncoder, pretrained, stand_ins
from limnery.operators import kmeans
from limnery.operators.centers import (
    assignments,
    deduplicate_valid_vectors,
    nearest_center_match,
)
from limnery.operators.encoding import embed
from limnery.operators.joins import lookup
from limnery.operators.refinement import refine_centers, get_resume_iteration
from limnery.operators.sampling import seeded_sample
from limnery.operators.vector_blocks import ClusterStats
from limnery.runtime.store import OutputFolder, create_small_dataframe, stage
from limnery.runtime.tasks import spread
from limnery.sources.captions import read_caption_texts
from limnery.sources.cluster_files import write_cluster_csv
from limnery.sources.tables import DataDir, read_table

log = logging.getLogger(__name__)


def cluster_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "nested",
    sample_size: int | None = None,
    k: int = NUM_CLUSTERS,
    starts: int = KMEANS_N_INIT,
    encoder: SentenceEncoder | None = None,
    model_name: str | None = None,
    models_dir: str = ".",
    batch_size: int = ENCODER_BATCH_SIZE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Cluster the training captions by topic: embed them, fit k-means and write the cluster CSV.

    All captions are clustered unless ``sample_size`` is given. Writes ``vectors``, ``centers``
    (including cluster sizes) and ``clusters_csv``.
    """
    encoder = resolve_encoder(spark, encoder, models_dir, model_name)
    folder = OutputFolder(spark, output, "cluster_captions")
    captions = read_caption_texts(spark, data_dir, layout).drop("split")
    if sample_size is not None:
        captions = seeded_sample(captions, "caption_id", sample_size, seed).drop(
            "position"
        )
    embeddings = embed(spread(captions, "caption_id"), encoder, batch_size)
    return cluster_embeddings(
        folder.table("vectors").replace(embeddings), folder, k, starts, seed
    )


def resolve_encoder(
    spark: SparkSession,
    encoder: SentenceEncoder | None,
    models_dir: str,
    model_name: str | None,
) -> SentenceEncoder:
    """Return ``encoder`` or the ONNX model at ``<models_dir>/<model_name>``, defaulting to word hashing."""
    if encoder and model_name:
        raise InputError("give an encoder or a model name, not both")
    if model_name:
        return pretrained.resolve_sentence_encoder(spark, models_dir, model_name)
    return encoder or stand_ins.word_hash_encoder()


def cluster_embeddings(
    embeddings: DataFrame, folder: OutputFolder, k: int, starts: int, seed: int
) -> DataFrame:
    """Fit k-means on embeddings and write the centers and cluster CSV. Shared by batch and streaming jobs."""
    best_fit = kmeans.fit(embeddings, k, starts, seed)
    _write_centers(best_fit, folder)
    cluster_id = nearest_center_match("embedding", best_fit.model)["cluster_id"]
    clustered = stage(
        embeddings.select(
            "caption_id", "image_id", "caption", cluster_id.alias("cluster_id")
        )
    )
    log.info("cluster CSV written to %s", write_cluster_csv(clustered, folder))
    log.info("captions per cluster: %s", dict(enumerate(best_fit.sizes.tolist())))
    return clustered


def kmeans_vectors(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    k: int = NUM_CLUSTERS,
    starts: int = KMEANS_N_INIT,
    seed: int = SEED,
    dims: int = VECTOR_DIMS,
    output: str | None = None,
) -> DataFrame:
    """Cluster precomputed vectors and compute each vector's squared distance to its cluster mean.

    Writes ``assignments``, partitioned by status to separate invalid vectors, and ``model``, the fit as one row.
    The model's ``centers`` are also written as a table, from which other jobs reproduce the same assignments.
    """
    folder = OutputFolder(spark, output, "kmeans_vectors")
    raw_vectors = read_table(spark, data_dir, "caption_vectors")
    best_fit = kmeans.fit(deduplicate_valid_vectors(raw_vectors, dims), k, starts, seed)
    _write_centers(best_fit, folder)
    model_columns = {
        "seed": [seed],
        "starts": [starts],
        "cost": [best_fit.cost],
        "centers": [best_fit.centers.tolist()],
    }
    folder.table("model").replace(create_small_dataframe(spark, model_columns))
    is_valid = is_valid_vector("embedding", dims)
    match = nearest_center_match(
        F.when(is_valid, F.col("embedding")), best_fit.model, measure_to=best_fit.means
    )
    assigned = raw_vectors.withColumn("match", match).select(
        "caption_id",
        "match.cluster_id",
        "match.sq_distance",
        status_from_check(is_valid, BAD_VECTOR).alias("status"),
    )
    return filter_valid_rows(
        folder.table("assignments").replace(
            assigned.dropDuplicates(["caption_id"]), ["status"]
        )
    )


def kmeans_restart_costs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    k: int = NUM_CLUSTERS,
    starts: int = KMEANS_N_INIT,
    seed: int = SEED,
    dims: int = VECTOR_DIMS,
) -> DataFrame:
    """Compare the cost of each k-means restart, to show how sensitive the fit is to initialization."""
    restart_stats = kmeans.fit_kmeans_restarts(
        _read_vectors(spark, data_dir, dims), k, starts, seed
    )
    columns = {
        "start_no": pa.array(range(starts), pa.int32()),
        "vectors": [stats.sizes.sum() for stats in restart_stats],
        "centers": [stats.centers.tolist() for stats in restart_stats],
        "cost": [stats.cost for stats in restart_stats],
        "chosen": [
            restart == kmeans.select_best_restart(restart_stats)
            for restart in range(starts)
        ],
    }
    return create_small_dataframe(spark, columns)


def kmeans_sample_then_assign(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    sample_size: int = CLUSTERING_SAMPLE_SIZE,
    k: int = NUM_CLUSTERS,
    starts: int = KMEANS_N_INIT,
    seed: int = SEED,
    dims: int = VECTOR_DIMS,
    output: str | None = None,
) -> DataFrame:
    """Fit k-means on a seeded sample, then assign every valid vector to a cluster. Writes ``centers``."""
    folder = OutputFolder(spark, output, "kmeans_sample_then_assign")
    raw_vectors = read_table(spark, data_dir, "caption_vectors")
    sample = stage(
        seeded_sample(
            deduplicate_valid_vectors(raw_vectors, dims),
            "caption_id",
            sample_size,
            seed,
        )
    )
    centers = _write_centers(kmeans.fit(sample, k, starts, seed), folder)
    assigned = lookup(
        filter_valid_rows(assignments(raw_vectors, centers, dims)),
        sample.select("caption_id", "position"),
        ["caption_id"],
    )
    return assigned.select(
        "caption_id", F.col("position").isNotNull().alias("in_sample"), "cluster_id"
    )


def kmeans_fixed_rounds(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    k: int = NUM_CLUSTERS,
    rounds: int = 5,
    seed: int = SEED,
    dims: int = VECTOR_DIMS,
    output: str | None = None,
) -> DataFrame:
    """Run a fixed number of k-means iterations, initialized from a seeded sample of ``k`` vectors.

    The fit is deterministic, so cluster ids and their labels stay valid across reruns.
    Writes ``centers``.
    """
    folder = OutputFolder(spark, output, "kmeans_fixed_rounds")
    centers_table = folder.table("centers")
    folder.pin(
        {"k": k, "rounds": rounds, "seed": seed, "dims": dims},
        resuming=get_resume_iteration(centers_table) > 0,
    )
    vectors = _read_vectors(spark, data_dir, dims)
    sample = seeded_sample(vectors, "caption_id", k, seed)
    initial_centers = stage(
        sample.select(
            F.col("position").alias("cluster_id"), F.col("embedding").alias("center")
        )
    )
    if initial_centers.isEmpty():
        raise EmptyInputError("there are no usable vectors to cluster")
    fitted = refine_centers(
        vectors,
        initial_centers,
        centers_table,
        dims=dims,
        max_rounds=rounds,
        tolerance=None,
        save_every=rounds,
    )
    return fitted.select("cluster_id", "size", "center")


def refine_saved_centers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tolerance: float = 1e-4,
    max_rounds: int = 100,
    save_every: int = 10,
    dims: int = VECTOR_DIMS,
    output: str | None = None,
) -> DataFrame:
    """Warm-start k-means from the saved centers and fit the current vectors, preserving cluster ids.

    The fit has converged when the sum of squared center shifts is at most ``tolerance``. The previous
    model is saved as ``start_centers``. The ``centers`` table is checkpointed every ``save_every``
    iterations, and an interrupted run resumes from the last checkpoint.
    """
    folder = OutputFolder(spark, output, "refine_saved_centers")
    initial_centers_table = folder.table("start_centers")
    centers_table = folder.table("centers")
    resuming = get_resume_iteration(centers_table) > 0
    folder.pin(
        {"tolerance": tolerance, "max_rounds": max_rounds, "dims": dims}, resuming
    )
    if not resuming:
        initial_centers_table.replace(read_table(spark, data_dir, "cluster_centers"))
    refined = refine_centers(
        _read_vectors(spark, data_dir, dims),
        initial_centers_table.read(),
        centers_table,
        dims=dims,
        max_rounds=max_rounds,
        tolerance=tolerance,
        save_every=save_every,
    )
    return refined.select("cluster_id", "size", "center", "rounds")


def _read_vectors(spark: SparkSession, data_dir: DataDir, dims: int) -> DataFrame:
    return deduplicate_valid_vectors(
        read_table(spark, data_dir, "caption_vectors"), dims
    )


def _write_centers(stats: ClusterStats, folder: OutputFolder) -> DataFrame:
    return folder.table("centers").replace(
        stats.model.to_frame(folder.spark, size=stats.sizes)
    )
