"""DuckDB subqueries shared by the reference queries of several jobs.

The SQL modules are straightforward reference implementations that assume default parameters and are
not optimized for scale. They document what each job returns, and the tests compare the jobs against them.
"""


def is_finite_sql(array: str) -> str:
    """Return a predicate that checks that the array is non-empty and contains only finite numbers."""
    return f"coalesce(len({array}) > 0 AND len(list_filter({array}, lambda x: isfinite(x))) = len({array}), false)"


def words(text: str) -> str:
    """Return an expression that splits text into lowercase words."""
    return f"regexp_extract_all(lower({text}), '[a-z0-9]+')"


def slug(text: str) -> str:
    """Return an expression that slugifies text for use as a file name."""
    return f"trim(regexp_replace(lower({text}), '[^a-z0-9]+', '_', 'g'), '_')"


def squared_distance(left: str, right: str) -> str:
    """Return an expression for the squared Euclidean distance between two arrays."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2))"


def nearest_center_sql(vectors: str, centers: str) -> str:
    """Return a subquery that adds the nearest center's ``cluster_id`` and ``sq_distance`` to each vector."""
    return f"""(
        SELECT caption_id, embedding, cluster_id, {squared_distance("embedding", "center")} AS sq_distance
        FROM {vectors}, {centers}
        QUALIFY row_number() OVER (PARTITION BY caption_id ORDER BY sq_distance, cluster_id) = 1
    )"""


def cluster_means_sql(assignments: str) -> str:
    """Return a subquery for the ``size`` and ``mean`` of each non-empty cluster."""
    return f"""(
        SELECT cluster_id, max(size) AS size, list(value ORDER BY slot) AS mean
        FROM (
            SELECT cluster_id, slot, count(*) AS size, avg(embedding[slot]::DOUBLE) AS value
            FROM (SELECT *, generate_subscripts(embedding, 1) AS slot FROM {assignments})
            GROUP BY cluster_id, slot
        )
        GROUP BY cluster_id
    )"""


NESTED_ROWS = "(SELECT DISTINCT caption_id, image_id, split, sentences.raw AS caption, image FROM caption_records)"
LIST_ROWS = "(SELECT DISTINCT caption_id, image_id, split, sentences_raw[1] AS caption, image FROM caption_lists)"
TEXTS = f"(SELECT caption_id, image_id, split, caption FROM {NESTED_ROWS} WHERE caption IS NOT NULL)"
TRAINING_TEXTS = (
    f"(SELECT caption_id, image_id, caption FROM {TEXTS} WHERE split = 'train')"
)

KNOWN_CLUSTERS = "(SELECT image_id, caption, min(cluster_id) AS cluster_id FROM cluster_rows GROUP BY ALL)"

VECTORS = f"(SELECT DISTINCT * FROM caption_vectors WHERE len(embedding) = 64 AND {is_finite_sql('embedding')})"
CENTERS = f"(SELECT * FROM cluster_centers WHERE len(center) = 64 AND {is_finite_sql('center')})"
ASSIGNED_VECTORS = nearest_center_sql(VECTORS, CENTERS)

OUTPUT_ERRORS = f"""(
    SELECT *,
        CASE WHEN usable THEN len(noise) END AS elements,
        CASE WHEN usable THEN {squared_distance("prediction", "noise")} END AS squared_error
    FROM (
        SELECT DISTINCT *, {is_finite_sql("noise")} AND {is_finite_sql("prediction")} AND len(noise) = len(prediction) AS usable
        FROM denoiser_outputs
    )
)"""
VALID_EXAMPLES = f"(SELECT * FROM {OUTPUT_ERRORS} WHERE usable)"

PROMPTS = """(
    SELECT entry_id, workspace_id, phrase AS prompt FROM prompt_entries WHERE kind = 'prompt' AND phrase IS NOT NULL
)"""
CHECKPOINT_STEPS = "[40000, 80000, 120000, 160000, 200000]::BIGINT[]"

LATEST_RENDERS = """(
    SELECT * FROM render_results
    WHERE image IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entry_id, checkpoint_step, num_steps, guidance ORDER BY finished_at DESC, render_id DESC
    ) = 1
)"""
