"""Single-machine reference implementations of the jobs, written for clarity rather than speed."""

import csv
import hashlib
import io
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from limnery.functions import png
from tests.support.tables import read_rows


def words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def shuffle_keys(keys, *prefix) -> list:
    """Shuffle keys deterministically by sorting on an MD5 hash seeded with ``prefix``."""
    return sorted(
        keys,
        key=lambda key: (
            hashlib.md5(":".join(map(str, (*prefix, key))).encode()).hexdigest(),
            key,
        ),
    )


def read_caption_rows(data_dir: str, layout: str = "nested") -> dict[int, dict]:
    """Read the deduplicated caption rows for a layout, keyed by caption ID."""
    rows = {}
    table = "caption_records" if layout == "nested" else "caption_lists"
    for caption_id, image_id, image, text, split in read_rows(data_dir, table):
        caption = text["raw" if layout == "nested" else 0] if text else None
        rows[caption_id] = {
            "image_id": image_id,
            "image": image,
            "caption": caption,
            "split": split,
        }
    return rows


def read_training_captions(data_dir: str, layout: str = "nested") -> dict[int, dict]:
    """Read the deduplicated training rows that have a non-null caption."""
    rows = read_caption_rows(data_dir, layout).items()
    return {
        key: row
        for key, row in rows
        if row["split"] == "train" and row["caption"] is not None
    }


def get_rejection_reason(row: dict) -> str | None:
    """Return the reason a caption row is unusable for training, or None if it is valid."""
    if row["caption"] is None:
        return "missing_caption"
    if row["image"] is None:
        return "missing_image"
    return None if decode_rgb(row["image"]) is not None else "bad_image"


def decode_rgb(image: bytes | None) -> np.ndarray | None:
    parsed_png = png.parse_png(image)
    return parsed_png and png.to_rgb(parsed_png)


def token_ids(data_dir: str):
    """Return a function that encodes text as 77 token IDs using the project's training vocabulary."""
    texts = [row["caption"] for row in read_training_captions(data_dir).values()]
    counts = Counter(word for text in texts for word in words(text))
    vocabulary = {
        word: rank + 4
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word))
        )
    }
    return lambda text: [
        1,
        *(vocabulary.get(word, 3) for word in words(text)[:75]),
        2,
        *[0] * 75,
    ][:77]


def is_finite_array(array: list | None) -> bool:
    return bool(array) and None not in array and bool(np.isfinite(array).all())


def read_valid_vectors(data_dir: str, table: str) -> dict[int, np.ndarray]:
    """Read the finite, 64-dimensional vectors or cluster centers, keyed by ID in ascending order."""
    rows = {
        key: array
        for key, array in read_rows(data_dir, table)
        if is_finite_array(array) and len(array) == 64
    }
    return {key: np.array(rows[key]) for key in sorted(rows)}


def pairwise_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from every point to every center."""
    return np.stack(
        [np.square(points - center).sum(axis=1) for center in centers], axis=1
    )


def run_lloyd_kmeans(
    points: np.ndarray, centers: np.ndarray, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers, last-iteration cluster sizes and iteration count."""
    for iteration in range(1, max_iterations + 1):
        assignments = pairwise_squared_distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [
                (
                    points[assignments == k].mean(axis=0)
                    if k in assignments
                    else old_center
                )
                for k, old_center in enumerate(centers)
            ]
        )
        center_shift, centers = np.square(new_centers - centers).sum(), new_centers
        if center_shift <= tolerance:
            break
    return centers, np.bincount(assignments, minlength=len(centers)), iteration


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centers = [rng.choice(points)]
        min_distances = pairwise_squared_distances(points, centers)[:, 0]
        while len(centers) < k and min_distances.any():
            centers.append(rng.choice(points, p=min_distances / min_distances.sum()))
            min_distances = np.minimum(
                min_distances, pairwise_squared_distances(points, centers[-1:])[:, 0]
            )
        costs.append(
            pairwise_squared_distances(
                points, run_lloyd_kmeans(points, np.array(centers), 1e-6, 50)[0]
            )
            .min(axis=1)
            .sum()
        )
    return min(costs)


def assert_valid_clustering(
    points: np.ndarray, clusters: np.ndarray, k: int
) -> np.ndarray:
    """Validate a k-means result and return each point's squared distance to its cluster mean."""
    assert 0 <= clusters.min() and clusters.max() < min(k, len(points))
    assignments = set(zip(map(tuple, points), clusters))
    assert len(assignments) == len(dict(assignments)), "equal vectors were split"
    cluster_ids, cluster_indices = np.unique(clusters, return_inverse=True)
    distances = pairwise_squared_distances(
        points, [points[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    assigned_distances = distances[np.arange(len(points)), cluster_indices]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 1.1 * best_kmeans_cost(points, k) + 1e-9
    return assigned_distances


def parse_cluster_csv(content: str | None) -> tuple[list[str] | None, list[dict], int]:
    """Parse a cluster file with Python's csv module and return the header, valid records and malformed record count."""
    rows, parse_errors = [], 0
    try:
        rows.extend(
            filter(
                None, csv.reader(io.StringIO(content or "", newline=""), strict=True)
            )
        )
    except csv.Error:
        parse_errors = 1
    if not rows:
        return None, [], 0
    header, *records = rows
    complete_records = [
        dict(zip(header, record)) for record in records if len(record) == len(header)
    ]
    valid_records = [
        {
            "image_ref": fields.get("imgid", fields.get("image_id", "N/A")) or None,
            "caption": fields.get("caption", "N/A") or None,
            "cluster_id": int(fields["cluster_id"]),
        }
        for fields in complete_records
        if re.fullmatch("[0-9]{1,18}", fields.get("cluster_id", ""))
    ]
    return header, valid_records, len(records) - len(valid_records) + parse_errors


class TrainingSample(NamedTuple):
    epoch: int
    position: int
    batch: int
    step: int
    key: int


def iter_training_samples(keys, schedule) -> Iterator[TrainingSample]:
    """Yield samples in training order, ignoring the schedule's step and epoch limits."""
    step = 0
    for epoch in itertools.count():
        for position, key in enumerate(shuffle_keys(keys, schedule.seed, epoch)):
            step += position % (schedule.batch_size * schedule.accumulation) == 0
            yield TrainingSample(
                epoch, position, position // schedule.batch_size, step, key
            )


def visits(keys, schedule) -> Iterator[TrainingSample]:
    """Iterate over samples in training order until the step or epoch limit is reached."""
    return itertools.takewhile(
        lambda sample: sample.step <= schedule.max_steps
        and sample.epoch < schedule.max_epochs,
        iter_training_samples(keys, schedule),
    )
