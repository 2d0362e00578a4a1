"""Tests for the render result jobs, checked against pure-Python reference implementations."""

import hashlib
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from limnery.operators.renders import CELL_KEY
from limnery.plans import renders as jobs
from limnery.runtime.store import OutputFolder
from limnery.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.probes import crash_after_commits
from tests.support.tables import read_rows, write_project


def current(attempts: list[tuple]) -> dict[tuple, tuple]:
    """Return the render id and image of the latest attempt with a non-null image for each cell."""
    sorted_attempts = sorted(attempts, key=lambda row: (row[5], row[0]))
    return {row[1:5]: (row[0], row[6]) for row in sorted_attempts if row[6] is not None}


def read_current_renders(spark, output: str) -> dict[tuple, tuple]:
    rows = OutputFolder(spark, output).keyed_table("current", CELL_KEY).read().collect()
    assert len({row[:4] for row in rows}) == len(rows)
    return {row[:4]: (row.render_id, row.image) for row in rows}


def summarize_contact_sheet(
    tiles: dict[tuple, np.ndarray], num_rows: int, num_columns: int
) -> dict:
    height, width = (
        max(tile.shape[axis] for tile in tiles.values()) for axis in (0, 1)
    )

    def get_padded_tile(position: tuple) -> np.ndarray:
        tile = tiles.get(position, np.zeros((0, 0, 3), np.uint8))
        return np.pad(
            tile,
            [(0, height - tile.shape[0]), (0, width - tile.shape[1]), (0, 0)],
            constant_values=255,
        )

    sheet = np.vstack(
        [
            np.hstack([get_padded_tile((row, column)) for column in range(num_columns)])
            for row in range(num_rows)
        ]
    )
    return {
        "tiles": len(tiles),
        "width": num_columns * width,
        "height": num_rows * height,
        "pixel_sha256": hashlib.sha256(sheet.tobytes()).hexdigest(),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path, output, seed
):
    attempts = read_rows(odd_dir, "render_results")
    random.Random(seed).shuffle(attempts)
    projects = [
        write_project(tmp_path / str(part), render_results=attempts[part::3])
        for part in range(3)
    ]
    batches = [
        read_table(spark, project, "render_results")
        for project in [*projects, projects[0]]
    ]
    result_df = jobs.upsert_renders(spark, batches, output=output)
    assert read_current_renders(spark, output) == current(attempts)
    sizes = [(key, len(image)) for key, image in current(attempts).values()]
    assert sorted(result_df.select("render_id", "image_bytes").collect()) == sorted(
        sizes
    )
    assert spark.read.parquet(
        OutputFolder(spark, output).table("current").commits()[-1]
    ).isEmpty()


def test_interrupted_upsert_preserves_previous_table_state(
    spark, odd_dir, output, monkeypatch
):
    attempts_df = read_table(spark, odd_dir, "render_results")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_after_commits(patch, "current", 1)
        jobs.upsert_renders(
            spark, [attempts_df.filter("render_id < 100"), attempts_df], output=output
        )
    assert read_current_renders(spark, output) == current(
        [row for row in read_rows(odd_dir, "render_results") if row[0] < 100]
    )


def test_export_writes_images_and_rerun_restores_missing_files(spark, odd_dir, output):
    manifest = collect_by_key(
        "path", jobs.export_render_files(spark, odd_dir, output=output)
    )
    images = dict(current(read_rows(odd_dir, "render_results")).values())
    deleted_file, existing_file, *_ = (Path(output, "files", path) for path in manifest)
    deleted_file.unlink()
    original_mtime = existing_file.stat().st_mtime_ns
    assert_same_rows(
        jobs.export_render_files(spark, odd_dir, output=output), manifest.values()
    )
    assert existing_file.stat().st_mtime_ns == original_mtime
    root = Path(output, "files")
    files = {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
    assert files == {path: images[row["render_id"]] for path, row in manifest.items()}
    assert not list(Path(output).glob("_drafts/*"))

    existing_file.write_bytes(b"made-up file of someone else")
    with pytest.raises(Exception, match="already exists with other content"):
        jobs.export_render_files(spark, odd_dir, output=output)
    assert existing_file.read_bytes() == b"made-up file of someone else"


def test_parameter_sheets_tile_current_decodable_renders(spark, any_dir, output):
    sheets, undecodable_ids = defaultdict(dict), []
    cells = current(read_rows(any_dir, "render_results"))
    for (entry_id, step, num_steps, guidance), (render_id, image) in cells.items():
        if step == 200_000 and num_steps in (50, 75) and guidance in (5.0, 7.5):
            if plain.decode_rgb(image) is None:
                undecodable_ids.append(render_id)
            else:
                sheets[entry_id][num_steps == 75, guidance == 7.5] = plain.decode_rgb(
                    image
                )
    expected = [
        {"entry_id": entry_id, **summarize_contact_sheet(tiles, 2, 2)}
        for entry_id, tiles in sheets.items()
    ]
    assert_same_rows(
        jobs.compose_parameter_sheets(spark, any_dir, output=output), expected
    )

    stored_rows = collect_rows(OutputFolder(spark, output).table("sheets").read())
    assert sorted(key for row in stored_rows for key in row["undecodable"]) == sorted(
        undecodable_ids
    )
    assert all(
        hashlib.sha256(plain.decode_rgb(row["image"]).tobytes()).hexdigest()
        == row["pixel_sha256"]
        for row in stored_rows
        if row["tiles"]
    )


def test_evolution_sheets_paginate_prompts_per_workspace(spark, any_dir):
    entries_by_workspace = defaultdict(list)
    pages = defaultdict(dict)
    for entry_id, workspace_id, kind, phrase in sorted(
        read_rows(any_dir, "prompt_entries")
    ):
        if kind == "prompt" and phrase is not None:
            entries_by_workspace[workspace_id].append(entry_id)
    cells = current(read_rows(any_dir, "render_results"))
    for workspace_id, entry_ids in entries_by_workspace.items():
        for i, entry_id in enumerate(entry_ids):
            for row in range(5):
                _, image = cells.get(
                    (entry_id, 40_000 * (row + 1), 32, 7.5), (None, None)
                )
                if plain.decode_rgb(image) is not None:
                    pages[workspace_id, i // 3][row, i % 3] = plain.decode_rgb(image)
    expected = [
        {
            "workspace_id": workspace_id,
            "page": page,
            **summarize_contact_sheet(tiles, 5, 3),
        }
        for (workspace_id, page), tiles in pages.items()
    ]
    assert_same_rows(jobs.compose_evolution_sheets(spark, any_dir), expected)


@pytest.mark.parametrize(
    "job", [jobs.compose_parameter_sheets, jobs.compose_evolution_sheets]
)
def test_sheet_jobs_return_no_rows_without_renders(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
