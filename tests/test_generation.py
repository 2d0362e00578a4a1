"""Tests for rendering with a user-supplied model: model calls, stored images, crash recovery and file export."""

import hashlib
import itertools
from collections import Counter
from urllib.parse import unquote
from xml.etree import ElementTree

import numpy as np
import pytest

from limnery.models.stand_ins import swatch_renderer
from limnery.operators import grids
from limnery.plans import generation
from limnery.runtime.session import task_slots
from limnery.runtime.store import OutputFolder
from limnery.sources.tables import Project, read_table
from limnery.sources.workspaces import list_folders, create_prompt_entries
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.probes import TaskLog, get_physical_plan, crash_after_commits
from tests.support.tables import write_project

JOBS = [
    generation.generate_prompt_matrix,
    generation.generate_all_combinations,
    generation.generate_listed_prompts,
    generation.generate_parameter_grids,
    generation.generate_checkpoint_evolution,
]


def make_recording_loader(call_log: TaskLog, load_log: TaskLog):
    def load(workspace_id, checkpoint_name):
        load_log.note([workspace_id, checkpoint_name])
        model = swatch_renderer()(workspace_id, checkpoint_name)

        def render(*request):
            call_log.note([workspace_id, *request])
            return model(*request)

        return render

    return load


def write_prompt_project(
    folder, phrases: list[str], first_id: int = 0, names: tuple = ()
) -> str:
    entries = [
        (entry_id, 1, "prompt", phrase)
        for entry_id, phrase in enumerate(phrases, first_id)
    ]
    listing = [
        (1, "model" if name.startswith("unet") else "prompt_grids", name)
        for name in names
    ]
    return write_project(folder, prompt_entries=entries, folder_entries=listing)


@pytest.mark.parametrize("job", JOBS)
def test_each_image_is_rendered_once_and_exported(
    spark, odd_dir, tmp_path, output, job
):
    call_log = TaskLog(tmp_path)
    cells = collect_rows(
        job(
            spark,
            odd_dir,
            renderer=make_recording_loader(call_log, TaskLog(tmp_path)),
            output=output,
        )
    )
    assert_same_rows(
        job(
            spark,
            odd_dir,
            renderer=make_recording_loader(call_log, TaskLog(tmp_path)),
            output=output,
        ),
        cells,
    )
    expected_calls = [
        (cell["workspace_id"], cell["prompt"], cell["num_steps"], cell["guidance"])
        for cell in cells
        if cell["image_bytes"]
    ]
    assert Counter(map(tuple, call_log.entries())) == Counter(expected_calls)

    stored_rows = OutputFolder(spark, output).table("pictures").read().collect()
    assert (
        len({(row.workspace_id, row.folder, row.file_name) for row in stored_rows})
        == len(stored_rows)
        == len(expected_calls)
    )
    assert all(
        row.image
        == swatch_renderer()(1, row.checkpoint_name)(
            row.prompt, row.num_steps, row.guidance
        )
        for row in stored_rows
    )

    root = tmp_path / "files"
    manifest = collect_by_key(
        "path",
        generation.export_generated_files(
            spark, output, page_size=3, output=str(tmp_path)
        ),
    )
    files = {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.glob("workspace_*/**/*")
        if path.is_file()
    }
    assert {path: row["sha256"] for path, row in manifest.items()} == {
        path: hashlib.sha256(data).hexdigest() for path, data in files.items()
    }
    exported_images = [
        files[path] for path in files if manifest[path]["kind"] == "picture"
    ]
    assert Counter(exported_images) == Counter(row.image for row in stored_rows)
    sheets = [
        plain.decode_rgb(files[path])
        for path in files
        if manifest[path]["kind"] == "sheet"
    ]
    assert (
        sum(np.count_nonzero(sheet.min(axis=2) < 255) for sheet in sheets)
        == len(expected_calls) * 16 * 16
    )
    assert max(max(sheet.shape) for sheet in sheets) <= 3 * 16

    linked_images, captions = [], []
    for svg_path in root.glob("workspace_*/**/*.svg"):
        svg_tree = ElementTree.parse(svg_path)
        linked_images += [
            (svg_path.parent / unquote(image.get("href"))).read_bytes()
            for image in svg_tree.findall("{*}image")
        ]
        captions += [
            plain.words(text.text or "") for text in svg_tree.findall("{*}text")
        ]
    assert Counter(linked_images) == Counter(exported_images)
    expected_captions = [
        text
        for cell in cells
        for text in (cell.get("col_title", cell["prompt"]), cell.get("row_label"))
    ]
    if job is generation.generate_checkpoint_evolution:
        # This job's sheets span multiple pages, and each page repeats its row and column captions.
        for caption_col, axis, cross_axis in (
            ("col_title", "col_idx", "row_idx"),
            ("row_label", "row_idx", "col_idx"),
        ):
            caption_by_position = {
                (cell["workspace_id"], cell[axis]): cell[caption_col]
                for cell in cells
                if not cell[cross_axis]
            }
            page_start_cells = [
                cell for cell in cells if cell[cross_axis] and cell[cross_axis] % 3 == 0
            ]
            expected_captions += [
                caption_by_position[cell["workspace_id"], cell[axis]]
                for cell in page_start_cells
            ]
    assert sorted(captions) == sorted(
        plain.words(text) for text in expected_captions if text is not None
    )


def test_resume_after_crash_renders_only_missing_images(
    spark, tmp_path, output, monkeypatch
):
    prompts = [f"kite {index}" for index in range(10 * task_slots(spark))]
    project = write_prompt_project(tmp_path, prompts)
    call_log = TaskLog(tmp_path)
    options = {
        "renderer": make_recording_loader(call_log, TaskLog(tmp_path)),
        "pictures_per_task": 1,
        "output": output,
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_after_commits(patch, "pictures", 1)
        generation.generate_listed_prompts(spark, project, **options)
    assert 0 < len(call_log.entries()) < len(prompts)
    assert_same_rows(
        generation.generate_listed_prompts(spark, project, **options),
        generation.generate_listed_prompts(spark, project),
    )
    assert sorted(call[1] for call in call_log.entries()) == sorted(prompts)


def test_file_name_reassigned_to_another_prompt_is_rerendered(spark, tmp_path, output):
    def load(*_):
        return lambda prompt, *_: prompt.encode()

    generation.generate_listed_prompts(
        spark,
        write_prompt_project(tmp_path, ["old"], first_id=5),
        renderer=load,
        output=output,
    )
    cells_df = generation.generate_listed_prompts(
        spark, write_prompt_project(tmp_path, ["newer"]), renderer=load, output=output
    )
    assert sorted(cells_df.select("file_name", "image_bytes").collect()) == [
        ("specific_000.png", 5),
        ("specific_001.png", 3),
    ]


def test_checkpoint_is_reused_across_prompts_and_large_workspace_is_split_across_tasks(
    spark, tmp_path
):
    project = write_prompt_project(
        tmp_path, ["a kite"] * 600, names=("unet_step_000001", "unet_step_000002")
    )
    load_log = TaskLog(tmp_path)
    generation.generate_checkpoint_evolution(
        spark,
        project,
        checkpoint_steps=[1, 2],
        renderer=make_recording_loader(TaskLog(tmp_path), load_log),
    )
    assert {name for _, name in load_log.entries()} == {
        "unet_step_000001",
        "unet_step_000002",
    }
    assert 3 <= len(load_log.entries()) <= 10


def test_workspaces_with_missing_checkpoints_are_reported(
    spark, odd_dir, output, caplog
):
    generation.generate_checkpoint_evolution(spark, odd_dir, output=output)
    skipped = dict(
        OutputFolder(spark, output).table("skipped_workspaces").read().collect()
    )
    assert {workspace_id: len(names) for workspace_id, names in skipped.items()} == {
        3: 4,
        4: 5,
        5: 1,
        6: 5,
        8: 5,
    }
    assert "5 workspaces lack a checkpoint" in caplog.text


def test_grids_with_colliding_paths_and_previous_runs_are_preserved(
    spark, tmp_path, output
):
    options = {
        "step_counts": [5, 10, 15],
        "guidance_scales": [3, 7.5],
        "output": output,
    }
    cells_df = generation.generate_parameter_grids(
        spark,
        write_prompt_project(
            tmp_path, ["A kite", "a kite!"], names=("unet_step_200000",)
        ),
        **options,
    )
    assert {row.sheet_path for row in cells_df.collect()} == {
        "prompt_grids_200000_0/a_kite.png"
    }
    generation.generate_parameter_grids(
        spark,
        write_prompt_project(tmp_path, [], names=("prompt_grids_200000_0",)),
        **options,
    )

    sheets = OutputFolder(spark, output).table("sheets").read().collect()
    render = swatch_renderer()(1, "unet_step_200000")
    assert sorted((row.sheet_path, row.entry_id) for row in sheets) == [
        (f"prompt_grids_200000_{run}/a_kite.png", entry_id)
        for run in (0, 1)
        for entry_id in (0, 1)
    ]
    for sheet in sheets:
        prompt = ["A kite", "a kite!"][sheet.entry_id]
        grid_rows = [
            np.hstack(
                [
                    plain.decode_rgb(render(prompt, num_steps, guidance))
                    for guidance in (3.0, 7.5)
                ]
            )
            for num_steps in (5, 10, 15)
        ]
        assert np.array_equal(plain.decode_rgb(sheet.image), np.vstack(grid_rows))


def test_large_cartesian_product_is_indexed_correctly_without_cross_join(
    spark, tmp_path
):
    list_lengths = {"subject": 31, "style": 29, "setting": 27}
    phrases = [
        (kind, f"{kind}{index}")
        for kind, length in list_lengths.items()
        for index in range(length)
    ]
    project = write_project(
        tmp_path,
        prompt_entries=[
            (entry_id, 1, *phrase) for entry_id, phrase in enumerate(phrases)
        ],
    )
    cells_df = grids.build_combination_cells(
        read_table(spark, project, "prompt_entries"), 5, 150, 7.5
    )
    expected = [
        "subject%d style%d setting%d" % indices
        for indices in itertools.product(*map(range, list_lengths.values()))
    ]
    assert sorted(cells_df.select("cell", "prompt").collect()) == list(
        enumerate([*expected, None, None])
    )
    assert cells_df.filter("cell = 12345").first().file_name == "all_combo_12345.png"
    assert not any(
        node in get_physical_plan(cells_df)
        for node in ("Cartesian", "NestedLoop", "Window")
    )


def test_in_memory_prompts_and_folder_listings_can_override_input_tables(
    spark, tmp_path
):
    for name in ("model/unet_step_200000", "prompt_grids/prompt_grids_200000_4"):
        (tmp_path / "files" / "workspace_0" / name).mkdir(parents=True)
    roots_df = spark.createDataFrame(
        [
            (workspace_id, f"{tmp_path}/files/workspace_{workspace_id}")
            for workspace_id in (0, 1)
        ],
        ["workspace_id", "root"],
    )
    tables = {
        "prompt_entries": create_prompt_entries(spark, {"prompt": ["A kite"]}),
        "folder_entries": list_folders(roots_df),
    }
    for run in (5, 6):
        cells_df = generation.generate_parameter_grids(
            spark, Project("unused", tables), output=f"{tmp_path}/job"
        )
        assert {row.sheet_path for row in cells_df.collect()} == {
            f"prompt_grids_200000_{run}/a_kite.png"
        }
        generation.export_generated_files(
            spark, f"{tmp_path}/job", output=str(tmp_path)
        )
    assert (
        len(list(tmp_path.glob("files/workspace_0/prompt_grids/*/entry_0_a_kite.png")))
        == 2
    )
