"""Test reports on a small synthetic dataset against hand-computed values, covering ties, nulls and boundaries."""

import math
from datetime import timedelta

import pytest

from limnery.plans import (
    captions,
    centers,
    diffusion,
    labels,
    losses,
    renders,
    tokens,
    workspaces,
)
from tests.support.tables import START_TIME, record, write_project


def make_vector(x: float) -> list[float]:
    return [x] + [0.0] * 63


def make_tokenized_caption(
    caption_id: int,
    text: str | None,
    token_ids: list | None,
    image_id: int = 1,
    split: str = "train",
) -> tuple:
    return caption_id, image_id, None, {"raw": text, "token_ids": token_ids}, split


def make_render_row(
    render_id: int,
    checkpoint_step: int,
    num_steps: int,
    guidance: float,
    minute: int,
    image: bytes | None = b"x",
) -> tuple:
    return (
        render_id,
        1,
        checkpoint_step,
        num_steps,
        guidance,
        START_TIME + timedelta(minutes=minute),
        image,
    )


@pytest.fixture(scope="module")
def project(tmp_path_factory):
    duplicate_caption = make_tokenized_caption(1, "w " * 75, list(range(75)) + [None])
    duplicate_output = (1, 7, 40_000, 1, 0, [1.0, 0.0], [0.0, 0.0], START_TIME)
    return write_project(
        tmp_path_factory.mktemp("by_hand"),
        caption_records=[
            *[duplicate_caption] * 2,
            make_tokenized_caption(2, "w " * 77, list(range(76))),
            make_tokenized_caption(3, "", [], image_id=2),
            make_tokenized_caption(4, None, [5, None, 6], image_id=2),
            *(
                record(
                    caption_id, f"text {caption_id}", image_id=caption_id, split="test"
                )
                for caption_id in (5, 6, 7, 8)
            ),
        ],
        caption_lists=[
            (1, 1, None, [None, "second"], "train"),
            (2, 1, None, [""], "Train"),
        ],
        # Caption 2 is equidistant from the two centers, and caption 8 has an invalid (wrong-length) vector.
        caption_vectors=[
            *(
                (caption_id, make_vector(x))
                for caption_id, x in enumerate([0.5, 2, 0, 0, 0.5, 1, 1], 1)
            ),
            (1, make_vector(0.5)),
            (8, [0.0]),
        ],
        cluster_centers=[(0, make_vector(0)), (1, make_vector(4))],
        cluster_rows=[
            (5, "text 5", 0),
            (5, "text 5", 1),
            (6, "text 6", 1),
            (7, "text 7", 2),
            (None, None, 3),
        ]
        * 2,
        cluster_labels=[(0, "kites"), (1, "Kites"), (2, None), (9, "boats")],
        image_latents=[(1, [2.0, 4.0], None), (2, [math.nan], None)],
        denoiser_outputs=[
            *[duplicate_output] * 2,
            (2, 7, 40_000, 3, 99, [0.0], [2.0], START_TIME),
            (3, 7, 40_001, None, 100, [0.0], [3.0], START_TIME),
            (4, 7, 40_002, 2, 999, [0.0, 1.0], [math.inf, 0.0], START_TIME),
            (5, 7, 40_002, 2, 1_000, [0.0, 1.0], [0.0], START_TIME),
        ],
        prompt_entries=[
            (1, 1, "prompt", "A kite!"),
            (2, 1, "prompt", None),
            (3, 1, "subject", "a kite"),
            (4, 3, "style", ""),
        ],
        folder_entries=[
            *(
                (1, "model", f"unet_step_{step}")
                for step in ("040000", "0040000", "80000", "250000", "120000 ")
            ),
            *(
                (1, "prompt_grids", f"prompt_grids_{suffix}")
                for suffix in ("40000_0", "40000_007", "040000_9", "80000_")
            ),
            (1, "model", "prompt_grids_80000_1"),
        ],
        render_results=[
            make_render_row(1, 40_000, 32, 7.5, 5),
            make_render_row(2, 40_000, 32, 7.5, 5),
            make_render_row(3, 40_000, 32, 7.5, 1),
            make_render_row(4, 40_000, 32, 7.5, 9, None),
            *[make_render_row(5, 80_000, 32, 7.5, 1, None)] * 2,
            make_render_row(6, 120_000, 32, 5.0, 1),
            make_render_row(7, 200_000, 50, 7.5, 1),
        ],
    )


CHECKPOINT_STEPS = [40_000, 80_000, 120_000, 160_000, 200_000]

EXPECTED = {
    captions.dataset_sizes: [
        ("nested", "train", 5, 4, 2, 3, 2),
        ("nested", "test", 4, 4, 4, 4, 1),
        ("list", "train", 1, 1, 1, 0, 1),
        ("list", "Train", 1, 1, 1, 1, 1),
    ],
    tokens.pad_source_token_ids: [
        (1, [49406, *range(75), 49407], [1] * 77, False),
        (2, [49406, *range(75), 49407], [1] * 77, True),
        (3, [49406] + [49407] * 76, [1] * 2 + [0] * 75, False),
        (4, [49406, 5, 6] + [49407] * 74, [1] * 4 + [0] * 73, False),
    ],
    tokens.truncation_report: [
        ("train", 3, 1, 1, 2, 77, 75 / 231),
        ("test", 4, 0, 0, 0, 2, 73 / 77),
    ],
    centers.central_captions: [
        (0, 1, "kites", 3, 2, "", 0.0),
        (0, 2, "kites", 1, 1, "w " * 75, 0.25),
        (0, 3, "kites", 5, 5, "text 5", 0.25),
        (0, 4, "kites", 6, 6, "text 6", 1.0),
        (0, 5, "kites", 7, 7, "text 7", 1.0),
    ],
    centers.carry_labels_over: [(0, 7, 2, "Kites", 1), (1, 0, 0, None, 0)],
    labels.label_coverage: [
        (0, "kites", 2, "labeled"),
        (1, "Kites", 4, "labeled"),
        (2, None, 2, "unmapped"),
        (3, None, 2, "unmapped"),
        (9, "boats", 0, "unused"),
    ],
    losses.loss_per_step: [
        (7, 40_000, 2, 0, 5 / 3),
        (7, 40_001, 1, 0, 9.0),
        (7, 40_002, 0, 2, None),
    ],
    losses.loss_by_timestep: [(7, 40_000, 0, 2, 3, 5 / 3), (7, 80_000, 100, 1, 1, 9.0)],
    losses.loss_by_label: [(7, "kites", 2, 5 / 3), (7, None, 1, 9.0)],
    workspaces.next_run_folder: [
        (1, 40_000, 2, 8, "prompt_grids_40000_8"),
        *((1, step, 0, 0, f"prompt_grids_{step}_0") for step in CHECKPOINT_STEPS[1:]),
        *((3, step, 0, 0, f"prompt_grids_{step}_0") for step in CHECKPOINT_STEPS),
    ],
    workspaces.checkpoint_inventory: [
        (1, 2, 250_000, CHECKPOINT_STEPS[1:]),
        (3, 0, None, CHECKPOINT_STEPS),
    ],
    renders.pending_renders: [
        *(
            (1, step, 32, 7.5, 1, "A kite!", int(step == 80_000))
            for step in CHECKPOINT_STEPS[1:]
        ),
        *(
            (1, 200_000, num_steps, guidance, 1, "A kite!", 0)
            for num_steps, guidance in [(50, 5.0), (75, 5.0), (75, 7.5)]
        ),
    ],
    renders.checkpoint_comparison_table: [(1, 1, "A kite!", 2, None, None, None, None)],
    renders.parameter_grid_table: [
        (1, 50, 1, "A kite!", "steps=50", None, 7),
        (1, 75, 1, "A kite!", "steps=75", None, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, project, job):
    assert sorted(map(tuple, job(spark, project).collect()), key=repr) == sorted(
        EXPECTED[job], key=repr
    )


def test_noise_schedule_at_first_and_last_timestep(spark, project):
    rows = sorted(diffusion.noise_schedule(spark, project).collect())
    assert len(rows) == 1_000 and {
        row.timestep: row.draws for row in rows if row.draws
    } == {0: 1, 99: 1, 100: 1, 999: 1}
    assert rows[0][1:3] + rows[-1][1:3] == pytest.approx(
        (0.0001, 0.9999, 0.02, 0.0000403583), rel=1e-6
    )


def test_replayed_latents_at_first_and_last_timestep(spark, project):
    first, last = sorted(diffusion.replay_noising(spark, project).collect())
    assert (first[:3], last[:3]) == ((1, 1, 0), (4, 1, 999))
    assert first.noisy + last.noisy == pytest.approx(
        [0.374282, 0.728564, 0.002314, 1.004608], abs=1e-6
    )


def test_slug_collisions_are_scoped_to_workspace(spark, tmp_path):
    phrases = ["A kite!", "a  kite", "A kite!", "é", "?", "alone", None]
    entries = [
        (entry_id, 1, "prompt", phrase) for entry_id, phrase in enumerate(phrases)
    ]
    project = write_project(
        tmp_path,
        prompt_entries=[*entries, (8, 2, "prompt", "a kite"), (9, 1, "style", "alone")],
    )
    assert sorted(workspaces.slug_collisions(spark, project).collect()) == [
        (1, "", 2, 2, 4),
        (1, "a_kite", 3, 2, 2),
    ]
