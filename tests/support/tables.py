"""Helpers for writing test project folders. All rows are synthetic, including the deliberately invalid ones."""

import itertools
import math
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.pictures import encode_png, make_gradient_image

_ID = pa.int64()
_TEXT = pa.string()
_FLOATS = pa.list_(pa.float32())
_TIME = pa.timestamp("us", "UTC")
_SENTENCE = pa.struct(
    {"raw": _TEXT, "tokens": pa.list_(_TEXT), "token_ids": pa.list_(_ID)}
)
_CAPTION_IMAGE_FIELDS = {"caption_id": _ID, "image_id": _ID, "image": pa.binary()}

ARROW_SCHEMAS = {
    "caption_records": {
        **_CAPTION_IMAGE_FIELDS,
        "sentences": _SENTENCE,
        "split": _TEXT,
    },
    "caption_lists": {
        **_CAPTION_IMAGE_FIELDS,
        "sentences_raw": pa.list_(_TEXT),
        "split": _TEXT,
    },
    "caption_vectors": {"caption_id": _ID, "embedding": _FLOATS},
    "cluster_rows": {"image_id": _ID, "caption": _TEXT, "cluster_id": _ID},
    "cluster_exports": {"file_name": _TEXT, "body": _TEXT},
    "cluster_labels": {"cluster_id": _ID, "label": _TEXT},
    "cluster_centers": {"cluster_id": _ID, "center": _FLOATS},
    "image_latents": {
        "image_id": _ID,
        "latent_mean": _FLOATS,
        "latent_logvar": _FLOATS,
    },
    "denoiser_outputs": {
        **{
            "output_id": _ID,
            "run_id": _ID,
            "step": _ID,
            "caption_id": _ID,
            "timestep": pa.int32(),
        },
        **{"noise": _FLOATS, "prediction": _FLOATS, "logged_at": _TIME},
    },
    "prompt_entries": {
        "entry_id": _ID,
        "workspace_id": _ID,
        "kind": _TEXT,
        "phrase": _TEXT,
    },
    "folder_entries": {"workspace_id": _ID, "folder": _TEXT, "entry_name": _TEXT},
    "render_results": {
        **{
            "render_id": _ID,
            "entry_id": _ID,
            "checkpoint_step": _ID,
            "num_steps": pa.int32(),
        },
        **{"guidance": pa.float64(), "finished_at": _TIME, "image": pa.binary()},
    },
}

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
SAMPLE_PNG = encode_png(make_gradient_image(6, 4, 0))

EDGE_CASE_TEXTS = [
    "",
    "  padded  ",
    "null",
    "?!...",
    "A RED KITE",
    "a red kite",
    'she said "no", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#not a comment",
    "tab\there",
    "café crème, naïve",
    "灯台 🌙 маяк",
    "half-hidden potter’s wheel no. 7",
    *(
        " ".join(f"w{index % 40}" for index in range(length))
        for length in (74, 75, 76, 500)
    ),
]

EDGE_CASE_CSV_BODIES = [
    None,
    "",
    "\n\r\n",
    '"image_id","caption","cluster_id"',
    '"image_id","caption","cluster_id"\n"1","plain","0"\n"1","plain","0"\n"","","1"\n"2"," null ","007"',
    '\n"imgid","caption","cluster_id"\n\n"3","two\nlines\n\n, ""quoted""","1"\n"imgid","caption","cluster_id"\n',
    'image_id,imgid,caption,cluster_id\n4,,back\\slash\\,2\n5,6,a 5" nail,2\n7,8,"""",2\n',
    'cluster_id,image_id,caption,remark\r\n3,9,"kept\r\nbreak",x\r\n\r\n3,9,short\r\n3,9,a,b,long\r\n',
    "caption,cluster_id\na,1.0\nb,-1\nc, 1\nd,\ne,1234567890123456789\nf,123456789012345678\ng,٣\n \n",
    'image_id,cluster_id\n10,4\n11,"4\n"\n12,4,"cut off\n13,4\n',
    'image_id,caption\n14,"no cluster"\n',
    'Image_ID,"caption",cluster_id\n15,灯台 🌙,5\n16,last,"5',
    '"image_id","capt',
    "cluster_id\n6\n\n6\n",
]


def write_table(folder, name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table. Modification times are set so streams read files in write order."""
    schema = pa.schema(ARROW_SCHEMAS[name])
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_folder.iterdir()))
    path = table_folder / f"part-{part_index:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    os.utime(path, (START_TIME.timestamp() + part_index,) * 2)


def write_project(folder, **tables: list[tuple]) -> str:
    """Write the given tables and return the project folder."""
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table's rows as tuples, in the format that ``write_table`` accepts."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def record(
    caption_id: int,
    text: str | None,
    image: bytes | None = SAMPLE_PNG,
    image_id: int = 1,
    split: str = "train",
) -> tuple:
    """Build a ``caption_records`` row (the nested layout)."""
    return caption_id, image_id, image, {"raw": text}, split


def make_edge_case_images() -> list[bytes | None]:
    """Return valid PNGs covering every color mode and unusual sizes, plus null and undecodable images."""
    pixels = make_gradient_image(9, 7, 1)
    return [
        *(
            encode_png(make_gradient_image(*size, 2), filters=range(5))
            for size in [(8, 6), (5, 12), (1, 1), (40, 1), (7, 4)]
        ),
        encode_png(pixels[..., :1], "L"),
        encode_png(pixels[..., :2], "LA"),
        encode_png(pixels[..., :1] % 4, "P", palette=pixels[0, :4]),
        encode_png(np.dstack([pixels, pixels[..., :1]]), "RGBA"),
        None,
        b"",
        SAMPLE_PNG[:-5],
        b"<html>Try again later</html>",
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build project tables dominated by nulls, duplicates, ties, skewed keys and near-miss values."""
    rng = random.Random(5)
    caption_records, caption_lists = _make_edge_case_captions(rng)
    entries = _make_edge_case_prompts(rng)
    tables_with_duplicates = {
        "caption_records": caption_records,
        "caption_lists": caption_lists,
        "caption_vectors": [
            (row[0], _make_edge_case_vector(rng, 64)) for row in caption_records[10:]
        ]
        + [(999, _make_random_vector(rng, 64))],
        "cluster_rows": _make_edge_case_cluster_rows(rng, caption_records),
        "denoiser_outputs": _make_edge_case_outputs(rng, caption_records),
        "render_results": _make_edge_case_renders(rng, entries),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.sample(rows, 10) + [rows[20]] * (len(rows) // 2)
        rng.shuffle(rows)
    duplicate_center = _make_random_vector(rng, 64)
    centers = [
        _make_random_vector(rng, 64),
        duplicate_center,
        duplicate_center,
        [8.0] * 64,
        *_make_invalid_vectors(64)[1:],
        _make_random_vector(rng, 64),
        _make_random_vector(rng, 64),
    ]
    labels = ["kites", "Kites", None, "kites", 'the "misc", pile', " potter’s ", ""]
    return {
        **tables_with_duplicates,
        "cluster_exports": [
            (f"file {index}.csv", body)
            for index, body in enumerate(EDGE_CASE_CSV_BODIES)
        ],
        "cluster_labels": [*enumerate(labels), (10, "late"), (77, "unused")],
        "cluster_centers": list(enumerate(centers))[::-1],
        "image_latents": [
            (
                image_id,
                _make_edge_case_vector(rng, 8),
                _make_edge_case_vector(rng, 8, 40),
            )
            for image_id in range(1, 30)
        ],
        "prompt_entries": entries,
        "folder_entries": _make_edge_case_folders(),
    }


def _make_random_vector(
    rng: random.Random, length: int, scale: float = 1
) -> list[float]:
    return [rng.randint(-64, 64) / 64 * scale for _ in range(length)]


def _make_invalid_vectors(length: int) -> list:
    return [
        None,
        [],
        [0.5] * (length - 1),
        *(
            [0.5] * (length - 1) + [invalid_value]
            for invalid_value in (None, math.nan, -math.inf)
        ),
    ]


def _make_edge_case_vector(
    rng: random.Random, length: int, scale: float = 1
) -> list | None:
    if rng.random() < 0.25:
        return rng.choice(
            [
                *_make_invalid_vectors(length),
                [0.0] * length,
                [0.25] * length,
                [math.inf] * length,
            ]
        )
    return _make_random_vector(rng, length, scale)


def _make_edge_case_captions(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    images = make_edge_case_images()
    splits = ["train"] * 9 + ["validation", "validation", "Train", ""]
    token_ids = [
        None,
        [],
        [None],
        [5, None, 49407],
        list(range(75)),
        [None, *range(75)],
        list(range(76)),
    ]
    caption_records = []
    for caption_id, text in zip(
        [-3, 0, 2**62, *range(10, 157)], itertools.cycle([*EDGE_CASE_TEXTS, None])
    ):
        sentences = (
            None
            if caption_id % 31 == 30
            else {"raw": text, "token_ids": rng.choice(token_ids)}
        )
        image_id = rng.choice([1, rng.randint(2, 34), rng.randint(2, 34)])
        caption_records.append(
            (caption_id, image_id, rng.choice(images), sentences, rng.choice(splits))
        )
    sentence_lists = [
        None,
        [],
        [None, "second"],
        *([text, None] for text in EDGE_CASE_TEXTS),
    ]
    caption_lists = [
        (
            caption_id,
            rng.randint(1, 3),
            rng.choice(images),
            rng.choice(sentence_lists),
            rng.choice(splits),
        )
        for caption_id in range(140, 190)
    ]
    return caption_records, caption_lists + [
        (*row[:3], [row[3]["raw"]], row[4]) for row in caption_records[:8]
    ]


def _make_edge_case_cluster_rows(
    rng: random.Random, caption_records: list[tuple]
) -> list[tuple]:
    rows = [
        (row[1], row[3] and row[3]["raw"], rng.randint(0, 7))
        for row in rng.sample(caption_records, 110)
    ]
    return [
        *rows,
        (None, "a red kite", 1),
        (None, None, 20),
        (5, None, 21),
        (4, "", 22),
        (None, "x", 2**40),
    ]


def _make_edge_case_outputs(
    rng: random.Random, caption_records: list[tuple]
) -> list[tuple]:
    return [
        (
            output_id,
            rng.randint(1, 2),
            rng.choice([-1, 0, 1, 39_999, 40_000, 40_001, 200_000, output_id]),
            rng.choice([None, 999, *(row[0] for row in caption_records[:40])]),
            rng.choice([-1, 0, 99, 100, 999, 1000, rng.randrange(1000)]),
            _make_edge_case_vector(rng, 8),
            _make_edge_case_vector(rng, 8),
            START_TIME
            + timedelta(seconds=rng.choice([0, 3599.999999, 3600, 86_400 * 9])),
        )
        for output_id in range(200)
    ]


def _make_edge_case_prompts(rng: random.Random) -> list[tuple]:
    phrases = [
        *EDGE_CASE_TEXTS[:-1],
        None,
        None,
        "oil/ink on ../paper",
        "🌙 in the style of an old master",
    ]
    kinds_by_workspace = {
        1: ["prompt"] * 25,
        2: ["prompt", "subject", "style", "setting"] * 4,
        3: ["subject", "setting", "prompt", "Style"],
    }
    kinds_by_workspace |= {
        4: ["subject", "style", "setting"] * 2,
        5: ["prompt"] * 3,
        8: ["prompt"],
    }
    entries = [
        (workspace_id, kind)
        for workspace_id in kinds_by_workspace
        for kind in kinds_by_workspace[workspace_id]
    ]
    return [
        (entry_id, *entry, rng.choice(phrases))
        for entry_id, entry in zip(rng.sample(range(100), 100), entries)
    ]


def _make_edge_case_folders() -> list[tuple]:
    all_checkpoints = [
        f"unet_step_{step:06d}" for step in range(40_000, 200_001, 40_000)
    ]
    malformed_names = [
        "unet_step_40000",
        "UNET_STEP_080000",
        "unet_step_120000\n",
        " unet_step_160000",
        "unet_step_" + "9" * 19,
    ]
    run_suffixes = [
        "200000_0",
        "200000_007",
        "200000_7",
        "40000_" + "9" * 18,
        "200000_" + "9" * 19,
        "200000_",
        "040000_5",
        "200000_9\n",
    ]
    listing = {
        (1, "model"): [
            *all_checkpoints,
            "unet_step_0040000",
            "unet_step_1234567",
            "prompt_grids_200000_50",
        ],
        (1, "prompt_grids"): [f"prompt_grids_{suffix}" for suffix in run_suffixes],
        (2, "model"): all_checkpoints,
        (3, "model"): [*malformed_names, all_checkpoints[-1]],
        (5, "model"): [*all_checkpoints[:-1], "unet_step_0200000"],
        (6, "prompt_grids"): [
            *all_checkpoints,
            "prompt_grids_80000_٣",
            "prompt_grids_80000_2",
        ],
    }
    return [
        (*folder_key, name) for folder_key, names in listing.items() for name in names
    ]


def _make_edge_case_renders(rng: random.Random, entries: list[tuple]) -> list[tuple]:
    settings = [(step, 32, 7.5) for step in range(40_000, 200_001, 40_000)] + [
        (200_000, 50, 3.0),
        (75_000, 32, 7.5),
    ]
    settings += [
        (200_000, *grid_params)
        for grid_params in itertools.product((50, 75), (5.0, 7.5))
    ] * 3
    entry_ids = [999, *(row[0] for row in entries[::4])]
    images = [*make_edge_case_images(), None, None]
    return [
        (
            render_id,
            rng.choice(entry_ids),
            *rng.choice(settings),
            START_TIME + timedelta(hours=rng.randint(0, 2)),
            rng.choice(images),
        )
        for render_id in range(260)
    ]
