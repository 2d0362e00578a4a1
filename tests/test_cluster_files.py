"""Tests for cluster CSV files and JSON label maps. The malformed files are synthetic test data."""

import csv
import io
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from limnery.errors import LabelMapError
from limnery.functions.status import filter_rejected_rows
from limnery.plans import cluster_files as jobs
from limnery.runtime.session import session_settings
from limnery.runtime.store import OutputFolder
from limnery.sources.cluster_files import parse_records, build_file_report
from limnery.sources.csv_files import read_csv_files, split_large_bodies
from limnery.sources.label_maps import read_label_map, write_label_map
from limnery.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import EDGE_CASE_CSV_BODIES, read_rows, write_project


def parse_cluster_exports(data_dir: str) -> dict[str, tuple]:
    return {
        name: plain.parse_cluster_csv(body)
        for name, body in read_rows(data_dir, "cluster_exports")
    }


def make_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(1)
    alphabet = [
        '"',
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "a",
        "é",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "\u2028",
        "null",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def to_csv_text(rows: list[tuple], **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(
        [("image_id", "caption", "cluster_id"), *rows]
    )
    return buffer.getvalue()


def test_parsed_records_match_python_csv_module(spark, any_dir, output):
    parsed_files = parse_cluster_exports(any_dir)
    expected = [
        {"file_name": name, **row}
        for name, (_, valid_rows, _) in parsed_files.items()
        for row in valid_rows
    ]
    assert_same_rows(jobs.read_cluster_files(spark, any_dir, output=output), expected)
    quarantined = collect_rows(
        filter_rejected_rows(OutputFolder(spark, output).table("records").read())
    )
    invalid_counts = {
        name: invalid_count
        for name, (_, _, invalid_count) in parsed_files.items()
        if invalid_count
    }
    assert (
        Counter(row["file_name"] for row in quarantined if row["record"])
        == invalid_counts
    )


def test_file_report_covers_every_file(spark, any_dir):
    expected = [
        {
            "file_name": name,
            "status": (
                "unreadable"
                if header is None
                else "ok" if "cluster_id" in header else "no_cluster_column"
            ),
            "id_column": next(
                (
                    column
                    for column in ("imgid", "image_id")
                    if column in (header or [])
                ),
                None,
            ),
            "good_records": len(valid_rows),
            "bad_records": invalid_count,
        }
        for name, (header, valid_rows, invalid_count) in parse_cluster_exports(
            any_dir
        ).items()
    ]
    assert_same_rows(jobs.cluster_file_report(spark, any_dir), expected)


def test_very_long_field_is_not_truncated(spark):
    caption = 'a "long", long\n' * 100_000
    files_df = spark.createDataFrame(
        [("long.csv", to_csv_text([(1, caption, 2)]))], "file_name STRING, body STRING"
    )
    assert [row.caption for row in parse_records(files_df).collect()] == [caption]


@pytest.mark.parametrize("lines_per_span, split_bytes", [(1, 1 << 20), (9, 200)])
def test_chunked_files_parse_the_same_as_whole_files(
    spark, tmp_path, lines_per_span, split_bytes
):
    rng = random.Random(2)
    rows = [
        (image_id, text, 3) for image_id, text in enumerate(make_adversarial_texts(150))
    ]
    fuzzed_bodies = [
        "a,cluster_id\n" + "".join(rng.choices('"",,\n\n1\r', k=300)) for _ in range(10)
    ]
    late_header = "\n" * 1_000 + to_csv_text(rows[:5])
    long_field = to_csv_text([(1, "a line\n" * 300, 2), *rows[:5]])
    unclosed_quote = 'caption,cluster_id\na kite,1\n"cut off,2\n' + "a boat,3\n" * 300
    bodies = [
        *EDGE_CASE_CSV_BODIES[1:],
        *fuzzed_bodies,
        to_csv_text(rows),
        to_csv_text(rows, quoting=csv.QUOTE_ALL),
        late_header,
        long_field,
        unclosed_quote,
    ]
    files = [
        (f"file:{tmp_path}/a+b %{index}.csv", body) for index, body in enumerate(bodies)
    ]
    for index, (name, body) in enumerate(files):
        Path(name.removeprefix("file:")).write_bytes(
            body.encode("utf-8-sig" if index % 2 else "utf-8")
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": "4",
        },
    ):
        disk_chunks_df = read_csv_files(spark, f"{tmp_path}/*.csv", lines_per_span)
    assert disk_chunks_df.count() > len(bodies)
    whole_files_df = spark.createDataFrame(files, "file_name STRING, body STRING")
    for chunks_df in (
        disk_chunks_df,
        split_large_bodies(whole_files_df, 8, lines_per_span),
    ):
        assert_same_rows(parse_records(chunks_df), parse_records(whole_files_df))
        assert_same_rows(
            build_file_report(chunks_df), build_file_report(whole_files_df)
        )


def test_export_writes_fully_quoted_csv_and_round_trips(spark, tmp_path, output):
    rows = [
        (None, None, 0),
        *(
            (image_id, text, 1)
            for image_id, text in enumerate(make_adversarial_texts(3_000))
        ),
    ]
    round_trip_df = jobs.export_cluster_csv(
        spark, write_project(tmp_path, cluster_rows=rows), output=output
    )
    (csv_path,) = Path(output).glob("clusters_csv/*.csv")
    assert (
        csv_path.read_bytes()
        == to_csv_text(rows, quoting=csv.QUOTE_ALL, lineterminator="\n").encode()
    )
    assert Counter(map(tuple, round_trip_df.collect())) == Counter(rows)


def test_export_overwrites_previous_export(spark, odd_dir, tmp_path, output):
    jobs.export_cluster_csv(spark, odd_dir, output=output)
    jobs.export_cluster_csv(
        spark, write_project(tmp_path, cluster_rows=[(5, "a kite", 2)]), output=output
    )
    records_df = jobs.read_cluster_files(
        spark, odd_dir, csv_path=f"{output}/clusters_csv"
    )
    assert records_df.drop("file_name").collect() == [("5", "a kite", 2)]
    assert spark.read.csv(f"{output}/clusters_csv", header=True).collect() == [
        ("5", "a kite", "2")
    ]


def assert_valid_preview(preview: list[dict], records: list[dict]) -> None:
    cluster_sizes = Counter(row["cluster_id"] for row in records)
    assert sorted(
        (row["cluster_id"], row["sample_rank"], row["cluster_size"]) for row in preview
    ) == [
        (cluster_id, rank + 1, size)
        for cluster_id, size in sorted(cluster_sizes.items())
        for rank in range(min(5, size))
    ]
    preview_counts, source_counts = (
        Counter((row["image_ref"], row["caption"], row["cluster_id"]) for row in rows)
        for rows in (preview, records)
    )
    assert preview_counts <= source_counts


def test_preview_samples_up_to_five_records_per_cluster(spark, any_dir, caplog):
    records = [
        row
        for _, valid_rows, _ in parse_cluster_exports(any_dir).values()
        for row in valid_rows
    ]
    assert_valid_preview(collect_rows(jobs.review_clusters(spark, any_dir)), records)
    assert "no column imgid; showing image_id" in caplog.text
    assert "no column imgid; showing N/A" in caplog.text


def test_labeled_preview_excludes_unlabeled_clusters_and_writes_label_counts(
    spark, any_dir, output
):
    labels = {
        cluster_id: label
        for cluster_id, label in read_rows(any_dir, "cluster_labels")
        if label is not None
    }
    records = [
        row
        for _, valid_rows, _ in parse_cluster_exports(any_dir).values()
        for row in valid_rows
        if row["cluster_id"] in labels
    ]
    label_counts = Counter(labels[row["cluster_id"]] for row in records)
    preview = collect_rows(jobs.review_labeled_clusters(spark, any_dir, output=output))
    assert_valid_preview(preview, records)
    assert all(
        (row["label"], row["label_size"])
        == (labels[row["cluster_id"]], label_counts[row["label"]])
        for row in preview
    )
    label_counts_df = (
        OutputFolder(spark, output)
        .table("label_counts")
        .read()
        .orderBy("bar_position")
        .drop("bar_position")
    )
    assert label_counts_df.collect() == sorted(
        label_counts.items(), key=lambda item: (-item[1], item[0])
    )


def test_preview_from_csv_and_label_map_files_matches_preview_from_tables(
    spark, odd_dir, tmp_path, output, as_if_large
):
    for name, body in read_rows(odd_dir, "cluster_exports"):
        (tmp_path / name).write_bytes((body or "").encode())
    write_label_map(
        read_table(spark, odd_dir, "cluster_labels"), f"{output}/labels.json"
    )
    from_disk_df = jobs.review_labeled_clusters(
        spark, "unused", csv_path=f"{tmp_path}/*.csv", label_map=f"{output}/labels.json"
    )
    assert_same_rows(from_disk_df, jobs.review_labeled_clusters(spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        jobs.read_cluster_files,
        jobs.cluster_file_report,
        jobs.review_clusters,
        jobs.review_labeled_clusters,
    ],
)
def test_missing_path_raises_and_empty_input_returns_no_rows(spark, empty_dir, job):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        job(spark, empty_dir, csv_path=f"{empty_dir}/nowhere.csv")
    assert job(spark, empty_dir).collect() == []


def test_label_map_round_trips_as_plain_json(spark, output):
    labels = {
        -1: "negative",
        2**40: " Padded ",
        3: None,
        4: "",
        **dict(enumerate(make_adversarial_texts(50), 10)),
    }
    write_label_map(
        spark.createDataFrame(list(labels.items()), "cluster_id BIGINT, label STRING"),
        f"{output}/labels.json",
    )
    assert json.loads(Path(output, "labels.json").read_bytes()) == {
        str(cluster_id): label for cluster_id, label in labels.items()
    }
    assert dict(read_label_map(spark, f"{output}/labels.json").collect()) == {
        cluster_id: label for cluster_id, label in labels.items() if label is not None
    }


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("", "well-formed"),
        ("null", "well-formed"),
        ('{"1": "kites"', "well-formed"),
        ('{"1": "kites",}', "well-formed"),
        ("{'1': 'kites'}", "well-formed"),
        ('["kites"]', "well-formed"),
        ('{"1": "kites"} {"2": "boats"}', "well-formed"),
        ('{"1": "kites"}}', "well-formed"),
        ('{"1": "kites"}, "2": "boats"', "well-formed"),
        ('{"1": "kites", "two": null}', "'two'.*not an integer"),
        ('{"1.5": "kites"}', "'1.5'.*not an integer"),
        ('{"1": "kites", "01": "boats"}', "more than once"),
    ],
)
def test_malformed_label_map_raises(spark, tmp_path, text, complaint):
    (tmp_path / "labels.json").write_text(text)
    with pytest.raises(LabelMapError, match=complaint):
        read_label_map(spark, f"{tmp_path}/labels.json")


def test_empty_label_map_returns_no_rows(spark, tmp_path):
    (tmp_path / "labels.json").write_text("\ufeff{}\n")
    assert read_label_map(spark, f"{tmp_path}/labels.json").collect() == []
