"""Tests for the command-line interface."""

import pytest

from limnery import cli


def test_job_output_can_be_used_as_next_job_input(spark, odd_dir, output, capsys):
    cli.main(["embed_captions", odd_dir, "--output", output])
    assert "embedding" in capsys.readouterr().out
    cli.main(
        [
            "kmeans_vectors",
            odd_dir,
            "--use",
            f"caption_vectors={output}/vectors",
            "--k",
            "3",
            "--save",
            f"{output}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{output}/result").count()
        == spark.read.parquet(f"{output}/vectors").count()
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            ["review_clusters", "{}", "--csv-path", "{}/nowhere.csv"],
            "CSV input not found",
        ),
        (["lean_captions", "{}/nowhere"], "does not exist"),
        (
            ["cluster_counts", "{}", "--use", "cluster_rows={}/cluster_labels.parquet"],
            "lacks image_id, caption",
        ),
    ],
)
def test_invalid_input_exits_with_error_message_and_no_traceback(
    spark, odd_dir, capsys, arguments, complaint
):
    with pytest.raises(SystemExit, match="1"):
        cli.main([argument.format(odd_dir) for argument in arguments])
    assert complaint in capsys.readouterr().err
