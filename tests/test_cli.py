"""Tests for running jobs with options from the command line."""

import numpy as np
import pytest

from fitloom import cli
from fitloom.functions.pictures import encode_png


def test_runs_job_with_option_and_writes_result(spark, sample, tmp_path):
    cli.main(
        [
            "series_latest_rows",
            "--data-dir",
            sample,
            "--n",
            "2",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert {
        row.from_end for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {1, 2}


def test_photo_job_reads_files_from_photo_dir(spark, awkward, tmp_path):
    # The test image is synthetic.
    path = tmp_path / "photos" / "faces" / "train" / "images" / "a.jpg"
    path.parent.mkdir(parents=True)
    path.write_bytes(encode_png(np.zeros((8, 8, 3), np.uint8)))
    options = [
        "--photo-dir",
        f"{tmp_path}/photos",
        "--data-dir",
        awkward,
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["photo_crop_export", *options])
    (crop,) = spark.read.parquet(f"{tmp_path}/result").collect()
    assert (crop.file_path, crop.kind, len(crop.block_means)) == (
        "faces/train/images/a.jpg",
        "face",
        8 * 8 * 3,
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
