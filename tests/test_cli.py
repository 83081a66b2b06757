"""Tests for CLI job dispatch and error reporting."""

import shutil

import pytest

from solvara.cli import main
from solvara.plans.catalogue import ANALYSES
from solvara.streaming.filings import read_scores
from tests import plain

pytestmark = pytest.mark.usefixtures("spark")


def test_export_study_and_score_end_to_end(tiny_dir, tmp_path, capsys):
    assert main(["export", tiny_dir, f"{tmp_path}/csv"]) == 0
    assert (
        main(
            [
                "study",
                f"{tmp_path}/csv",
                f"{tmp_path}/study",
                "--models",
                "logistic_regression",
            ]
        )
        == 0
    )
    assert "penalty=" in capsys.readouterr().out
    assert (
        main(
            [
                "score",
                tiny_dir,
                f"{tmp_path}/study",
                f"{tmp_path}/scored",
                "--rows",
                "3",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("logistic_regression") == 3


@pytest.mark.parametrize(
    ("command", "printed"),
    [("screen", "sparse"), ("balance", "true"), ("merge", "filing_id")],
)
def test_table_jobs_print_results(tiny_dir, tmp_path, capsys, command, printed):
    assert main([command, tiny_dir, str(tmp_path)]) == 0
    assert printed in capsys.readouterr().out


def test_show_prints_published_analysis(tiny_dir, tmp_path, capsys):
    assert main(["analyse", "class_balance", tiny_dir, "--output", str(tmp_path)]) == 0
    output = capsys.readouterr().out
    assert main(["show", str(tmp_path)]) == 0
    assert "percent" in output and capsys.readouterr().out == output


def test_recalibrate_uses_saved_calibration_maps(tiny_dir, tmp_path, capsys):
    assert main(["fit-rates", tiny_dir, f"{tmp_path}/maps"]) == 0
    assert (
        main(["recalibrate", tiny_dir, f"{tmp_path}/maps", f"{tmp_path}/corrected"])
        == 0
    )
    assert "calibrated" in capsys.readouterr().out


def test_stream_score_processes_available_data_and_exits(
    spark, tiny_dir, tmp_path, capsys
):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{tiny_dir}/filings.parquet", tmp_path / "feed")
    assert main(["fit-linear", tiny_dir, f"{tmp_path}/model"]) == 0
    assert (
        main(
            [
                "stream-score",
                f"{tmp_path}/feed",
                f"{tmp_path}/model",
                f"{tmp_path}/scores",
            ]
        )
        == 0
    )
    assert read_scores(spark, f"{tmp_path}/scores").count() == len(
        plain.filings(tiny_dir).rows
    )
    assert main(["show", f"{tmp_path}/scores", "--of", "stream-score"]) == 0
    assert "probability" in capsys.readouterr().out


def test_missing_model_reports_error(tiny_dir, tmp_path, capsys):
    assert main(["score", tiny_dir, f"{tmp_path}/nothing", f"{tmp_path}/scored"]) == 1
    assert "Nothing has been published" in capsys.readouterr().err


def test_invalid_arguments_fail_fast(tmp_path, capsys):
    assert main(["explore", f"{tmp_path}/nowhere", f"{tmp_path}/out"]) == 1
    assert "Path does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["prepare", str(tmp_path), f"{tmp_path}/out", "--recall", "95"])
    assert "at most 1" in capsys.readouterr().err


def test_help_lists_commands_and_analyses(capsys):
    for argv in (["--help"], ["analyse", "--help"]):
        with pytest.raises(SystemExit):
            main(argv)
    output = capsys.readouterr().out
    assert all(name in output for name in ["stream-match", "retrain", *ANALYSES])
