"""Calibrate each model against observed outcomes to correct risk scores inflated by class-balanced training."""

from pyspark.sql import DataFrame

from solvara.operators.isotonic import apply_calibration_maps, fit_calibration_maps
from solvara.operators.score_log import filter_labelled_scores, filter_valid_scores
from solvara.sources.versions import publish, read_published


def write_calibration_maps(score_log: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return ``rate_maps``: each model's isotonic score bins and their observed bankruptcy rates."""
    return publish(
        fit_calibration_maps(filter_labelled_scores(score_log), "model_name"),
        f"{output_dir}/rate_maps",
    )


def recalibrate(score_log: DataFrame, maps_dir: str) -> DataFrame:
    """Apply the saved calibration maps to all valid scores, labelled or not, adding a ``calibrated`` column."""
    maps = read_published(score_log.sparkSession, f"{maps_dir}/rate_maps")
    return apply_calibration_maps(
        filter_valid_scores(score_log).select(
            "score_id", "model_name", "case_id", "score"
        ),
        maps,
        "model_name",
    )
