"""Streaming jobs for the score log: daily confusion counts and a running ROC AUC per model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solvara.functions.metrics import confusion_counts, rates
from solvara.operators.roc import approximate_auc
from solvara.operators.score_log import filter_labelled_scores
from solvara.streaming import runner
from solvara.streaming.runner import RunOptions

_DAILY_KEY = ("day", "model_name")


def start_daily_confusion(
    log: DataFrame, output_dir: str, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Track daily confusion counts, precision and recall per model. Late scores count towards their event date."""
    counts = (
        filter_labelled_scores(log)
        .filter(F.col("scored_at").isNotNull())
        .groupBy(F.col("scored_at").cast("date").alias("day"), "model_name")
        .agg(*confusion_counts())
    )
    return runner.start_upsert_query(
        counts.select("*", *rates("precision", "recall")),
        _DAILY_KEY,
        output_dir,
        options,
    )


def read_daily_confusion(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output table of ``start_daily_confusion``."""
    return runner.read_updated(spark, _DAILY_KEY, output_dir)


def start_running_auc(
    log: DataFrame, output_dir: str, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Track each model's exact class counts and its ROC AUC to within 0.005, without storing individual scores.

    The state is two bounded-size sketches per model. Sketches are built map-side, so a high-volume
    model's rows are never shuffled to a single task.
    """
    metrics = approximate_auc(filter_labelled_scores(log), ["model_name"])
    return runner.start_upsert_query(metrics, ["model_name"], output_dir, options)


def read_running_auc(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output table of ``start_running_auc``."""
    return runner.read_updated(spark, ["model_name"], output_dir)
