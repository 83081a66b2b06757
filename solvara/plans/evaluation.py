"""Model evaluation on logged scores. A score above 0.5 predicts bankruptcy; repeated cases are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvara.functions.metrics import COUNTS, confusion_counts, prediction, rates
from solvara.jobs.recalibration import recalibrate, write_calibration_maps
from solvara.operators.classes import with_sector_name
from solvara.operators.roc import (
    compute_auc_with_standard_error,
    find_best_thresholds,
    evaluate_scores,
    compute_exact_curves,
    approximate_roc_curves,
)
from solvara.operators.score_log import (
    compute_calibration,
    compare_models,
    filter_labelled_scores,
    get_riskiest_cases,
    sweep_thresholds,
    filter_valid_scores,
)
from solvara.sources.scratch import new_run_dir
from solvara.sources.tables import read_table

_MODEL_KEY = ["model_name"]

# Critical z-value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's cases by true label and prediction."""
    return (
        _read_labelled_scores(spark, data_dir)
        .groupBy(*_MODEL_KEY, "label", prediction("score"))
        .agg(F.count("*").alias("n_rows"))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall, positive-class and weighted F1, and RMSE."""
    counts = (
        _read_labelled_scores(spark, data_dir)
        .groupBy(*_MODEL_KEY)
        .agg(*confusion_counts())
    )
    return counts.select(
        "*",
        *rates("accuracy", "precision", "recall", "f1_positive", "f1_weighted", "rmse"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, for any number of distinct or tied scores."""
    return evaluate_scores(_read_labelled_scores(spark, data_dir), _MODEL_KEY).drop(
        *COUNTS
    )


def roc_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC with a 95% confidence interval, to distinguish real differences from noise."""
    margin = f"{_Z_SCORE_95} * standard_error"
    return compute_auc_with_standard_error(
        _read_labelled_scores(spark, data_dir), _MODEL_KEY
    ).selectExpr(
        "*",
        f"if(auc - {margin} < 0, 0, auc - {margin}) AS auc_low",
        f"if(auc + {margin} > 1, 1, auc + {margin}) AS auc_high",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed rates; class balancing inflates the predictions."""
    return compute_calibration(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def recalibrate_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply each model's monotonic calibration map from score to observed bankruptcy rate."""
    score_log = read_table(spark, data_dir, "score_log")
    output_dir = work_dir or new_run_dir(spark, "recalibration")
    write_calibration_maps(score_log, output_dir)
    return recalibrate(score_log, output_dir)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, with one point per distinct score."""
    return compute_exact_curves(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with at most 1,000 exact points and an AUC error of at most 0.002."""
    return approximate_roc_curves(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models at the same 101 thresholds to show the trade-off between false negatives and positives."""
    return sweep_thresholds(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact threshold that maximizes each model's F1 for the bankrupt class."""
    return find_best_thresholds(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by ROC AUC within each month, to track the best model over time."""
    dated = _read_labelled_scores(spark, data_dir).filter(
        F.col("scored_at").isNotNull()
    )
    monthly = dated.withColumn(
        "month", F.trunc(F.col("scored_at").cast("date"), "month")
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.desc_nulls_last("auc"), *_MODEL_KEY
    )
    return evaluate_scores(monthly, ["month", *_MODEL_KEY]).select(
        "month",
        *_MODEL_KEY,
        (F.col("n_bankrupt") + F.col("n_surviving")).alias("n_rows"),
        *rates("accuracy"),
        "auc",
        F.row_number().over(rank_window).alias("rank"),
    )


def sector_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model per sector, to identify sectors with low AUC or recall."""
    metrics = evaluate_scores(
        _read_labelled_scores(spark, data_dir), [*_MODEL_KEY, "sector_id"]
    ).select(*_MODEL_KEY, "sector_id", *COUNTS, *rates("precision", "recall"), "auc")
    return with_sector_name(metrics, read_table(spark, data_dir, "sectors"))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the cases both scored, counting how often only one is correct."""
    return compare_models(_read_labelled_scores(spark, data_dir))


def sector_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 riskiest cases per sector by each model's latest scores, for analyst review."""
    watchlist = get_riskiest_cases(
        filter_valid_scores(read_table(spark, data_dir, "score_log"))
    )
    return with_sector_name(watchlist, read_table(spark, data_dir, "sectors"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_scores(read_table(spark, data_dir, "score_log"))
