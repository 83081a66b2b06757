"""Model evaluation and comparison based on the score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.metrics import COUNTS, prediction, rates
from solvara.operators.layout import get_top_n_per_group

SWEEP_STEPS = 100
WATCHLIST_LENGTH = 20
CALIBRATION_BANDS = 10


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return rows with a model name and a score in [0, 1]. NaN is excluded because Spark orders it above 1."""
    return score_log.filter(
        F.col("model_name").isNotNull() & F.col("score").between(-0.0, 1.0)
    )


def filter_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return the valid scores with a label of 0 or 1."""
    return filter_valid_scores(score_log).filter(F.col("label").isin(0, 1))


def sweep_thresholds(
    scores: DataFrame, group_cols: Sequence[str], steps: int = SWEEP_STEPS
) -> DataFrame:
    """Compute confusion counts and metrics per group at each threshold ``step / steps``, from 0 to 1 inclusive."""
    # Find the first step at which the score is predicted negative. The multiplication only locates the nearest
    # threshold; a strict comparison then picks the side, so scores equal to a threshold are classified exactly.
    nearest_step = F.rint(F.col("score") * steps).cast("int")
    first_negative_step = nearest_step + (F.col("score") > nearest_step / steps).cast(
        "int"
    )
    counts = scores.groupBy(
        *group_cols, "label", first_negative_step.alias("cleared_at")
    ).agg(F.count("*").alias("n"))
    flagged = F.col("step") < F.col("cleared_at")
    bankrupt = F.col("label") == 1
    conditions = (
        flagged & bankrupt,
        flagged & ~bankrupt,
        ~flagged & bankrupt,
        ~flagged & ~bankrupt,
    )
    return (
        counts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .groupBy(*group_cols, "step")
        .agg(
            *(
                F.sum(condition.cast("int") * F.col("n")).alias(name)
                for name, condition in zip(COUNTS, conditions)
            )
        )
        .select("*", *rates("precision", "recall", "f1_positive"))
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Compute correctness counts and the mean absolute score difference for each model pair on shared cases.

    Scores are deduplicated to the latest per model and case, so a rescored case contributes at most
    once to each result row. The joined pairs are partially aggregated before they are shuffled.
    """
    is_correct = prediction("score") == F.col("label")
    latest_scores = scores.groupBy("case_id", "model_name").agg(
        F.max_by("score", "score_id").alias("score"),
        F.max_by(is_correct, "score_id").alias("is_right"),
    )
    a, b = (
        latest_scores.toDF("case_id", f"model_{side}", f"score_{side}", f"right_{side}")
        for side in "ab"
    )
    a_correct = F.col("right_a")
    b_correct = F.col("right_b")
    return (
        a.join(b.hint("merge"), "case_id")
        .filter(F.col("model_a") < F.col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(a_correct & b_correct).alias("both_right"),
            F.count_if(a_correct & ~b_correct).alias("only_a_right"),
            F.count_if(~a_correct & b_correct).alias("only_b_right"),
            F.count_if(~a_correct & ~b_correct).alias("both_wrong"),
            F.avg(F.abs(F.col("score_a") - F.col("score_b"))).alias("mean_score_gap"),
        )
    )


def get_riskiest_cases(scores: DataFrame, top_n: int = WATCHLIST_LENGTH) -> DataFrame:
    """Return the ``top_n`` cases by latest score for each model and sector, with their ``rank``."""
    latest = F.max(F.struct("scored_at", "score_id", "sector_id", "score")).alias(
        "latest"
    )
    latest_scores = (
        scores.groupBy("model_name", "case_id")
        .agg(latest)
        .select("model_name", "case_id", "latest.*")
    )
    ranked = get_top_n_per_group(
        latest_scores, ["model_name", "sector_id"], [F.desc("score"), "case_id"], top_n
    )
    return ranked.select("model_name", "sector_id", "rank", "case_id", "score")


def compute_calibration(
    scores: DataFrame, group_cols: Sequence[str], n_bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compute the mean score, observed bankruptcy rate and Brier score per group and non-empty score ``band``.

    Bands are equal-width bins numbered from 0. The last band includes a score of 1.
    """
    band = (
        F.least(F.floor(F.col("score") * n_bands), F.lit(n_bands - 1))
        .cast("int")
        .alias("band")
    )
    return scores.groupBy(*group_cols, band).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("bankruptcy_rate"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"),
    )
