"""ROC curves and AUC for rows with a numeric ``score`` and a 0/1 ``label``.

Tied scores are aggregated before sorting, and sorting happens within score ranges, so neither a skewed
group nor a very frequent score ends up in one task. The input is scanned twice: materialize it first if
it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array, count_at_most
from solvara.functions.metrics import COUNTS, THRESHOLD, rates
from solvara.operators.layout import LookupTable, with_sketch_salt
from solvara.operators.ordered import (
    with_running_totals,
    sum_before,
    aggregate_in_ranges,
)

APPROX_CURVE_STEPS = 500
SKETCH_SIZE = 2_048
_POINTS_PER_STEP = 4


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS bankrupt"),
        F.expr("count_if(label = 0) AS surviving"),
    ]


def evaluate_scores(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_bankrupt``, ``n_surviving``, distinct ``n_scores``, confusion counts and ``auc`` per group.

    ``auc`` is the exact fraction of (bankrupt, surviving) pairs in which the bankrupt row scores higher,
    with ties counted as half. It is null if either class is absent. Null keys form their own group.
    """
    range_totals = (
        aggregate_in_ranges(scores, group_cols, "score", *_class_counts())
        .withColumn(
            "below", sum_before("surviving", [*group_cols, "range_no"], ["score"])
        )
        .groupBy(*group_cols, "range_no")
        .agg(
            F.expr("sum(bankrupt) AS bankrupt"),
            F.expr("sum(surviving) AS surviving"),
            F.expr(f"sum(if(score > {THRESHOLD}, bankrupt, 0)) AS tp"),
            F.expr(f"sum(if(score > {THRESHOLD}, surviving, 0)) AS fp"),
            F.expr("count(*) AS n_scores"),
            F.expr("sum(bankrupt * (below + surviving / 2)) AS wins_within"),
        )
    )
    return (
        range_totals.withColumn(
            "below", sum_before("surviving", group_cols, ["range_no"])
        )
        .withColumn("wins", F.expr("wins_within + double(bankrupt) * below"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(bankrupt) AS n_bankrupt"),
            F.expr("sum(surviving) AS n_surviving"),
            F.expr("sum(n_scores) AS n_scores"),
            F.expr("sum(tp) AS tp"),
            F.expr("sum(fp) AS fp"),
            F.expr("sum(bankrupt - tp) AS fn"),
            F.expr("sum(surviving - fp) AS tn"),
            F.expr(
                "try_divide(sum(wins), double(sum(bankrupt)) * sum(surviving)) AS auc"
            ),
        )
    )


def compute_overall_metrics(scores: DataFrame) -> dict[str, int | float | None]:
    """Compute the confusion counts and exact ``auc`` over all rows."""
    metrics = evaluate_scores(scores, []).first()
    return {**{name: metrics[name] or 0 for name in COUNTS}, "auc": metrics.auc}


def compute_confusion_by_threshold(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts per group and distinct score, predicting positive at or above that ``threshold``."""
    return _compute_cumulative_counts(scores, group_cols).selectExpr(
        *group_cols,
        "score AS threshold",
        "bankrupt_total - bankrupt_before AS tp",
        "surviving_total - surviving_before AS fp",
        "bankrupt_before AS fn",
        "surviving_before AS tn",
    )


def _compute_cumulative_counts(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count each class per group and distinct score: at that score, below it (``_before``) and in ``_total``."""
    counts = aggregate_in_ranges(scores, group_cols, "score", *_class_counts())
    return with_running_totals(
        counts, ["bankrupt", "surviving"], group_cols, ["range_no"], ["score"]
    )


def compute_auc_with_standard_error(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute class counts, the exact ``auc`` and its ``standard_error`` per group (DeLong et al., 1988).

    A row's *placement value* is the fraction of the other class that scores below it, with ties counted as
    half. The AUC is the mean placement value of the bankrupt rows, and its variance is derived from the
    placement variance in both classes. The standard error is null unless each class has at least two rows.
    """

    def weighted_mean(class_col: str, expression: str) -> str:
        return f"try_divide(sum({class_col} * {expression}), sum({class_col}))"

    def variance_of_mean(class_col: str) -> str:
        variance = f"{weighted_mean(class_col, f'pow({class_col}_placement, 2)')} - pow({weighted_mean(class_col, f'{class_col}_placement')}, 2)"
        return f"try_divide(abs({variance}), sum({class_col}) - 1)"

    placements = _compute_cumulative_counts(scores, group_cols).selectExpr(
        "*",
        "try_divide(surviving_before + surviving / 2, surviving_total) AS bankrupt_placement",
        "try_divide(bankrupt_before + bankrupt / 2, bankrupt_total) AS surviving_placement",
    )
    return placements.groupBy(*group_cols).agg(
        F.expr("sum(bankrupt) AS n_bankrupt"),
        F.expr("sum(surviving) AS n_surviving"),
        F.expr(f"{weighted_mean('bankrupt', 'bankrupt_placement')} AS auc"),
        F.expr(
            f"sqrt({variance_of_mean('bankrupt')} + {variance_of_mean('surviving')}) AS standard_error"
        ),
    )


def compute_exact_curves(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves for each group, with one point per distinct score."""
    return compute_confusion_by_threshold(scores, group_cols).select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("tpr"),
        F.try_divide("fp", F.col("fp") + F.col("tn")).alias("fpr"),
        *rates("precision"),
    )


def find_best_thresholds(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the highest threshold that maximises bankrupt-class F1 for each group with a bankrupt row."""
    candidates = compute_confusion_by_threshold(scores, group_cols).filter(
        F.col("tp") > 0
    )
    best_df = candidates.groupBy(*group_cols).agg(
        F.max(F.struct(*rates("f1_positive"), "threshold", *COUNTS)).alias("best")
    )
    return best_df.select(*group_cols, "best.*").select(
        *group_cols, "threshold", *COUNTS, *rates("precision", "recall"), "f1_positive"
    )


def approximate_roc_curves(
    scores: DataFrame, group_cols: Sequence[str], n_steps: int = APPROX_CURVE_STEPS
) -> DataFrame:
    """Return up to ``2 * n_steps`` exact ROC points as arrays, and their AUC, for each group with both classes.

    Thresholds are placed just below and just above quantiles of the bankrupt scores, so a run of ties
    forms one exact segment and any other segment raises the TPR by at most about ``1 / n_steps``. The AUC
    error is at most half of that. Takes two scans and does not sort the input.
    """
    n_points = _POINTS_PER_STEP * n_steps
    partial_quantiles = F.percentile_approx(
        "score",
        literal_array((n + 0.5) / n_points for n in range(n_points)),
        5 * n_points,
    )
    merged_quantiles = F.percentile(
        "score",
        literal_array(step / n_steps for step in range(1, n_steps)),
        F.col("weight"),
    )
    thresholds = (
        with_sketch_salt(scores.filter(F.col("label") == 1))
        .groupBy(*group_cols, "share")
        .agg(partial_quantiles.alias("points"), F.count("*").alias("weight"))
        .withColumn("score", F.explode("points"))
        .groupBy(*group_cols)
        .agg(F.array_distinct(F.sort_array(merged_quantiles)).alias("cuts"))
    )
    is_at_threshold = F.get("cuts", F.col("passed") - 1).eqNullSafe(F.col("score"))
    segments = (
        LookupTable(thresholds, group_cols)
        .join(scores)
        .withColumn("passed", count_at_most(F.col("cuts"), F.col("score"), n_steps))
        .groupBy(
            *group_cols,
            (is_at_threshold.cast("int") - 2 * F.col("passed")).alias("segment"),
        )
        .agg(*_class_counts())
        .withColumn(
            "tp", sum_before("bankrupt", group_cols, ["segment"]) + F.col("bankrupt")
        )
        .withColumn(
            "fp", sum_before("surviving", group_cols, ["segment"]) + F.col("surviving")
        )
    )
    curves = segments.groupBy(*group_cols).agg(
        F.sum("bankrupt").alias("n_bankrupt"),
        F.sum("surviving").alias("n_surviving"),
        F.sum(F.col("surviving") * (F.col("tp") - F.col("bankrupt") / 2)).alias("wins"),
        F.sort_array(F.collect_list(F.struct("segment", "fp", "tp"))).alias("points"),
    )

    def to_rates(count_field: str, total_col: str) -> Column:
        return F.array_prepend(
            F.transform(f"points.{count_field}", lambda n: n / F.col(total_col)), 0.0
        )

    return curves.filter(F.col("n_surviving") > 0).select(
        *group_cols,
        "n_bankrupt",
        "n_surviving",
        (F.col("wins") / F.col("n_bankrupt") / F.col("n_surviving")).alias("auc"),
        to_rates("fp", "n_surviving").alias("fpr"),
        to_rates("tp", "n_bankrupt").alias("tpr"),
    )


def build_class_sketches(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each class's exact count and a quantile sketch of its scores per group, in batch or streaming.

    A KLL sketch (Karnin, Lang and Liberty, FOCS 2016) retains about ``3 * SKETCH_SIZE`` values regardless of
    input size. It is rank-based, so it loses no resolution on tightly clustered scores that fixed bins
    would merge.
    """
    return scores.groupBy(*group_cols).agg(
        F.expr("count_if(label = 1) AS n_bankrupt"),
        F.expr("count_if(label = 0) AS n_surviving"),
        F.expr(
            f"kll_sketch_agg_double(if(label = 1, score, NULL), {SKETCH_SIZE}) AS bankrupt_sketch"
        ),
        F.expr(
            f"kll_sketch_agg_double(if(label = 0, score, NULL), {SKETCH_SIZE}) AS surviving_sketch"
        ),
    )


def approximate_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact class counts and an estimated ``auc`` per group in one pass, in batch or streaming.

    The AUC is estimated from evenly spaced quantiles of the two sketches from ``build_class_sketches``, and
    is null if either class is absent. The error is random, typically a few ten-thousandths, regardless of
    the score distribution or row order.
    """
    probabilities = literal_array(
        (step + 0.5) / SKETCH_SIZE for step in range(SKETCH_SIZE)
    )
    has_both_classes = F.expr("n_bankrupt > 0 AND n_surviving > 0")
    quantiles = {
        class_col: F.when(
            has_both_classes,
            F.kll_sketch_get_quantile_double(f"{class_col}_sketch", probabilities),
        )
        for class_col in ("bankrupt", "surviving")
    }

    def count_greater_or_equal_pairs(class_col: str, other_col: str) -> Column:
        return F.aggregate(
            class_col,
            F.lit(0),
            lambda acc, score: acc
            + count_at_most(F.col(other_col), score, SKETCH_SIZE),
        )

    net_concordant = count_greater_or_equal_pairs(
        "bankrupt", "surviving"
    ) - count_greater_or_equal_pairs("surviving", "bankrupt")
    return (
        build_class_sketches(scores, group_cols)
        .withColumns(quantiles)
        .select(
            *group_cols,
            "n_bankrupt",
            "n_surviving",
            (0.5 + net_concordant / (2 * SKETCH_SIZE**2)).alias("auc"),
        )
    )
