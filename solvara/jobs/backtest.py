"""Walk-forward backtest: replay filings and outcomes with monthly retraining and evaluate the predictions.

Each month's model is trained on point-in-time data as of the start of that month. A statement with both a filing
and an outcome report by then uses the latest of each; any other labelled statement uses its values from the
extracts. Training sets are not materialised per month. Instead, each version of a statement is stored once with
its *validity interval*, and the models for a batch of months share their scans of these versions.
"""

import itertools
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array, count_at_most
from solvara.functions.metrics import COUNTS
from solvara.models.held_out import LOG_ODDS_SQL
from solvara.models.linear import PENALTY
from solvara.operators.filings import deduplicate_filings, get_latest_outcomes
from solvara.operators.layout import LookupTable
from solvara.operators.logistic import RegressionSpec, fit_regressions
from solvara.operators.moments import compute_moments_by_group, merge_moments
from solvara.operators.roc import evaluate_scores
from solvara.operators.skew import salted_join
from solvara.operators.statements import has_outcome, get_labelled_statements
from solvara.schema import STATEMENT_KEY
from solvara.sources.scratch import store
from solvara.sources.tables import create_small_dataframe
from solvara.sources.versions import publish

MONTHS_PER_BATCH = 16
_MIN_DATE_SQL = "DATE '-999999-01-01'"
_MODELS_SCHEMA = "month DATE, n_train BIGINT, intercept DOUBLE, centre ARRAY<DOUBLE>, weights ARRAY<DOUBLE>"


def backtest(
    extracts_df: DataFrame,
    filings_df: DataFrame,
    outcomes_df: DataFrame,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Score each filing with the logistic model for the month it was received; publish and return two tables.

    * ``scores``: per filing, its ``month``, that month's ``n_train``, whether its statement was ``seen`` in
      training, the ``probability`` (null if the training set lacked a class) and the final ``label``
    * ``monthly_quality``: each month's confusion counts and ROC AUC over labelled filings not seen in training
    """
    filings_df = store(
        deduplicate_filings(filings_df).withColumn(
            "month", _truncate_to_month("received_at")
        )
    )
    intervals_df = store(
        _build_validity_intervals(
            get_labelled_statements(extracts_df), filings_df, outcomes_df
        )
    )
    months = sorted(
        row.month for row in filings_df.select("month").distinct().collect()
    )
    models = [
        model
        for batch in itertools.batched(months, MONTHS_PER_BATCH)
        for model in _fit_monthly_models(intervals_df, batch)
    ]

    join_key = F.struct(*STATEMENT_KEY).alias("statement")
    scored_df = (
        LookupTable(
            create_small_dataframe(filings_df.sparkSession, models, _MODELS_SCHEMA),
            ["month"],
        )
        .join(filings_df)
        .select(
            "filing_id",
            "month",
            "n_train",
            join_key,
            F.expr(f"1 / (1 + exp(-{LOG_ODDS_SQL})) AS probability"),
        )
    )
    statement_lookup_df = (
        intervals_df.select(*STATEMENT_KEY, "since")
        .unionByName(get_latest_outcomes(outcomes_df), allowMissingColumns=True)
        .groupBy(*STATEMENT_KEY)
        .agg(F.min("since").alias("since"), F.max("label").alias("label"))
        .select(join_key, "since", "label")
    )
    labelled_df = salted_join(
        scored_df, statement_lookup_df, "statement", spread_by="filing_id"
    ).selectExpr(
        "filing_id",
        "month",
        "n_train",
        "coalesce(since <= month, false) AS seen",
        "probability",
        "label",
    )
    published_df = publish(labelled_df, f"{output_dir}/scores")
    unseen_df = (
        published_df.filter("NOT seen")
        .dropna()
        .withColumnRenamed("probability", "score")
    )
    metrics_df = evaluate_scores(unseen_df, ["month"]).select("month", *COUNTS, "auc")
    monthly_quality_df = (
        published_df.select("month", "n_train")
        .distinct()
        .join(metrics_df, "month", "left")
        .fillna(0, list(COUNTS))
    )
    return {
        "scores": published_df,
        "monthly_quality": publish(monthly_quality_df, f"{output_dir}/monthly_quality"),
    }


def _truncate_to_month(timestamp_col: str) -> Column:
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def _build_validity_intervals(
    history_df: DataFrame, filings_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return the key, ``label``, ``ratios`` and validity interval of each statement version.

    A version is valid from month ``since`` (inclusive) to month ``until`` (exclusive, null if open-ended).
    """
    filing_events_df = filings_df.select(
        *STATEMENT_KEY, "month", F.struct("filed_at", "filing_id").alias("filing")
    )
    outcome_events_df = outcomes_df.filter(has_outcome("class")).select(
        *STATEMENT_KEY,
        _truncate_to_month("reported_at").alias("month"),
        F.struct("reported_at", "outcome_id", F.col("class").alias("label")).alias(
            "outcome"
        ),
    )
    statement_window = Window.partitionBy(*STATEMENT_KEY).orderBy("since")
    versions_df = (
        filing_events_df.unionByName(outcome_events_df, allowMissingColumns=True)
        .groupBy(*STATEMENT_KEY, F.add_months("month", 1).alias("since"))
        .agg(F.max("filing").alias("filing"), F.max("outcome").alias("outcome"))
        .withColumns(
            {name: F.max(name).over(statement_window) for name in ("filing", "outcome")}
        )
        .withColumn("until", F.lead("since").over(statement_window))
        .select(*STATEMENT_KEY, "filing.filing_id", "outcome.label", "since", "until")
    )
    versions_df = store(versions_df.dropna(subset=["filing_id", "label"]))
    history_end_dates_df = versions_df.groupBy(*STATEMENT_KEY).agg(
        F.min("since").alias("until")
    )
    history_intervals_df = history_df.join(
        history_end_dates_df, list(STATEMENT_KEY), "left"
    ).withColumn("since", F.expr(_MIN_DATE_SQL))
    feed_intervals_df = versions_df.join(
        filings_df.select("filing_id", "ratios"), "filing_id"
    ).drop("filing_id")
    return feed_intervals_df.union(
        history_intervals_df.select(*feed_intervals_df.columns)
    )


def _fit_monthly_models(intervals_df: DataFrame, months: Sequence[date]) -> list[dict]:
    """Fit the monthly models and return one ``_MODELS_SCHEMA`` row per month.

    Statement versions that are valid in the same subset of ``months`` share a ``part`` ID.
    """
    month_starts = literal_array(months, "date")
    n_months = len(months)

    def count_months_before(date_col: str) -> Column:
        return F.when(
            F.col(date_col).isNotNull(),
            count_at_most(month_starts, F.date_sub(date_col, 1), n_months),
        )

    start_idx = count_months_before("since")
    end_idx = F.coalesce(count_months_before("until"), F.lit(n_months))
    train_df = intervals_df.select(
        (start_idx * (n_months + 1) + end_idx).alias("part"), "label", "ratios"
    )
    moments_by_group = compute_moments_by_group(train_df, ["part", "label"])
    models, trainable = [], []
    for month_idx, month in enumerate(months):
        month_moments = {
            key: moments
            for key, moments in moments_by_group.items()
            if month_idx in range(*divmod(key[0], n_months + 1))
        }
        pooled_moments = merge_moments(month_moments.values())
        models.append({"month": month, "n_train": pooled_moments.n_rows})
        if {label for _, label in month_moments} == {0, 1}:
            scaling = pooled_moments.scaling()
            parts = {part for part, _ in month_moments}
            trainable.append(
                (
                    models[-1],
                    RegressionSpec(
                        scaling.means, np.diag(scaling.factors), PENALTY, parts
                    ),
                )
            )
    for (model, regression), coefficients in zip(
        trainable, fit_regressions(train_df, [spec for _, spec in trainable])
    ):
        model.update(
            intercept=coefficients[0],
            centre=regression.centre,
            weights=regression.basis @ coefficients[1:],
        )
    return models
