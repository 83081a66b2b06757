"""Retrain on the updated history and promote the challenger only if it outperforms the champion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.functions.arrays import unpack
from solvara.jobs.study import Study, best_models, sets_of_model
from solvara.jobs.training_sets import PreparedSets, prepare_statements
from solvara.models.classifiers import Classifier, format_setting
from solvara.models.stored import ScoringModel
from solvara.operators.filings import (
    extracts_to_versions,
    filings_to_versions,
    get_latest_outcomes,
    merge_versions,
)
from solvara.operators.roc import compute_overall_metrics
from solvara.operators.statements import has_outcome
from solvara.schema import STATEMENT_KEY
from solvara.session import run_concurrently
from solvara.sources.scratch import materialize
from solvara.sources.tables import create_small_dataframe
from solvara.sources.versions import publish

HOLDOUT_FRACTION = 0.5

_DECISION_SCHEMA = (
    "role STRING, model STRING, setting STRING, n_statements BIGINT, "
    "n_trial BIGINT, n_trial_bankrupt BIGINT, auc DOUBLE, in_use BOOLEAN"
)


def retrain(
    extracts: DataFrame,
    filings: DataFrame,
    outcomes: DataFrame,
    study_dir: str,
    classifiers: Sequence[Classifier] | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Merge filings and outcomes into the history, rerun the study, and promote its best model if AUC improves.

    The ``champion`` is the active model in ``study_dir`` and must exist from an earlier study. Of the
    labelled statements unseen by that study, ``HOLDOUT_FRACTION`` are also held out from the new study.
    The ``challenger`` replaces the champion only if its holdout ROC AUC is higher. Publishes the merged
    ``history`` and the ``promotion`` table, which has one row per model, and returns ``promotion``.
    """
    spark = extracts.sparkSession
    registry = best_models(spark, study_dir)
    champion_dir = registry.latest()

    versions = extracts_to_versions(extracts, packed=True).union(
        filings_to_versions(filings, packed=True)
    )
    labelled = _with_outcomes(merge_versions(versions), outcomes)
    # Use a different seed for each champion so the same statements are not held out permanently.
    flagged = _flag_holdout(
        labelled,
        sets_of_model(spark, study_dir, champion_dir),
        seed=max(registry.committed()),
    )
    statements = publish(
        flagged.withColumn("ratios", unpack("ratios")), f"{study_dir}/history"
    )
    study = Study(
        prepare_statements(statements.filter(~F.col("in_trial")), study_dir, recall),
        classifiers,
    )
    best = study.train()[0]

    holdout = statements.filter("in_trial")
    champion, challenger = run_concurrently(
        spark,
        lambda path: _evaluate_model(study_dir, path, holdout),
        [champion_dir, best.model_folder],
    )
    is_better = challenger["auc"] is not None and challenger["auc"] > champion["auc"]
    if is_better:
        study.promote(best)
        study.conclude()
    rows = [
        {"role": "champion", **champion, "in_use": not is_better},
        {"role": "challenger", **challenger, "in_use": is_better},
    ]
    return publish(
        create_small_dataframe(spark, rows, _DECISION_SCHEMA), f"{study_dir}/promotion"
    )


def _with_outcomes(statements: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the statements with a known outcome. The latest reported outcome overrides the extract label."""
    latest_outcomes = get_latest_outcomes(outcomes).select(
        *STATEMENT_KEY, F.col("label").alias("reported")
    )
    joined = statements.join(latest_outcomes.hint("merge"), list(STATEMENT_KEY), "left")
    return joined.select(
        *STATEMENT_KEY, F.coalesce("reported", "label").alias("label"), "ratios"
    ).filter(has_outcome())


def _flag_holdout(
    statements: DataFrame, champion_sets: PreparedSets, seed: int
) -> DataFrame:
    original_rows = champion_sets.all_rows().filter(F.col("copy_no").isNull())
    seen_keys = original_rows.select(*STATEMENT_KEY, F.lit(True).alias("seen")).hint(
        "merge"
    )
    is_holdout = F.col("seen").isNull() & (
        draws.uniform("trial", *STATEMENT_KEY, seed=seed) < HOLDOUT_FRACTION
    )
    return (
        statements.join(seen_keys, list(STATEMENT_KEY), "left")
        .withColumn("in_trial", is_holdout)
        .drop("seen")
    )


def _evaluate_model(study_dir: str, model_dir: str, holdout: DataFrame) -> dict:
    spark = holdout.sparkSession
    model = ScoringModel.load(spark, model_dir)
    metrics = compute_overall_metrics(
        materialize(model.score(holdout, "score").select("label", "score"))
    )
    n_bankrupt = metrics["tp"] + metrics["fn"]
    return {
        "model": model.name,
        "setting": format_setting(model.tuned.setting),
        "n_statements": sets_of_model(spark, study_dir, model_dir).summary[
            "n_statements"
        ],
        "n_trial": n_bankrupt + metrics["fp"] + metrics["tn"],
        "n_trial_bankrupt": n_bankrupt,
        "auc": metrics["auc"],
    }
