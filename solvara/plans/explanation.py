"""Model explainability: feature rankings, interpretable logistic regression models and decision tree rules."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.models.across_years import compare_feature_sets, compare_penalties
from solvara.models.history import (
    History,
    moments_by_class,
    read_history,
    read_packed_statements,
    read_statements,
)
from solvara.models.linear import fit_linear_model, fit_sector_models
from solvara.models.trees import compute_ratio_importances, tree_rules
from solvara.operators.selection import (
    N_SELECTED,
    compute_anova_f_values,
    compute_auc_per_ratio,
    rank_features,
)
from solvara.operators.statements import get_labelled_statements
from solvara.schema import NAMED_RATIOS, RATIOS
from solvara.sources.tables import read_table, create_small_dataframe


def feature_ranking_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ratios by ANOVA F-value and select the top ten."""
    f_values = compute_anova_f_values(
        moments_by_class(
            get_labelled_statements(read_table(spark, data_dir, "yearly_ratios"))
        )
    )
    rows = [
        (
            (name, None, rank, False)
            if np.isnan(f_value)
            else (name, f_value, rank, bool(rank <= N_SELECTED))
        )
        for name, f_value, rank in zip(RATIOS, f_values, rank_features(f_values))
    ]
    return create_small_dataframe(
        spark, rows, "attr STRING, f_value DOUBLE, rank INT, selected BOOLEAN"
    )


def single_ratio_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's univariate ROC AUC, a rank-based metric that is robust to outliers."""
    return compute_auc_per_ratio(read_statements(spark, data_dir))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ratios by their importance in a decision tree, a random forest and boosted trees."""
    return compute_ratio_importances(_load_packed_history(spark, data_dir))


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow decision tree on the unscaled ratios and list its nodes as rules with bankruptcy counts."""
    return tree_rules(_load_packed_history(spark, data_dir))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all ratios, ten selected ratios and principal components by ROC AUC on the last year."""
    return compare_feature_sets(read_statements(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regularized logistic regression coefficients for all scaled ratios, or no rows if a class is absent."""
    model = fit_linear_model(read_history(spark, data_dir))
    rows = (
        [("intercept", model.intercept), *zip(RATIOS, model.weights)] if model else []
    )
    return create_small_dataframe(spark, rows, "term STRING, weight DOUBLE")


def leave_one_year_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-year-out cross-validation for each logistic regression penalty, to measure generalization."""
    return compare_penalties(read_statements(spark, data_dir))


def per_sector_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the four named ratios in every sector that has both classes."""
    weights = [
        F.col("weights")[index].alias(f"weight_{name}")
        for index, name in enumerate(NAMED_RATIOS)
    ]
    return (
        fit_sector_models(read_history(spark, data_dir, NAMED_RATIOS))
        .select("*", *weights)
        .drop("weights")
    )


def _load_packed_history(spark: SparkSession, data_dir: str) -> History:
    statements = read_packed_statements(spark, data_dir)
    return History(statements, moments_by_class(statements))
