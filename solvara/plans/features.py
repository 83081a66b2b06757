"""Individual feature preprocessing steps, applied to the deduplicated, labelled statements."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.functions.arrays import array_to_columns
from solvara.jobs.balancing import write_balanced_statements
from solvara.jobs.scoring import preprocess_filings, fit_and_save_preprocessing
from solvara.models.across_years import hold_out_last_year
from solvara.models.history import read_history, read_statements
from solvara.operators.components import (
    N_COMPONENTS,
    EPSILON,
    compute_covariance,
    project,
)
from solvara.operators.missing import impute_with_means
from solvara.operators.neighbours import nearest_neighbours
from solvara.operators.oversampling import NEIGHBOUR_KEY, get_minority_class
from solvara.operators.statements import (
    get_complete_statements,
    assign_fold,
    get_labelled_keys,
    assign_stratified_split,
    assign_split,
)
from solvara.schema import N_RATIOS, RATIOS, STATEMENT_KEY
from solvara.sources.scratch import materialize, new_run_dir
from solvara.sources.tables import read_table, create_small_dataframe

# Target recall for approximate nearest-neighbour search.
TARGET_RECALL = 0.96


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratios with the column mean; a ratio without a mean stays null and is logged."""
    history = read_history(spark, data_dir)
    return impute_with_means(history.statements, history.moments).select(
        *STATEMENT_KEY, "label", "n_filled", "ratios"
    )


def assemble_complete_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each statement's ratios into a labelled feature vector, skipping statements with missing values."""
    return get_complete_statements(read_table(spark, data_dir, "yearly_ratios"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the statements to a deterministic 75/25 train/test split."""
    return get_labelled_keys(read_table(spark, data_dir, "yearly_ratios")).select(
        "*", assign_split()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 75/25 within each class, so that the rare bankruptcies are proportionally represented in the test set."""
    return assign_stratified_split(
        get_labelled_keys(read_table(spark, data_dir, "yearly_ratios"))
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training statements to four cross-validation folds, independently of the split."""
    return train_test_split(spark, data_dir).withColumn(
        "fold", F.when(F.col("split") == "train", assign_fold())
    )


def unit_deviation_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation and scaling on the earlier years and apply them to all years, including the held-out last year."""
    statements, split = hold_out_last_year(read_statements(spark, data_dir))
    held_out = (F.col("part") == split.part).alias("held_out")
    return statements.select(
        *STATEMENT_KEY, "label", held_out, split.scaling.scaled().alias("features")
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each statement within the minority class."""
    return _find_minority_neighbours(spark, data_dir, recall=None)


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours within a minority class too large for exact search."""
    return _find_minority_neighbours(spark, data_dir, TARGET_RECALL)


def smote_oversample(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Balance the scaled statements with SMOTE, save the result and return the synthetic rows."""
    return _get_synthetic_rows(spark, data_dir, work_dir, recall=None)


def smote_oversample_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Like ``smote_oversample``, with approximate neighbours, for a minority class with millions of rows."""
    return _get_synthetic_rows(spark, data_dir, work_dir, TARGET_RECALL)


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of each pair of mean-imputed ratios, to identify redundant features."""
    history = read_history(spark, data_dir)
    imputed = history.statements.select(history.scaling.filled().alias("features"))
    correlations = (
        compute_covariance(imputed, history.scaling.means, history.scaling.factors)
        .clip(-1, 1)
        .tolist()
    )
    stddevs = history.scaling.deviations.tolist()
    rows = [
        (
            a + 1,
            b + 1,
            (
                correlations[a][b] * stddevs[a] * stddevs[b]
                if history.moments.n_rows > 1
                else None
            ),
            correlations[a][b] if stddevs[a] and stddevs[b] else None,
        )
        for a, b in zip(*np.triu_indices(N_RATIOS))
    ]
    return create_small_dataframe(
        spark, rows, "attr_a INT, attr_b INT, covariance DOUBLE, correlation DOUBLE"
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of each principal component, to check whether ten are enough."""
    variances = read_history(spark, data_dir).principal_axes().variances
    cumulative_variances = np.cumsum(variances)
    total = cumulative_variances[-1]
    rows = [
        (
            component,
            variance,
            *((variance / total, cumulative / total) if total else (None, None)),
        )
        for component, (variance, cumulative) in enumerate(
            zip(variances, cumulative_variances), start=1
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "component INT, variance DOUBLE, share DOUBLE, cumulative_share DOUBLE",
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ratio's loading on the first ten principal components, to help interpret them."""
    axes = read_history(spark, data_dir).principal_axes().axes
    loadings = np.where(np.abs(axes) < EPSILON, 0.0, axes)
    rows = [
        (component + 1, name, loading)
        for component in range(N_COMPONENTS)
        for name, loading in zip(RATIOS, loadings[:, component])
    ]
    return create_small_dataframe(
        spark, rows, "component INT, attr STRING, loading DOUBLE"
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each statement from 64 scaled ratios to ten principal components."""
    history = read_history(spark, data_dir)
    components = project("features", history.principal_axes().axes[:, :N_COMPONENTS])
    reduced = history.scaled().withColumn("features", components)
    return reduced.select(
        *STATEMENT_KEY, "label", *array_to_columns("features", "pc", N_COMPONENTS)
    )


def prepare_new_filings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit imputation, scaling and PCA on historical statements, save them and apply them to new filings."""
    path = work_dir or new_run_dir(spark, "preparation")
    fit_and_save_preprocessing(read_table(spark, data_dir, "yearly_ratios"), path)
    return preprocess_filings(read_table(spark, data_dir, "filings"), path)


def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, recall: float | None
) -> DataFrame:
    history = read_history(spark, data_dir)
    label = get_minority_class(history.class_sizes)
    minority = materialize(history.scaled().filter(F.col("label") == label))
    return nearest_neighbours(
        minority, STATEMENT_KEY, history.class_sizes[label], recall=recall
    )


def _get_synthetic_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None, recall: float | None
) -> DataFrame:
    output_dir = work_dir or new_run_dir(spark, "balancing")
    balanced = write_balanced_statements(
        read_table(spark, data_dir, "yearly_ratios"), output_dir, recall
    )
    base_key = [F.col(key).alias(f"base_{key}") for key in STATEMENT_KEY]
    return balanced.filter("is_synthetic").select(
        "label", *base_key, *NEIGHBOUR_KEY, "gap", "features"
    )
