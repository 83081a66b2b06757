"""Apply preprocessing and models fitted on historical data to new filings, without refitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import array_to_columns
from solvara.functions.cells import count_missing
from solvara.functions.metrics import prediction
from solvara.jobs.study import best_models
from solvara.models.effects import compute_top_effects
from solvara.models.history import History
from solvara.models.linear import fit_linear_model
from solvara.models.preparation import Preparation
from solvara.models.stored import ScoringModel
from solvara.operators.components import N_COMPONENTS
from solvara.operators.filings import deduplicate_filings
from solvara.schema import STATEMENT_KEY
from solvara.sources.versions import VersionedOutput, publish


def fit_and_save_preprocessing(extracts: DataFrame, path: str) -> None:
    """Fit imputation, scaling and ten-component PCA on all labelled statements, and save them."""
    spark = extracts.sparkSession
    history = History.of(extracts)
    with VersionedOutput(spark, path).writing() as version_dir:
        Preparation(
            history.scaling, history.principal_axes().axes[:, :N_COMPONENTS]
        ).save(spark, version_dir)


def fit_and_save_linear_model(extracts: DataFrame, path: str) -> bool:
    """Fit a logistic regression on all labelled statements and save it. Return False if a class is missing."""
    model = fit_linear_model(History.of(extracts))
    if model is not None:
        with VersionedOutput(extracts.sparkSession, path).writing() as version_dir:
            model.save(extracts.sparkSession, version_dir)
    return model is not None


def preprocess_filings(filings: DataFrame, preprocessor_path: str) -> DataFrame:
    """Return each distinct filing's missing-value count and principal components, using the saved preprocessor."""
    spark = filings.sparkSession
    preprocessor = Preparation.load(
        spark, VersionedOutput(spark, preprocessor_path).latest()
    )
    key_cols = ["filing_id", *STATEMENT_KEY]
    return (
        deduplicate_filings(filings)
        .select(
            *key_cols,
            count_missing("ratios").alias("n_missing"),
            preprocessor.components(),
        )
        .select(
            *key_cols,
            "n_missing",
            *array_to_columns("features", "pc", preprocessor.axes.shape[1]),
        )
    )


def score_filings(filings: DataFrame, study_dir: str, output_dir: str) -> DataFrame:
    """Score each distinct filing with the study's best model, then publish and return the ``scores`` table."""
    spark = filings.sparkSession
    deduplicated = deduplicate_filings(filings)
    model = ScoringModel.load(spark, best_models(spark, study_dir).latest())
    scores = model.score(deduplicated).select(
        "filing_id",
        *STATEMENT_KEY,
        count_missing("ratios").alias("n_missing"),
        F.lit(model.name).alias("model"),
        "probability",
        prediction("probability"),
    )
    return publish(scores, f"{output_dir}/scores")


def explain_filings(filings: DataFrame, study_dir: str, output_dir: str) -> DataFrame:
    """Publish and return ``reasons``: the three ratios that raise each filing's score most under the best model."""
    spark = filings.sparkSession
    model = ScoringModel.load(spark, best_models(spark, study_dir).latest())
    deduplicated = deduplicate_filings(filings).select(
        "filing_id", *STATEMENT_KEY, F.lit(model.name).alias("model"), "ratios"
    )
    return publish(
        compute_top_effects(deduplicated, "filing_id", model), f"{output_dir}/reasons"
    )
