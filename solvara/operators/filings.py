"""Filings (new, amended and restated statements) and the outcome reports that label them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.functions.cells import parse_ratios, ratio_cells
from solvara.operators.layout import use_all_cores
from solvara.operators.statements import clean_extracts, has_outcome, pack_cells
from solvara.schema import RATIOS, STATEMENT_KEY

_VERSION_COLUMNS = (
    *STATEMENT_KEY,
    "sector_id",
    "filing_id",
    "filed_at",
    "label",
    "ratios",
)


def clean_filings(filings: DataFrame, packed: bool = False) -> DataFrame:
    """Parse the raw ratio columns into ``ratios``, optionally ``packed``. All 64 ratio columns are required."""
    column_names = {column.lower() for column in filings.columns}
    if missing := [name for name in RATIOS if name not in column_names]:
        raise ValueError(
            f"The filings lack {len(missing)} of the {len(RATIOS)} ratios: {', '.join(missing)}"
        )
    if packed:
        return pack_cells(filings)
    non_ratio_cols = [
        column for column in filings.columns if column.lower() not in RATIOS
    ]
    return filings.select(*non_ratio_cols, parse_ratios(ratio_cells()).alias("ratios"))


def deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Clean the filings and deduplicate them by ``filing_id``."""
    return clean_filings(filings).dropDuplicates(["filing_id"])


def get_latest_filings(filings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest cleaned filing for each statement, plus any aggregates over all its rows.

    Filings are ordered by ``filed_at``, then ``filing_id``, with nulls lowest. Historical rows have
    neither, so any filing supersedes them.
    """
    payload_cols = ("filing_id", "filed_at", "sector_id", "ratios")
    latest = F.max_by(F.struct(*payload_cols), F.struct("filed_at", "filing_id")).alias(
        "latest"
    )
    return (
        filings.groupBy(*STATEMENT_KEY)
        .agg(latest, *aggregates)
        .select("*", "latest.*")
        .drop("latest")
    )


def extracts_to_versions(extracts: DataFrame, packed: bool = False) -> DataFrame:
    """Convert raw yearly extracts to statement versions for ``merge_versions``."""
    null_filing_cols = {
        "filing_id": F.lit(None).cast("bigint"),
        "filed_at": F.lit(None).cast("timestamp_ntz"),
    }
    parsed = (
        pack_cells(use_all_cores(extracts, STATEMENT_KEY))
        if packed
        else clean_extracts(extracts)
    )
    return (
        parsed.withColumnRenamed("class", "label")
        .withColumns(null_filing_cols)
        .select(*_VERSION_COLUMNS)
    )


def filings_to_versions(filings: DataFrame, packed: bool = False) -> DataFrame:
    """Convert raw filings to statement versions for ``merge_versions``."""
    return (
        clean_filings(filings, packed)
        .withColumn("label", F.lit(None).cast("int"))
        .select(*_VERSION_COLUMNS)
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per statement, with the latest filing's data and the extract's label."""
    return get_latest_filings(versions, F.max("label").alias("label")).select(
        *_VERSION_COLUMNS
    )


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the ``outcome_id`` and ``label`` of each statement's latest report with class 0 or 1."""
    latest = F.max(
        F.struct("reported_at", "outcome_id", F.col("class").alias("label"))
    ).alias("latest")
    reports = outcomes.filter(has_outcome("class")).groupBy(*STATEMENT_KEY).agg(latest)
    return reports.select(*STATEMENT_KEY, "latest.outcome_id", "latest.label")


def label_filings(filings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build new training rows by joining each statement's latest filing to its latest reported outcome."""
    return (
        get_latest_filings(clean_filings(filings))
        .join(get_latest_outcomes(outcomes).hint("merge"), list(STATEMENT_KEY))
        .select(*STATEMENT_KEY, "filing_id", "outcome_id", "label", "ratios")
    )
