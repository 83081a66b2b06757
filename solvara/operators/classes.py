"""Class distributions, overall and by sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_class_distribution(df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``percent`` (to one decimal place) and frequency ``rank`` per non-null ``label``."""
    counts = (
        df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"))
    )
    # Round half up with integer arithmetic, because floating-point error could round an exact tie down.
    per_mille = F.expr("(2000 * n_rows + total) div (2 * total)")
    return counts.withColumn(
        "total", F.sum("n_rows").over(Window.partitionBy())
    ).select(
        "label",
        "n_rows",
        (per_mille / 10.0).alias("percent"),
        F.row_number().over(Window.orderBy(F.desc("n_rows"), "label")).alias("rank"),
    )


def compute_bankruptcy_rates(statements: DataFrame) -> DataFrame:
    """Return ``n_statements``, ``n_bankrupt`` and ``rate`` per year and sector, plus the overall ``year_rate``."""
    by_sector = statements.groupBy("year_no", "sector_id").agg(
        F.count("*").alias("n_statements"),
        F.count_if(F.col("label") == 1).alias("n_bankrupt"),
    )
    by_year = by_sector.groupBy("year_no").agg(
        (F.sum("n_bankrupt") / F.sum("n_statements")).alias("year_rate")
    )
    return by_sector.withColumn(
        "rate", F.col("n_bankrupt") / F.col("n_statements")
    ).join(by_year, "year_no")


def with_sector_name(summary: DataFrame, sectors: DataFrame) -> DataFrame:
    """Insert ``sector_name`` after ``sector_id``, null for unknown sectors. Intended for aggregated rows."""
    columns = summary.columns
    insert_at = columns.index("sector_id") + 1
    return summary.join(sectors, "sector_id", "left").select(
        *columns[:insert_at], "sector_name", *columns[insert_at:]
    )
