"""Streaming jobs for filings: clean, upsert, monitor, score, and match with outcome reports.

Each ``start_`` function takes streams from ``read_file_stream`` and has a ``read_`` function for its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solvara.functions.arrays import literal_array
from solvara.functions.cells import count_missing
from solvara.functions.metrics import prediction
from solvara.models.linear import LinearModel
from solvara.operators.filings import clean_filings, get_latest_filings
from solvara.operators.moments import Moments, aggregate_without_overflow
from solvara.operators.skew import many_to_many_join
from solvara.operators.statements import has_outcome, name_ratios, explode_ratios
from solvara.schema import STATEMENT_KEY
from solvara.sources.batches import BatchedTables
from solvara.sources.scratch import materialize
from solvara.sources.tables import create_small_dataframe
from solvara.sources.upserts import UpsertTable
from solvara.sources.versions import VersionedOutput, read_parquet, write_parquet
from solvara.streaming import runner
from solvara.streaming.runner import RunOptions, deduplicate_stream

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
MATCH_WINDOW = "INTERVAL 180 DAYS"
SCORES_SCHEMA = (
    "filing_id BIGINT, year_no INT, id BIGINT, probability DOUBLE, prediction INT"
)

_MONITOR_KEY = ("month", "attr")


def start_cleaning(
    filings: DataFrame, output_dir: str, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Append deduplicated filings with cleaned ratios, a missing-value count and a ``late`` flag (over 24 hours)."""
    cleaned = clean_filings(filings).select(
        "filing_id",
        *STATEMENT_KEY,
        "sector_id",
        (F.col("received_at") > F.col("filed_at") + F.expr(LATENESS_THRESHOLD)).alias(
            "late"
        ),
        count_missing("ratios").alias("n_missing"),
        "ratios",
    )
    return runner.start_append_query(
        deduplicate_stream(cleaned, "filing_id"), output_dir, options
    )


def read_cleaned(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output table of ``start_cleaning``."""
    schema = "filing_id BIGINT, year_no INT, id BIGINT, sector_id BIGINT, late BOOLEAN, n_missing INT"
    return runner.read_appended(spark, output_dir, f"{schema}, ratios ARRAY<DOUBLE>")


def start_upserting(
    filings: DataFrame, output_dir: str, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Upsert one row per statement, holding its latest filing and its filing count."""
    table = _open_statements_table(filings.sparkSession, output_dir)
    new_filings = _deduplicate_filing_stream(filings).withColumn("n_filings", F.lit(1))
    return runner.start_foreach_batch_query(
        new_filings,
        lambda batch_df, batch_id: runner.upsert_batch(table, batch_df, batch_id),
        output_dir,
        options,
    )


def read_upserted(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output table of ``start_upserting``."""
    current = _open_statements_table(spark, output_dir).read()
    return current.select(
        *STATEMENT_KEY, "filing_id", "sector_id", "n_filings", "ratios"
    )


def start_monitoring(
    filings: DataFrame,
    history: Moments,
    output_dir: str,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Track each ratio's monthly missing-value count, mean, and mean ``shift`` in historical standard deviations."""
    dated_filings = _deduplicate_filing_stream(
        filings.filter(F.col("filed_at").isNotNull())
    )
    stats = (
        explode_ratios(
            dated_filings,
            F.trunc(F.col("filed_at").cast("date"), "month").alias("month"),
        )
        .groupBy("month", "position")
        .agg(
            F.count("*").alias("n_filings"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            aggregate_without_overflow("avg").alias("mean"),
        )
    )
    hist_mean, hist_std = (
        literal_array(values)[F.col("position")]
        for values in (history.means, history.deviations)
    )
    stats = stats.withColumn("shift", F.try_divide(F.col("mean") - hist_mean, hist_std))
    return runner.start_upsert_query(
        name_ratios(stats), _MONITOR_KEY, output_dir, options
    )


def read_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output table of ``start_monitoring``."""
    return runner.read_updated(spark, _MONITOR_KEY, output_dir)


def start_scoring(
    filings: DataFrame,
    model_path: str,
    output_dir: str,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Append each filing's probability of bankruptcy under the linear model stored at ``model_path``."""
    spark = filings.sparkSession
    model = LinearModel.load(spark, VersionedOutput(spark, model_path).latest())
    # Score before deduplicating to shuffle one probability per filing instead of its 64 ratios.
    scores = clean_filings(filings).select(
        "filing_id", *STATEMENT_KEY, model.probability().alias("probability")
    )
    return runner.start_append_query(
        deduplicate_stream(scores, "filing_id").select("*", prediction("probability")),
        output_dir,
        options,
    )


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output table of ``start_scoring``."""
    return runner.read_appended(spark, output_dir, SCORES_SCHEMA)


def start_matching(
    filings: DataFrame,
    outcomes: DataFrame,
    output_dir: str,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Join each filing to its statement's outcome reports within 180 days of receipt, and append the pairs.

    Either side may arrive first. Each record is stored once in the ``arrivals`` table, and each micro-batch
    is joined with the stored records on the statement key. Arrivals and pairs are committed together.
    The streaming state holds only the ids needed for deduplication.
    """
    spark = filings.sparkSession
    tables = _open_match_tables(spark, output_dir)
    filing_events = filings.select(
        "filing_id", *STATEMENT_KEY, F.col("received_at").alias("time")
    )
    outcome_events = outcomes.filter(has_outcome("class")).selectExpr(
        "outcome_id", *STATEMENT_KEY, "reported_at AS time", "class AS label"
    )
    arrivals = deduplicate_stream(filing_events, "filing_id").unionByName(
        deduplicate_stream(outcome_events, "outcome_id"), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_batch_ids = tables.numbers()
        if batch_id in committed_batch_ids:
            return runner.drain_batch(batch_df)
        with tables.adding(batch_id) as batch_dir:
            write_parquet(batch_df, f"{batch_dir}/arrivals")
            new_events = read_parquet(spark, f"{batch_dir}/arrivals")
            events = new_events.withColumn("is_new", F.lit(True))
            if committed_batch_ids:
                affected_keys = materialize(
                    new_events.select(*STATEMENT_KEY).distinct()
                )
                existing_events = tables.read("arrivals").join(
                    affected_keys, list(STATEMENT_KEY), "left_semi"
                )
                events = events.unionByName(
                    materialize(existing_events).withColumn("is_new", F.lit(False))
                )
            write_parquet(_join_new_pairs(events), f"{batch_dir}/pairs")

    return runner.start_foreach_batch_query(arrivals, write_batch, output_dir, options)


def read_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the filing-outcome pairs written by ``start_matching``."""
    tables = _open_match_tables(spark, output_dir)
    schema = "filing_id BIGINT, outcome_id BIGINT, year_no INT, id BIGINT, label INT"
    return (
        tables.read("pairs")
        if tables.numbers()
        else create_small_dataframe(spark, [], schema)
    )


def _open_match_tables(spark: SparkSession, output_dir: str) -> BatchedTables:
    return BatchedTables(spark, f"{output_dir}/table", reread=["arrivals"])


def _join_new_pairs(events: DataFrame) -> DataFrame:
    """Join new filings to all outcomes and existing filings to new outcomes, so no pair is emitted twice."""
    filing_events = events.filter("filing_id IS NOT NULL").selectExpr(
        "filing_id", *STATEMENT_KEY, "time AS received_at", "is_new AS filing_is_new"
    )
    outcome_events = events.filter("outcome_id IS NOT NULL").selectExpr(
        "outcome_id",
        *STATEMENT_KEY,
        "time",
        "label",
        "explode(array_distinct(array(true, !is_new))) AS filing_is_new",
    )
    return (
        many_to_many_join(
            filing_events,
            outcome_events,
            [*STATEMENT_KEY, "filing_is_new"],
            spread_by=("filing_id", "outcome_id"),
        )
        .filter(F.abs(F.col("time") - F.col("received_at")) <= F.expr(MATCH_WINDOW))
        .select("filing_id", "outcome_id", *STATEMENT_KEY, "label")
    )


def _deduplicate_filing_stream(filings: DataFrame) -> DataFrame:
    return deduplicate_stream(clean_filings(filings), "filing_id")


def _open_statements_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    def merge_filings(df: DataFrame) -> DataFrame:
        return get_latest_filings(df, F.sum("n_filings").alias("n_filings"))

    return UpsertTable(spark, f"{output_dir}/table", STATEMENT_KEY, merge_filings)
