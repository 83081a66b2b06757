"""Corpus table readers and the normalized input view shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.session import temporary_settings
from solvara.sources.scratch import store

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
ARROW_BATCH_BYTES = 2 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: one text per ``doc_id``, with its language and source."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: quality and toxicity labels for a subset of documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes empty) and ``extra_cols``, dropping rows with a null ID."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def materialize_text_pass(df: DataFrame) -> DataFrame:
    """Materialize a Python text transformation, limiting its Arrow input batches to ``ARROW_BATCH_BYTES``.

    Spark's default batch of 10,000 rows holds tens of megabytes of documents. Each task keeps several
    off-heap copies, and neither the JVM nor a reused Python worker releases that memory.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)}
    with temporary_settings(df.sparkSession, settings):
        return store(df)


def sample_ids(df: DataFrame, size: int, salt: str) -> DataFrame:
    """Return a deterministic sample of ``size`` distinct ``doc_id`` values, or all of them if there are fewer."""
    ids = df.select("doc_id").dropna()
    sample_key = draws.uniform(salt, "doc_id")
    # Pre-filter so that each task does not send its own top ``size`` rows to the final merge.
    fraction = (2 * size + 100) / max(
        ids.agg(F.approx_count_distinct("doc_id")).first()[0], 1
    )
    return (
        ids.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
