"""Corpus preparation stages, each with the signature ``(spark, docs, data_dir)``.

Every stage but the last filters rows and returns the ``documents`` columns unchanged. Extra columns
and rows with a null id are dropped. ``data_dir`` contains the ``labels`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.llm.corpus import DOCUMENT_COLUMNS, read_labels
from solvara.llm.domain_classifier import train_classifier
from solvara.llm.exact_dedup import drop_exact_duplicates
from solvara.llm.kneser_ney import classify_quality
from solvara.llm.mixing import mix_to_targets, tempered_weights
from solvara.llm.packing import split_into_pieces, pack_pieces
from solvara.llm.simhash import near_duplicates
from solvara.operators.layout import use_all_cores
from solvara.sources.scratch import store

EXCLUDED_DOMAINS = ("low_quality", "toxic")
LANGUAGE_EXPONENT = 0.7


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute perplexities and keep/drop decisions, using documents labelled high quality as the reference set."""
    return classify_quality(docs, labels.filter(F.col("quality") == 1))


def mix_languages(
    docs: DataFrame, labels: DataFrame, max_rate: float = 4.0
) -> DataFrame:
    """Compute sampling rates that aim to exclude toxic and low-quality text and upweight low-resource languages."""
    low_quality, toxic = EXCLUDED_DOMAINS
    domain = (
        F.when(F.col("quality") == 0, low_quality)
        .when(F.col("toxic") == 1, toxic)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), F.col("lang"))
    )
    labelled = store(
        labels.join(docs.select("doc_id", "lang"), "doc_id").select(
            "doc_id", domain.alias("domain")
        )
    )
    weights = tempered_weights(LANGUAGE_EXPONENT, excluded=EXCLUDED_DOMAINS)
    return mix_to_targets(
        docs, train_classifier(docs, labelled), weights, max_rate=max_rate
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Assign each document piece a position in a training sequence, replacing its token ids with a checksum."""
    return pack_pieces(
        split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return _drop_rejected(
        docs,
        evaluate_quality(
            _repartition_documents(docs), read_labels(spark, data_dir)
        ).filter(~F.col("kept")),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS), keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    clusters = near_duplicates(_repartition_documents(docs))
    return _drop_rejected(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def sample_to_target_mix(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample documents at their mixing rates, capped at 1 to avoid reintroducing duplicates."""
    rates = mix_languages(
        _repartition_documents(docs), read_labels(spark, data_dir), max_rate=1.0
    )
    return _drop_rejected(docs, rates.filter(F.col("copies") == 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split documents into pieces and return their positions in the packed training sequences."""
    return build_sequence_layout(_repartition_documents(docs))


def _repartition_documents(docs: DataFrame) -> DataFrame:
    return use_all_cores(docs, ["doc_id"])


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on rejected ids, materialized first so Spark knows their size and shuffles text only if needed."""
    docs_with_id = docs.select(*DOCUMENT_COLUMNS).dropna(subset="doc_id")
    return docs_with_id.join(store(rejected.select("doc_id")), "doc_id", "left_anti")
