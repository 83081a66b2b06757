"""Query entry points that take ``(spark, data_dir)`` and run each corpus operator with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.llm.backoff_automaton import score_documents
from solvara.llm.corpus import read_documents, read_labels
from solvara.llm.exact_dedup import find_exact_duplicates
from solvara.llm.language_id import identify_languages, build_language_profiles
from solvara.llm.licenses import scan_licenses
from solvara.llm.line_templates import drop_recurring_lines
from solvara.llm.quality_rules import clean_lines
from solvara.llm.simhash import near_duplicates
from solvara.llm.stages import evaluate_quality, build_sequence_layout, mix_languages
from solvara.operators.layout import use_all_cores


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return use_all_cores(read_documents(spark, data_dir), ["doc_id"])


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count for the target mixture."""
    return mix_languages(
        _read_repartitioned_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in three or more documents."""
    return drop_recurring_lines(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_repartitioned_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predicted = identify_languages(
        docs, build_language_profiles(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it is kept."""
    return evaluate_quality(
        _read_repartitioned_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicates(_read_repartitioned_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its cleaned text, and whether it is kept."""
    return clean_lines(_read_repartitioned_documents(spark, data_dir))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus trigram model, holding out a tenth from training."""
    return score_documents(
        _read_repartitioned_documents(spark, data_dir), held_out=_assign_fold(10) == 0
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license notice found in the documents, with its coverage and span."""
    return scan_licenses(_read_repartitioned_documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its position in a 2,048-token sequence."""
    return build_sequence_layout(_read_repartitioned_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")
