"""From raw documents to packed training sequences: filter, deduplicate, mix and pack."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from solvara.llm import stages
from solvara.llm.build import build_sequences
from solvara.llm.corpus import read_documents
from solvara.session import create_session
from solvara.sources.scratch import store

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_dedup", stages.drop_near_copies),
    ("domain_mixing", stages.sample_to_target_mix),
    ("sequence_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table and return the sequence position of each remaining chunk.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the stages as a restartable job and print each table's row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="where the results go; give it again to resume"
    )
    args = parser.parse_args()
    tables = build_sequences(
        create_session("corpus pipeline"), STAGES, args.data_dir, args.output_dir
    )
    for name, table in tables.items():
        print(f"{name}: {table.count():,} rows")


if __name__ == "__main__":
    main()
