"""Run pipeline stages as a resumable job that produces tokenized training sequences."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from solvara.llm.corpus import read_documents
from solvara.llm.packing import assemble_sequences, split_into_pieces
from solvara.sources.files import exists, read_json, write_json
from solvara.sources.versions import VersionedOutput, publish, read_published

log = logging.getLogger(__name__)

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def build_sequences(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Publish each stage's output under its name in ``output_dir``, then ``sequences``, and return all tables.

    The last stage must return a packing layout for the pieces of its input documents. ``sequences`` fills that
    layout with their token IDs; see ``assemble_sequences``.

    Only committed tables are reused, and a rerun resumes after the last one. An output directory is therefore
    tied to one input directory and one list of stages; any other raises ``ValueError``. Changes to the contents
    of the input directory are not detected.
    """
    _claim_output_dir(
        spark,
        output_dir,
        {"data_dir": data_dir, "stages": [name for name, _ in stages]},
    )
    tables = {}

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        path = f"{output_dir}/{name}"
        if VersionedOutput(spark, path).committed():
            log.info("Reusing %s", path)
            tables[name] = read_published(spark, path)
        else:
            tables[name] = publish(compute(), path)
        return tables[name]

    *filter_stages, (layout_name, layout_stage) = stages
    docs = read_documents(spark, data_dir)
    for name, stage in filter_stages:
        docs = load_or_compute(name, partial(stage, spark, docs, data_dir))
    layout = load_or_compute(layout_name, partial(layout_stage, spark, docs, data_dir))
    load_or_compute("sequences", partial(_assemble_from_layout, layout, docs))
    return tables


def _claim_output_dir(spark: SparkSession, output_dir: str, job_config: dict) -> None:
    path = f"{output_dir}/_job.json"
    if not exists(spark, path):
        write_json(spark, path, job_config)
    elif (existing_config := read_json(spark, path)) != job_config:
        raise ValueError(
            f"{output_dir} holds the results of another job: {existing_config}"
        )


def _assemble_from_layout(layout: DataFrame, docs: DataFrame) -> DataFrame:
    placements = layout.select("doc_id", "piece", "sequence_id", "offset")
    return assemble_sequences(
        split_into_pieces(docs).join(placements, ["doc_id", "piece"])
    )
