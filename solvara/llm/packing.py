"""Pack documents into fixed-length training sequences, splitting only those longer than a sequence.

Documents are split into pieces no longer than one sequence (Ding et al., 2024). The pieces are hash-partitioned
into groups of bounded size, each with a representative length distribution, and each group is packed by bin
completion.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solvara.functions import draws
from solvara.llm.batches import rebatch_by_bytes
from solvara.llm.bin_completion import pack_bins
from solvara.llm.corpus import materialize_text_pass, select_texts
from solvara.llm.token_ids import ID_BYTES, Encoder
from solvara.operators.layout import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 16_384
_TOKENIZER_NAME = "byte_bpe_50k.json"
_SEQUENCES_PER_GROUP = 2**32


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``sequence_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian, four bytes each).

    ``eos_token_id`` is appended to every document, so an empty document has one token. Only documents longer
    than a sequence are split; the first piece holds the remainder and the others are full length. Duplicate
    rows produce duplicate pieces. The tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``,
    is read on the machine that submits the job.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _TOKENIZER_NAME)
    ).read_text("utf-8")
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def split_doc(doc_id: int, ids: bytes) -> Iterator[tuple]:
        n_tokens = len(ids) // ID_BYTES
        for piece, stop in enumerate(reversed(range(n_tokens, 0, -sequence_length))):
            start = max(0, stop - sequence_length)
            yield doc_id, piece, start, stop - start, ids[
                start * ID_BYTES : stop * ID_BYTES
            ]

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_bytes(batches):
            encoder = encoder or Encoder(tokenizer_json)
            encoded = zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            )
            columns = zip(
                *(
                    piece
                    for doc_id, ids in encoded
                    for piece in split_doc(doc_id, ids + eos_bytes)
                ),
                strict=True,
            )
            yield pa.record_batch(
                list(columns), names=["doc_id", "piece", "start", "length", "ids"]
            )

    pieces = select_texts(docs).mapInArrow(
        encode_and_split,
        "doc_id BIGINT, piece BIGINT, start BIGINT, length BIGINT, ids BINARY",
    )
    return pieces.withColumn("piece", F.col("piece").cast("int"))


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence; pieces are contiguous from offset 0.

    Requires ``doc_id``, ``piece`` and ``length``. All other columns are shuffled too, so drop ``ids`` first
    if only the layout is needed. Duplicate pieces are packed once. Pieces of equal length are placed in
    ``(doc_id, piece)`` order, and the result is independent of partitioning.
    """
    pieces = materialize_text_pass(pieces.drop("sequence_id", "offset").distinct())
    n_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    base_id = (
        draws.choice(n_groups, "packing", "doc_id", "piece").cast("bigint")
        * _SEQUENCES_PER_GROUP
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "descending"), ("piece", "descending")])
        lengths = group["length"].to_pylist()
        rows_by_length = defaultdict(list)
        for row, length in enumerate(lengths):
            rows_by_length[length].append(row)
        sequence_ids = group["sequence_id"].to_numpy().copy()
        offsets = np.zeros(len(lengths), np.int64)
        for bin_idx, piece_lengths in enumerate(pack_bins(lengths, sequence_length)[0]):
            offset = 0
            for length in piece_lengths:
                row = rows_by_length[length].pop()
                sequence_ids[row], offsets[row] = sequence_ids[row] + bin_idx, offset
                offset += length
        packed = group.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    grouped = pieces.withColumn("sequence_id", base_id).repartition(
        get_shuffle_partitions(pieces), "sequence_id"
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return grouped.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
