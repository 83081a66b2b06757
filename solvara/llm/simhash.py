"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join (Afrati et al., 2012).

The anchors are the codewords of a Hamming code: 64-bit values whose set-bit positions XOR to zero. The
code has covering radius 1, so every fingerprint has a *home* anchor at most one bit away. Any fingerprint
within ``max_distance`` of it is therefore within ``1 + max_distance`` of that anchor. To find all edges,
fingerprints are bucketed by home anchor, and each one probes the buckets of all anchors within that radius.

Fingerprints are deduplicated first, so a bucket has at most 64 members and a bounded number of probes
for any corpus. The cost is linear in the number of distinct fingerprints, and there are no hot keys.
"""

from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.llm.corpus import materialize_text_pass, select_texts
from solvara.llm.graph import connected_components
from solvara.operators.layout import get_shuffle_partitions
from solvara.operators.skew import salted_join, with_group_aggregates
from solvara.sources.tables import create_small_dataframe

BITS = 64
COVERING_RADIUS = 1
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts with no words have fingerprint 0,
    which is matched like any other. Duplicate rows produce duplicate results.
    """
    fingerprints = materialize_text_pass(
        select_texts(docs).select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        build_anchor_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = salted_join(fingerprints, components, "fingerprint", spread_by="doc_id")
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    clustered = with_group_aggregates(
        labelled, "component", "doc_id", {"component_id": (F.min("doc_id"), F.min)}
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute the SimHash of a text after lowercasing A-Z.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Every occurrence
    of a shingle is counted. A text shorter than a shingle is treated as a single shingle.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        length = min(shingle_words, len(words))
        n_shingles = len(words) - length + 1 if words else 0
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
            shifted = (
                words[start + shift : start + shift + _SHINGLES_PER_BATCH]
                for shift in range(length)
            )
            shingles = map(b" ".join, zip(*shifted, strict=False))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def hash_batch(batch: pa.Array) -> pa.Array:
        packed = b"".join(
            hash_text(text.as_py()) for text in batch.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return F.arrow_udf(hash_batch, "BIGINT")(text)


def build_anchor_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all pairs within ``max_distance`` bits.

    Each fingerprint is replicated about 16, 340 or 5,300 times for a distance of 1, 2 or 3 respectively.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    simhash = F.col("fingerprint")
    distinct = (
        fingerprints.select(simhash)
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints), F.xxhash64(simhash))
    )
    with_home_anchor = distinct.withColumn("syndrome", _syndrome(simhash)).withColumn(
        "home",
        F.expr("IF(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome))"),
    )
    buckets = with_home_anchor.groupBy(F.col("home").alias("anchor")).agg(
        F.sort_array(F.collect_list(simhash)).alias("residents")
    )
    probes = (
        with_home_anchor.join(
            F.broadcast(
                _build_flip_masks(
                    fingerprints.sparkSession, COVERING_RADIUS + max_distance
                )
            ),
            "syndrome",
        )
        .withColumn("anchor", simhash.bitwiseXOR(F.col("flip")))
        # A matching pair would be found at both home anchors, so only probe the larger one.
        .filter(F.col("anchor") >= F.col("home"))
        .select("anchor", simhash)
    )
    neighbours = F.filter(
        "residents",
        lambda candidate: F.bit_count(candidate.bitwiseXOR(simhash)) <= max_distance,
    )
    if max_distance >= 2 * COVERING_RADIUS:
        # All members of a bucket are within max_distance of each other, so one edge preserves connectivity.
        neighbours = F.slice(neighbours, 1, 1)
    candidates = probes.join(buckets.hint("shuffle_hash"), "anchor")
    return candidates.select(
        simhash.alias("left"), F.explode(neighbours).alias("right")
    )


def _syndrome(value: Column) -> Column:
    """Compute the XOR of the set-bit positions, one parity bit at a time."""
    bit_weights = [2**power for power in range((BITS - 1).bit_length())]
    masks = {
        weight: _bitmask([position for position in range(BITS) if position & weight])
        for weight in bit_weights
    }
    return sum(
        F.bit_count(value.bitwiseAND(mask)) % 2 * weight
        for weight, mask in masks.items()
    )


def _build_flip_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Build all masks with at most ``radius`` set bits. XORing one with a value of equal syndrome gives an anchor."""
    position_sets = (
        positions
        for size in range(radius + 1)
        for positions in combinations(range(BITS), size)
    )
    rows = (
        (reduce(xor, positions, 0), _bitmask(positions)) for positions in position_sets
    )
    return create_small_dataframe(spark, rows, "syndrome INT, flip BIGINT")


def _bitmask(positions: list[int] | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(
        -(2**position) if position == BITS - 1 else 2**position
        for position in positions
    )
