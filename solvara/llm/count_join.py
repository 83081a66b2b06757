"""A sharded join between document blocks and n-gram counts that do not fit on a single machine.

Each *sender*, a document block or a model partition, holds distinct keys and their local counts.
It sends one compressed message to each shard. A shard sums the counts by key and responds to each
requesting sender with the totals for that sender's keys. Keys are delta-encoded and compressed, and
responses omit them, so a lookup costs a few bytes compared with dozens for a row in a regular join.

A group receives ``1 / fan_out`` of the data from each of about ``fan_out`` senders, so it is about the size
of one sender. With more senders than that, groups forward their partial sums as senders in the next
aggregation level. Neither the group size nor the number of messages per hot key grows with the corpus.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.llm.batches import factorize

MAX_FAN_OUT = 4096
MESSAGES_SCHEMA = (
    "shard BIGINT, sender BIGINT, asks BOOLEAN, keys BINARY, counts BINARY"
)
_RESPONSES_SCHEMA = (
    "shard BIGINT, sender BIGINT, totals BINARY, n_counted ARRAY<BIGINT>"
)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, one byte plane at a time."""
    width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 8))
    planes = values.astype("<u8").reshape(-1, 1).view(np.uint8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def decompress_ints(payload: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints`` into a flat array of unsigned integers."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


class CountJoin:
    """Sharded join for about ``n_senders`` senders. Keys are unsigned; counts have shape ``(width, n_keys)``."""

    def __init__(
        self, n_senders: int, width: int, max_fan_out: int = MAX_FAN_OUT
    ) -> None:
        self.n_senders = max(n_senders, 1)
        self.width = width
        levels = next(levels for levels in count(1) if max_fan_out**levels >= n_senders)
        self.fan_out = next(
            fan_out for fan_out in count(1) if fan_out**levels >= n_senders
        )

    def messages(
        self,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray | None,
        asks: bool = True,
        shard: int = 0,
    ) -> pa.RecordBatch:
        """Build one sender's messages on an executor. ``counts`` is None for a lookup-only sender."""
        order, bounds, quotients = self._route(keys)
        partitions = [order[start:end] for start, end in pairwise(bounds)]
        compressed_counts = [
            None if counts is None else compress_ints(counts[:, indices])
            for indices in partitions
        ]
        return pa.record_batch(
            {
                "shard": shard * self.fan_out + np.arange(self.fan_out),
                "sender": np.full(self.fan_out, sender),
                "asks": np.full(self.fan_out, asks),
                "keys": [
                    compress_ints(np.diff(quotients[indices], prepend=np.uint64(0)))
                    for indices in partitions
                ],
                "counts": pa.array(compressed_counts, pa.binary()),
            }
        )

    def answers(self, messages: DataFrame, n_senders: int | None = None) -> DataFrame:
        """Return a response to each request, tagged with its ``sender``. Messages must come from materialized tables."""
        n_groups = math.ceil((n_senders or self.n_senders) / self.fan_out)
        grouped = messages.withColumn(
            "group", F.pmod(F.xxhash64("sender"), F.lit(n_groups))
        )
        if n_groups == 1:
            return grouped.groupBy("shard").applyInArrow(
                lambda group: self._answer(group, None), _RESPONSES_SCHEMA
            )
        forwarded = grouped.groupBy("shard", "group").applyInArrow(
            lambda group: self._pass_on(group), MESSAGES_SCHEMA
        )
        parent_responses = self.answers(forwarded, n_groups).withColumn(
            "origin", F.expr(f"shard DIV {self.fan_out}")
        )
        cogrouped = grouped.groupBy("shard", "group").cogroup(
            parent_responses.groupBy("origin", "sender")
        )
        return cogrouped.applyInArrow(
            lambda group, responses: self._answer(group, responses), _RESPONSES_SCHEMA
        )

    def totals(
        self, keys: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a sender's key totals and the global number of nonzero entries per count row, on an executor."""
        order, bounds, _ = self._route(keys)
        totals = np.empty((self.width, len(keys)), np.int64)
        for (start, end), payload in zip(
            pairwise(bounds), responses.sort_by("shard")["totals"], strict=True
        ):
            totals[:, order[start:end]] = self._unpack_counts(payload)
        return totals, np.sum(responses["n_counted"].to_pylist(), axis=0)

    def _route(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition keys by ``key % fan_out`` and order them by shard, then quotient. Shards need only the quotient."""
        quotients = keys // self.fan_out
        shards = keys - quotients * self.fan_out
        # Sorting bit-packed integers is far cheaper than an argsort. Dropping low bits only enlarges a few deltas.
        index_bits = len(keys).bit_length()
        shard_bits = self.fan_out.bit_length()
        dropped_bits = max(
            0, int(quotients.max(initial=0)).bit_length() + index_bits + shard_bits - 64
        )
        sort_keys = (
            shards << (64 - shard_bits) | quotients >> dropped_bits << index_bits
        )
        sort_keys |= np.arange(len(keys), dtype=np.uint64)
        sort_keys.sort()
        bounds = sort_keys.searchsorted(
            np.arange(self.fan_out + 1, dtype=np.uint64) << (64 - shard_bits)
        )
        return (sort_keys & (2**index_bits - 1)).view(np.int64), bounds, quotients

    def _unpack_counts(self, payload: pa.Scalar) -> np.ndarray:
        return decompress_ints(payload.as_py()).view(np.int64).reshape(self.width, -1)

    def _add_up(
        self, group: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, np.ndarray]]]:
        """Return a group's distinct keys, their summed counts, and the key indices of each requesting sender."""
        # Sort the messages so the key order is the same in the forwarding and response passes.
        group = group.sort_by([("sender", "ascending"), ("keys", "ascending")])
        message_keys = [
            decompress_ints(payload.as_py()).cumsum() for payload in group["keys"]
        ]
        keys, codes = factorize(np.concatenate(message_keys))
        key_indices = np.split(
            codes, np.cumsum([len(part) for part in message_keys[:-1]], dtype=np.int64)
        )
        sums = np.zeros((self.width, len(keys)), np.int64)
        for indices, payload in zip(key_indices, group["counts"], strict=True):
            for row, counts in enumerate(
                self._unpack_counts(payload) if payload.is_valid else ()
            ):
                np.add.at(sums[row], indices, counts)
        senders = zip(
            group["sender"].to_pylist(),
            group["asks"].to_pylist(),
            key_indices,
            strict=True,
        )
        return (
            keys,
            sums,
            (
                (sender, indices)
                for sender, is_request, indices in senders
                if is_request
            ),
        )

    def _pass_on(self, group: pa.Table) -> pa.Table:
        keys, sums, _ = self._add_up(group)
        return pa.table(
            self.messages(
                group["group"][0].as_py(), keys, sums, shard=group["shard"][0].as_py()
            )
        )

    def _answer(self, group: pa.Table, responses: pa.Table | None) -> pa.Table:
        keys, sums, requests = self._add_up(group)
        totals, n_nonzero = (
            (sums, np.count_nonzero(sums, axis=1))
            if responses is None
            else self.totals(keys, responses)
        )
        payloads = {
            sender: compress_ints(totals.take(indices, axis=1))
            for sender, indices in requests
        }
        return pa.table(
            {
                "shard": pa.repeat(group["shard"][0], len(payloads)),
                "sender": pa.array(list(payloads), pa.int64()),
                "totals": pa.array(list(payloads.values()), pa.binary()),
                "n_counted": pa.repeat(pa.scalar(n_nonzero.tolist()), len(payloads)),
            }
        )
