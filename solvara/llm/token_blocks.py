"""Materialized blocks of tokenized documents, and per-block n-gram indexing.

A block holds a few megabytes of whole documents. Token ids start at 1, and ``END`` terminates each
document. As the first token of an n-gram, ``END`` marks the start of the next document instead.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.llm.batches import rebatch_by_bytes, factorize
from solvara.llm.corpus import materialize_text_pass
from solvara.llm.count_join import compress_ints, decompress_ints

END = 0

# Maps texts to (token id of each word, source text index of each word, vocabulary).
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, list[bytes]]]
# Maps texts and their token ids to one metric value per text.
Measure = Callable[[pa.Array, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TokenBlock:
    """A block of tokenized documents. ``documents`` holds all their columns except the text."""

    number: int
    documents: pa.Table
    tokens: np.ndarray
    words: list[bytes]

    @property
    def lengths(self) -> np.ndarray:
        """The token count of each document, including ``END``."""
        return np.diff(np.flatnonzero(self.tokens == END), prepend=-1)

    def sum_by_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            token_values, np.concatenate([[0], np.cumsum(self.lengths[:-1])])
        )


def materialize_blocks(
    docs: DataFrame, tokenize: Tokenizer, block_bytes: int, **measures: Measure
) -> DataFrame:
    """Tokenize the ``text`` column once and materialize the blocks so their contents survive executor loss.

    Each entry in ``measures`` adds a document column of the same name.
    """
    metadata = docs.drop("text").select(
        "*", *(F.lit(None).cast("double").alias(name) for name in measures)
    )
    columns = metadata.columns

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            token_ids, text_indices, vocabulary = tokenize(batch["text"])
            tokens = np.full(len(token_ids) + batch.num_rows, END)
            tokens[np.arange(len(token_ids)) + text_indices] = token_ids
            for name, measure in measures.items():
                batch = batch.append_column(
                    name, pa.array(measure(batch["text"], token_ids), pa.float64())
                )
            documents = pa.ListArray.from_arrays(
                [0, batch.num_rows], batch.select(columns).to_struct_array()
            )
            compressed = {
                "tokens": [compress_ints(tokens)],
                "words": [zstandard.compress(b" ".join(vocabulary))],
            }
            yield pa.record_batch(
                {"documents": documents, "n_tokens": [len(tokens)], **compressed}
            )

    schema = f"documents ARRAY<{metadata.schema.simpleString()}>, n_tokens BIGINT, tokens BINARY, words BINARY"
    return materialize_text_pass(
        docs.mapInArrow(encode_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def read_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[TokenBlock]:
    """Decode the rows produced by ``materialize_blocks`` one block at a time. Runs on executors."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield TokenBlock(
                batch["block"][row].as_py(),
                pa.Table.from_struct_array(batch["documents"][row].values),
                decompress_ints(batch["tokens"][row].as_py()).astype(np.int32),
                zstandard.decompress(batch["words"][row].as_py()).split(),
            )


def score_blocks(
    blocks: DataFrame,
    join_results: DataFrame,
    score_fn: Callable[[TokenBlock, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its count join results and return the columns computed by ``score_fn``."""

    def score_block(block_table: pa.Table, block_results: pa.Table) -> pa.Table:
        (block,) = read_blocks([block_table])
        return pa.table(score_fn(block, block_results))

    return (
        blocks.groupBy("block")
        .cogroup(join_results.groupBy("sender"))
        .applyInArrow(score_block, schema)
    )


class NGrams:
    """Index of a block's distinct n-grams up to a given order. Ids are sorted by length; 0 is the empty n-gram.

    Each n-gram has a last ``token``, a ``prefix`` (all but the last token) and a ``suffix`` (all but the first).
    ``levels`` holds the id ranges for lengths 1, 2 and so on. ``longest`` maps each position in the block to
    the longest n-gram ending there. N-grams never cross document boundaries.
    """

    def __init__(self, tokens: np.ndarray, order: int) -> None:
        base = int(tokens.max()) + 1
        is_document_start = np.roll(tokens, 1) == END
        columns = [np.zeros((3, 1), np.int32)]
        self.levels: list[slice] = []
        self.longest = np.zeros(len(tokens), np.int32)
        can_extend = np.ones(len(tokens), bool)
        level_start = 1
        for length in range(1, order + 1):
            prefix_ids = np.roll(self.longest, 1)[can_extend]
            unique_keys, inverse = factorize(
                prefix_ids.astype(np.int64) * base + tokens[can_extend]
            )
            suffix_ids = np.empty(len(unique_keys), np.int32)
            suffix_ids[inverse] = self.longest[can_extend]
            columns.append(
                np.stack([*np.divmod(unique_keys, base), suffix_ids], dtype=np.int32)
            )
            self.longest[can_extend] = level_start + inverse
            self.levels.append(slice(level_start, level_start + len(unique_keys)))
            level_start += len(unique_keys)
            if length > 1:
                can_extend = np.roll(can_extend, 1) & ~is_document_start
        self.prefix, self.token, self.suffix = np.hstack(columns)

    def __len__(self) -> int:
        return len(self.token)

    def keys(
        self, extend_key: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Compute a key for each n-gram: 0 for the empty n-gram, otherwise ``extend_key(prefix_key, token)``."""
        keys = np.zeros(len(self), np.uint64)
        for level in self.levels:
            keys[level] = extend_key(keys[self.prefix[level]], self.token[level])
        return keys

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram that end at a position selected by ``mask``."""
        counts = np.bincount(self.longest[mask], minlength=len(self))
        for level in reversed(self.levels):
            np.add.at(counts[: level.start], self.suffix[level], counts[level])
        return counts
