"""Language-model scoring with a weighted backoff automaton (Allauzen, Mohri and Roark, 2003).

Every context seen in training is a state, and every observed n-gram is an arc weighted by its smoothed log
probability. A state's failure arc leads to the context that is one word shorter and carries the backoff
weight. Text is read left to right, following failure arcs until a state has an arc for the current word.

Smoothing uses Dirichlet priors (MacKay and Peto, 1995): with ``h'`` the shorter context,
``P(w | h) = (c(h w) + prior * P(w | h')) / (c(h) + prior)``, down to unigrams with a pseudocount of 0.1.

N-grams are not pruned, so the full automaton grows with the corpus and is never built on one machine. Each
block of documents looks up the corpus-wide counts of its own n-grams through a sharded count join, and builds
only the states and arcs reachable from its texts. Words are identified by 64-bit hashes, and longer n-grams
by hashes sized to the corpus so that fewer than one in a million collide.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.llm.batches import BLOCK_BYTES, splitmix64, split_words
from solvara.llm.corpus import select_texts
from solvara.llm.count_join import MESSAGES_SCHEMA, CountJoin
from solvara.llm.token_blocks import (
    END,
    TokenBlock,
    NGrams,
    read_blocks,
    materialize_blocks,
    score_blocks,
)

PSEUDOCOUNT = 0.1
_ROOT_STATE = 0
_TOKENS_PER_LANE = 64
_SPARE_KEY_BITS = 20
_MIN_KEY_BITS = 48
_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    prior: float = 1000.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all documents for which ``held_out`` is not true, and score every input row.

    Tokens are the ASCII-lowercased words plus one end token. The result has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's log10 probability
    under the unigram model (``base_score``) and under the automaton (``score``).

    An empty text is a single end token. Duplicate rows are each counted in training and scored. With no
    training data, every token maps to the unknown word and both scores are 0.
    """
    texts = select_texts(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = materialize_blocks(texts, _tokenize, block_bytes)
    n_blocks, n_tokens = blocks.agg(F.count("*"), F.sum("n_tokens")).first()
    key_bits = min(
        max((n_tokens or 0).bit_length() + _SPARE_KEY_BITS, _MIN_KEY_BITS), 64
    )
    # Count unigrams separately from higher-order n-grams so the join also returns the vocabulary size.
    join = CountJoin(n_blocks, width=2)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            ngrams = NGrams(block.tokens, order)
            counts = np.zeros((2, len(ngrams)), np.int32)
            unigrams = ngrams.levels[0]
            counts[1] = ngrams.counts(
                np.repeat(~block.documents["held_out"].to_numpy(), block.lengths)
            )
            counts[:, unigrams] = counts[::-1, unigrams]
            yield join.messages(block.number, _keys(block, ngrams, key_bits), counts)

    def score_block(block: TokenBlock, responses: pa.Table) -> dict:
        ngrams = NGrams(block.tokens, order)
        counts, (vocabulary_size, _) = join.totals(
            _keys(block, ngrams, key_bits), responses
        )
        counts = counts.sum(axis=0)
        token_counts = np.empty(len(block.words) + 1, np.int64)
        token_counts[ngrams.token[ngrams.levels[0]]] = counts[ngrams.levels[0]]
        unigram_log_probs = np.log10(
            _unigram_probability(token_counts, counts[_ROOT_STATE], vocabulary_size)
        )
        return {
            "doc_id": block.documents["doc_id"],
            "held_out": block.documents["held_out"],
            "n_tokens": block.lengths,
            "n_known": block.sum_by_document(
                (token_counts > 0)[block.tokens].astype(np.int64)
            ),
            "train_tokens": np.full(block.documents.num_rows, counts[_ROOT_STATE]),
            "base_score": block.sum_by_document(unigram_log_probs[block.tokens]),
            "score": block.sum_by_document(
                BackoffAutomaton(ngrams, counts, vocabulary_size, prior).traverse(
                    block.tokens
                )
            ),
        }

    return score_blocks(
        blocks,
        join.answers(blocks.mapInArrow(build_requests, MESSAGES_SCHEMA)),
        score_block,
        _SCORES_SCHEMA,
    )


class BackoffAutomaton:
    """The subset of the model reachable from one block. State IDs are the indices of their n-grams."""

    def __init__(
        self, ngrams: NGrams, counts: np.ndarray, vocabulary_size: int, prior: float
    ) -> None:
        unigrams, *higher_orders = ngrams.levels
        probability = _unigram_probability(counts, counts[_ROOT_STATE], vocabulary_size)
        for level in higher_orders:
            context_counts = counts[ngrams.prefix[level]]
            prior_counts = prior * probability[ngrams.suffix[level]]
            # An n-gram's count can exceed its context's count only through a hash collision.
            probability[level] = (
                np.minimum(counts[level], context_counts) + prior_counts
            ) / (context_counts + prior)

        n_states = ngrams.levels[-1].start
        target = np.concatenate(
            [np.arange(n_states, dtype=np.int32), ngrams.suffix[n_states:]]
        )
        target[ngrams.token == END] = target[unigrams][ngrams.token[unigrams] == END]
        seen = counts > 0
        seen[_ROOT_STATE] = False
        self.memory = len(higher_orders)
        self.arcs = pd.Index(self._arc(ngrams.prefix[seen], ngrams.token[seen]))
        self.arc_target = target[seen]
        self.arc_weight = np.log10(probability[seen])
        self.failure_target = ngrams.suffix[:n_states]
        self.failure_weight = np.log10(prior / (counts[:n_states] + prior))
        # The root state (empty context) cannot back off; its self-loop consumes out-of-vocabulary words.
        self.failure_weight[_ROOT_STATE] = np.log10(
            _unigram_probability(0, counts[_ROOT_STATE], vocabulary_size)
        )

    @staticmethod
    def _arc(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return splitmix64(states.astype(np.uint64) << 32 | tokens.astype(np.uint64))

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, in place, and return the total weight of the arcs each one followed."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(self._arc(states[pending], tokens[pending]))
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            unmatched = pending[arcs < 0]
            weights[matched] += self.arc_weight[matched_arcs]
            states[matched] = self.arc_target[matched_arcs]
            weights[unmatched] += self.failure_weight[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT_STATE]
            states[pending] = self.failure_target[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its left context.

        A state depends only on the last few tokens, so the stream is split into lanes for vectorized
        traversal. Each lane first replays those preceding tokens to recover its starting state.
        """
        padded = np.pad(
            tokens, (self.memory, -len(tokens) % _TOKENS_PER_LANE), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, self.memory + _TOKENS_PER_LANE
        )[::_TOKENS_PER_LANE]
        states = np.full(len(lanes), _ROOT_STATE)
        weights = [self.step(states, column) for column in lanes.T]
        return np.column_stack(weights[self.memory :]).ravel()[: len(tokens)]


def _unigram_probability(
    counts: np.ndarray | int, n_tokens: int, vocabulary_size: int
) -> np.ndarray:
    return (counts + PSEUDOCOUNT) / (n_tokens + PSEUDOCOUNT * (vocabulary_size + 1))


def _tokenize(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    words, text_indices = split_words(pc.ascii_lower(batch))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Sort by descending frequency, then alphabetically, so both the token IDs and the vocabulary compress well.
    word_counts = pa.table({"count": np.bincount(codes), "word": encoded.dictionary})
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    )
    token_ids = np.empty(len(order), np.int32)
    token_ids[order.to_numpy()] = np.arange(1, len(order) + 1)
    return (
        token_ids[codes],
        text_indices,
        encoded.dictionary.take(order).to_numpy(zero_copy_only=False).tolist(),
    )


def _keys(block: TokenBlock, ngrams: NGrams, key_bits: int) -> np.ndarray:
    """Hash n-grams consistently across blocks: 64 bits for unigrams, fewer for the far more numerous higher orders."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [b"", *block.words]), np.uint64)
    keys = ngrams.keys(lambda prefixes, tokens: splitmix64(prefixes + hashes[tokens]))
    keys[ngrams.levels[0].stop :] >>= 64 - key_bits
    return keys
