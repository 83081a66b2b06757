"""Batch encoding of texts to token ids, with caching to avoid tokenizing repeated words again."""

import json
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from solvara.llm.batches import from_utf8_buffers, to_utf8_buffers

ID_BYTES = 4
_SPAN_CACHE_SIZE = 500_000
_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Text can be split safely before a word's leading space, or between an ASCII letter and an ASCII non-letter.
_CAN_SPLIT_AFTER_LETTER = (_BYTES < 128) & ~_IS_LETTER
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level BPE tokenizer never merges across pre-tokenization boundaries, so texts are split there and
    the ids of the highly repetitive spans are cached. Other tokenizers fall back to encoding whole texts.
    Special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as unsigned 32-bit integers."""
        if not self._may_cut:
            return [self._encode_text(text.as_py()) for text in texts]
        data, offsets = to_utf8_buffers(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[1:-1] = _IS_LETTER.take(
            data[:-1]
        ) & _CAN_SPLIT_AFTER_LETTER.take(data[1:])
        is_split_point[:-2] |= (data[:-1] == ord(" ")) & _IS_NON_SPACE_START.take(
            data[1:]
        )
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        spans = from_utf8_buffers(data, split_points).dictionary_encode()
        get_cached = self._remembered.get
        encoded = [
            get_cached(span) or self._encode_span(span)
            for span in spans.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, span_starts = to_utf8_buffers(
            pa.array(encoded, pa.large_binary()).take(spans.indices)
        )
        bounds = span_starts[split_points.searchsorted(offsets)]
        return [
            ids[start:end].tobytes()
            for start, end in zip(bounds[:-1], bounds[1:], strict=True)
        ]

    def _encode_span(self, span: str) -> bytes:
        if span.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split an alphabetic word, so pass it directly to the model.
            symbols = span.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = array(
                "I", [token.id for token in self._model.tokenize(symbols)]
            ).tobytes()
        else:
            ids = self._encode_text(span)
        if len(self._remembered) < _SPAN_CACHE_SIZE and len(span) <= 64:
            self._remembered[span] = ids
        return ids

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
