"""Batch tokenization using the ``tokenizers`` library.

A byte-level BPE tokenizer splits text at fixed boundaries before applying merges. Most of the
resulting fragments repeat, so each task encodes a distinct fragment once and caches its token ids.
"""

import itertools
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from docledger.llm.batches import (
    Texts,
    to_binary_array,
    split_batches_by_bytes,
    build_byte_class_table,
)

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20
_TEXTS_PER_CALL = 2_000

_SPACE = build_byte_class_table(rb"[\x20\x09-\x0D]")
_LINE_FEED = build_byte_class_table(rb"\n")
_VISIBLE_ASCII = build_byte_class_table(rb"[\x21-\x7E]")
_ALPHANUMERIC = build_byte_class_table(rb"[A-Za-z0-9]")
_SENTENCE_PUNCTUATION = build_byte_class_table(rb"[.,;:!?]")
# Lead bytes of two-byte UTF-8 characters that are never whitespace.
_VISIBLE_UTF8_LEAD_BYTE = build_byte_class_table(rb"[\xC3-\xDF]")

# A fragment the pre-tokenizer would not split: an optional space, then Latin or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]+$"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_CODE_POINTS = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], itertools.count(0x100))
)
_BYTE_TO_UNICODE = np.array(
    [_NON_PRINTABLE_CODE_POINTS.get(value, value) for value in range(256)], "<u2"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizer.json`` so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (batch, token counts, flattened token ids), with ``eos_id`` ending each ``text``."""
    encoder = None
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        encoder = encoder or Encoder(tokenizer_json)
        ids, offsets = encoder.encode(batch["text"])
        yield batch, np.diff(offsets) + 1, np.insert(ids, offsets[1:], eos_id)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_fragment = _splits_at_fixed_boundaries(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets delimiting each text."""
        if not self._by_fragment:
            encoded = _to_arrow_array(self._encode_texts(column))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        texts = Texts.of(column)
        boundaries = _fragment_bounds(texts)
        fragments = (
            to_binary_array(texts.raw, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded = self._recall(fragments.dictionary).take(fragments.indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return encoded.values.to_numpy(), offsets

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Return token ids for distinct ``fragments``, tokenizing only the cache misses."""
        if self._fragments.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the batch's fragments, since the cache is larger.
        batch_indices = pc.index_in(self._fragments, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.array(
            pc.match_substring_regex(fragments.take(misses), _PLAIN_WORD_PATTERN), bool
        )
        word_indices = misses[is_word]
        other_indices = misses[~is_word]
        new_indices = np.concatenate([word_indices, other_indices])
        cache_indices[new_indices] = len(self._fragments) + np.arange(len(new_indices))
        ids = itertools.chain(
            self._encode_words(fragments.take(word_indices)),
            self._encode_texts(fragments.take(other_indices)),
        )
        self._fragments = pa.concat_arrays(
            [self._fragments, fragments.take(new_indices)]
        )
        self._ids = pa.concat_arrays([self._ids, _to_arrow_array(ids)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode_texts(self, texts: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_words(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode plain words directly with the tokenizer's model, which is three times as fast."""
        texts = Texts.of(words)
        tokenize = self._tokenizer.model.tokenize
        mapped_text = (
            _BYTE_TO_UNICODE[np.frombuffer(texts.raw, np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        for start, end in itertools.pairwise(texts.offsets.tolist()):
            yield [token.id for token in tokenize(mapped_text[start:end])]


def _to_arrow_array(sequences: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for sequence in sequences:
        ids.fromlist(sequence)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids, ID_TYPE))


def _splits_at_fixed_boundaries(config: dict) -> bool:
    """Return whether this tokenizer splits at every boundary from :func:`_fragment_bounds`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(map(_is_single_fragment, config.get("added_tokens", [])))
    )


def _is_single_fragment(added_token: dict) -> bool:
    """Return True for typical added tokens like ``<|endoftext|>``, never part of a plain word."""
    is_context_sensitive = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return not is_context_sensitive and bool(
        re.fullmatch(r"[<\[][^\s.,;:!?]*", added_token["content"])
    )


def _fragment_bounds(texts: Texts) -> np.ndarray:
    """Split between texts, before whitespace or sentence punctuation, and after a lone newline."""
    is_visible = texts.mask(_VISIBLE_ASCII).copy()
    is_visible[1:] |= texts.mask(_VISIBLE_UTF8_LEAD_BYTE)[:-1]
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & texts.mask(_SPACE)[1:]
    is_boundary[1:-1] |= (
        texts.mask(_ALPHANUMERIC)[:-1] & texts.mask(_SENTENCE_PUNCTUATION)[1:]
    )
    is_boundary[1:-1] |= is_boundary[:-2] & texts.mask(_LINE_FEED)[:-1] & is_visible[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
