"""Texts inside a task: batches of bounded size, cut into words without a loop over rows."""

import functools
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 512 << 10


def build_byte_class_table(pattern: bytes) -> bytes:
    """A table for ``bytes.translate``: 1 for the bytes that ``pattern`` matches, else 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
UTF8_CONTINUATION = build_byte_class_table(rb"[\x80-\xBF]")

_ALPHANUMERIC = build_byte_class_table(rb"[a-z0-9\x80-\xFF]")


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts laid end to end: text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """From an array of strings or binaries without nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def mask(self, table: bytes) -> np.ndarray:
        """Which bytes belong to a :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(table), bool)

    def count(self, table: bytes) -> np.ndarray:
        """How many bytes of each text belong to a :func:`byte_class`."""
        return np.diff(np.searchsorted(np.flatnonzero(self.mask(table)), self.offsets))

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Turn ``positions`` in ``raw`` into code points from the start of the texts ``rows``."""
        skipped = self._continuations
        origins = self.offsets[rows]
        between = np.searchsorted(skipped, positions) - np.searchsorted(
            skipped, origins
        )
        return positions - origins - between

    @functools.cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.mask(UTF8_CONTINUATION))


@dataclass(frozen=True)
class Words:
    """The words of ``texts``: those of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    texts: Texts
    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and for each word its place among them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(
    column: pa.Array, inside: bytes = NON_SPACE, alone: bytes | None = None
) -> Words:
    """Words are the longest runs of bytes ``inside``; a byte of ``alone`` is a word by itself."""
    texts = Texts.of(column)
    is_inside = texts.mask(inside)
    is_edge = np.zeros(len(is_inside) + 1, bool)
    is_edge[1:-1] = is_inside[1:] != is_inside[:-1]
    is_edge[texts.offsets] = True
    if alone is not None:
        is_alone = texts.mask(alone)
        is_edge[:-1] |= is_alone
        is_edge[1:] |= is_alone
    starts = np.flatnonzero(is_edge[:-1] & is_inside)
    ends = np.flatnonzero(is_edge[1:] & is_inside) + 1
    packed = texts.raw.translate(
        None, bytes(value for value in range(256) if not inside[value])
    )
    values = to_binary_array(packed, sizes_to_offsets(ends - starts)).view(
        pa.large_string()
    )
    return Words(texts, values, np.searchsorted(starts, texts.offsets), starts, ends)


def split_terms(column: pa.Array) -> Words:
    """Lower-cased runs of letters and digits, in any script. Code points keep their positions."""
    plain = pc.replace_substring_regex(column, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(plain), _ALPHANUMERIC)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte ``offsets``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given ``sizes`` begin when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of the given ``sizes``: its run, and its place in that run."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integer ``values`` between consecutive ``bounds``; 0 for an empty run."""
    return np.diff(sizes_to_offsets(values)[bounds])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` takes at most ``size`` bytes, plus one whole text."""
    for batch in batches:
        portions = (
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1] // size
        )
        firsts = np.flatnonzero(np.diff(portions, prepend=-1))
        for first, end in itertools.pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)
            # Workers are reused, and would otherwise hold on to their peak for good.
            pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame,
    measure: Callable[[pa.Array], Sequence],
    columns: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` by the ``columns`` (in DDL) that ``measure`` gives for an array of texts."""
    kept = rows.drop("text").schema
    schema = StructType([*kept, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)
    kept_names = kept.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, batch_bytes):
            values = [*batch.select(kept_names).columns, *measure(batch["text"])]
            yield pa.record_batch(values, schema=arrow_schema)

    return rows.mapInArrow(apply, schema)
