"""Per-document word, character and repetition counts used by the quality rules."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from docledger.llm.batches import (
    UTF8_CONTINUATION,
    Words,
    build_byte_class_table,
    enumerate_runs,
    map_texts,
    split_words,
    sum_runs,
)
from docledger.llm.rows import select_keyed_texts

REPEAT_WINDOW = 5

_CHARACTER_COUNTS = {
    "n_symbols": build_byte_class_table(rb"[#*$%&|<>]"),
    "n_capitals": build_byte_class_table(rb"[A-Z]"),
    "n_digits": build_byte_class_table(rb"[0-9]"),
    "n_marks": build_byte_class_table(rb"[!-/:-@\[-`{-~]"),
}
_WORD_COUNTS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_statistics(documents: DataFrame, *label_columns: str) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``label_columns`` and per-row counts (0 for null text).

    - ``n_words``: words split on ASCII whitespace; ``word_chars``: their total code points.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    - ``n_echo_words``: words identical to the previous word.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits``, ``n_marks``: ASCII only.
    """
    schema = ", ".join(f"{name} long" for name in (*_WORD_COUNTS, *_CHARACTER_COUNTS))
    return map_texts(
        select_keyed_texts(documents, *label_columns), _compute_batch_statistics, schema
    )


def _compute_batch_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    _, word_ids = words.encoded()
    equals_previous = (np.diff(word_ids, prepend=-1) == 0) & (
        enumerate_runs(words.counts)[1] > 0
    )
    word_bytes = sum_runs(words.ends - words.starts, words.bounds)
    line_counts = np.array(
        [_count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    )
    return [
        words.counts,
        word_bytes - words.texts.count(UTF8_CONTINUATION),
        *line_counts.T,
        _count_repeat_words(words, word_ids),
        sum_runs(equals_previous, words.bounds),
        *[words.texts.count(table) for table in _CHARACTER_COUNTS.values()],
    ]


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeat_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Count words in repeated windows. Candidates are found by hash, then compared exactly."""
    rows, positions = enumerate_runs(np.maximum(words.counts - REPEAT_WINDOW + 1, 0))
    starts = words.bounds[rows] + positions
    hashes = rows.astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = hashes * _HASH_MULTIPLIER + word_ids[starts + offset].astype(np.uint64)
    order = np.argsort(hashes)
    candidates = order[_has_adjacent_duplicate(hashes[order, None])]
    is_repeated = np.zeros(len(word_ids), bool)
    if len(candidates):
        ngrams = sliding_window_view(word_ids, REPEAT_WINDOW)[starts[candidates]]
        windows = np.column_stack([rows[candidates], ngrams])
        order = np.lexsort(windows.T)
        repeated = candidates[order[_has_adjacent_duplicate(windows[order])]]
        is_repeated[starts[repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return sum_runs(is_repeated, words.bounds)


def _has_adjacent_duplicate(rows: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(rows) + 1, bool)
    equals_previous[1:-1] = (rows[1:] == rows[:-1]).all(axis=1)
    return equals_previous[1:] | equals_previous[:-1]
