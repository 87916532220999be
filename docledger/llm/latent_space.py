"""Latent semantic analysis of passages by randomised SVD (Halko, Martinsson and Tropp, 2011).

Passages are 64-word windows with a stride of 32, so any 32 consecutive words fall within a passage.
Term IDs are 1-based vocabulary indices; 0 is reserved for padding and out-of-vocabulary words.

Each fitting pass multiplies by the Gram matrix ``A.T @ A``, where the rows of ``A`` are weighted,
L2-normalised TF-IDF passage vectors. The full Gram matrix may not fit in memory, but its columns
for common terms do, and they account for most of the computation. These are precomputed once, so
each pass only recomputes the products of rare terms.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from docledger.llm.batches import (
    Words,
    split_batches_by_bytes,
    enumerate_runs,
    sizes_to_offsets,
    split_terms,
)
from docledger.sources.filesystem import FileSystem
from docledger.sources.scratch import create_scratch_dir

STRIDE = 32

# Larger vocabularies are hashed into this many columns to bound broadcast and collected matrices.
MAX_COLUMNS = 1 << 15

# Cell limit for the pair-product table, which sets the common column count. Only affects speed.
_COMMON_CELLS = 1 << 23

_OVERSAMPLING = 10
_POWER_ITERATIONS = 3
_FIT_TASKS_PER_CORE = 2
_CELLS_PER_STRIP = 1 << 15
_ROWS_IN_CACHE = 32
_ROWS_PER_TILE = 64
_COUNT_BLOCK_DTYPES = {"sizes": np.uint8, "terms": np.int32, "counts": np.uint8}
_VECTOR_BLOCK_DTYPES = {"sizes": np.uint8, "columns": np.int32, "values": np.float32}
_STRIP_SCHEMA = "first long, strip binary"


@dataclass(frozen=True)
class Passages:
    """Texts split into 32-term ``halves``. Passage ``i`` spans half ``firsts[i]`` and the next."""

    words: Words
    terms: np.ndarray
    halves: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "Passages":
        """Split ``texts`` into overlapping passages. Texts without words produce none."""
        words = split_terms(texts)
        terms = get_term_ids(words.values, vocabulary)
        n_halves = np.where(
            words.counts > 0, np.maximum(-(-words.counts // STRIDE), 2), 0
        )
        half_offsets = sizes_to_offsets(n_halves)
        padded = np.zeros(half_offsets[-1] * STRIDE, np.int32)
        shifts = half_offsets[:-1] * STRIDE - words.bounds[:-1]
        padded[np.arange(len(terms)) + np.repeat(shifts, words.counts)] = terms
        rows, positions = enumerate_runs(np.maximum(n_halves - 1, 0))
        halves = padded.reshape(-1, STRIDE)
        first_words = words.bounds[rows] + positions * STRIDE
        return cls(
            words, terms, halves, half_offsets[rows] + positions, rows, first_words
        )

    def whole(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return all 64 term IDs of each passage selected by ``indices``."""
        return np.hstack(
            [self.halves[self.firsts[indices]], self.halves[self.firsts[indices] + 1]]
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights and the top right singular vectors, with one row per feature.

    Components with more energy than a single query passage are scaled down to that level. They
    mostly encode language and would otherwise make all passages in one language appear similar.
    """

    idf: np.ndarray
    basis: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each row of ``terms``. A passage's vector is the sum of its halves' vectors."""
        return _sparse_dense_matmul(
            terms % len(self.basis), self.idf[terms], self.basis
        )


def get_term_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map ``words`` to 1-based term IDs, using 0 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row so that dot products are cosine similarities. Zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    vocabulary: pa.Array,
    rank: int,
    fit_passages: int,
) -> LatentSpace:
    """Fit a latent space to the ``text`` of ``corpus`` and ``queries``, weighting both equally.

    Term frequencies and singular vectors are computed from all passages, without sampling. The
    texts are read once, and later passes read their term counts from scratch storage. Fitting uses
    at most one task per ``fit_passages`` passages, which only affects speed.
    """
    spark = corpus.sparkSession
    scratch_dir = create_scratch_dir(spark)
    try:
        corpus_counts_df = _store_term_counts(
            corpus, vocabulary, f"{scratch_dir}/corpus"
        )
        query_counts_df = _store_term_counts(
            queries, vocabulary, f"{scratch_dir}/focus"
        )
        n_passages, frequencies = _count_passage_frequencies(
            corpus_counts_df, len(vocabulary) + 1
        )
        n_query_passages, _ = _count_passage_frequencies(
            query_counts_df, len(vocabulary) + 1
        )
        idf = np.log((n_passages + 2) / (frequencies + 1)).astype(np.float32)
        idf[0] = 0
        weighted_df = corpus_counts_df.withColumn(
            "weight", lit(1 / max(n_passages, 1))
        ).union(query_counts_df.withColumn("weight", lit(1 / max(n_query_passages, 1))))
        # Each task emits a full-size partial product, so cap the task count for large corpora.
        max_tasks = _FIT_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        n_tasks = min(1 + (n_passages + n_query_passages) // fit_passages, max_tasks)
        matrix = weighted_df.coalesce(n_tasks)
        is_common = _common_column_mask(frequencies)
        pairs_df = _store_pair_products(
            matrix, idf, is_common, f"{scratch_dir}/pairs"
        ).coalesce(n_tasks)
        rare_df = _store_rare_columns(
            matrix, idf, is_common, f"{scratch_dir}/rare"
        ).coalesce(n_tasks)

        shape = len(is_common), rank + _OVERSAMPLING
        sketch = np.random.default_rng(0).standard_normal(shape, np.float32)
        for _ in range(_POWER_ITERATIONS + 1):
            basis = np.linalg.qr(sketch).Q
            sketch = _gram_product(rare_df, basis) + _multiply_pair_matrix(
                pairs_df, is_common, basis
            )
    finally:
        FileSystem(spark, scratch_dir).remove_folder(scratch_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    scales = np.maximum(eigenvalues[-rank:], 1 / max(n_query_passages, 1)) ** -0.5
    return LatentSpace(idf, basis @ (eigenvectors[:, -rank:] * scales))


def _store_term_counts(
    texts_df: DataFrame, vocabulary: pa.Array, path: str
) -> DataFrame:
    """Write and return the sparse passage-term count matrix, with one block of passages per row.

    Each block holds the distinct term count per passage, those ``terms`` and their ``counts``.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in split_batches_by_bytes(batches):
            terms = np.sort(Passages.of(batch["text"], vocabulary).whole())
            is_first = np.diff(terms, prepend=np.int32(0)) > 0
            is_last = (np.diff(terms, append=np.int32(0)) != 0) & (terms > 0)
            counts = np.flatnonzero(is_last) - np.flatnonzero(is_first) + 1
            yield [is_first.sum(axis=1), terms[is_first], counts]

    return _store_blocks(
        texts_df.select("text"), count_terms, _COUNT_BLOCK_DTYPES, path
    )


def _store_blocks(
    df: DataFrame, build_blocks: Callable, dtypes: dict, path: str
) -> DataFrame:
    """Apply ``build_blocks`` per partition and write each list of arrays as one Parquet row."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in build_blocks(batches):
            encoded = [
                [array.astype(dtype).tobytes()]
                for array, dtype in zip(block, dtypes.values())
            ]
            yield pa.record_batch(encoded, list(dtypes))

    schema = ", ".join(f"{name} binary" for name in dtypes)
    df.mapInArrow(encode_blocks, schema).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _decode_blocks(batch: pa.RecordBatch, dtypes: dict) -> Iterator[list[np.ndarray]]:
    for row in range(len(batch)):
        yield [
            np.frombuffer(batch[name][row].as_py(), dtype)
            for name, dtype in dtypes.items()
        ]


def _count_passage_frequencies(
    matrix: DataFrame, n_terms: int
) -> tuple[int, np.ndarray]:
    """Return the total passage count and the number of passages containing each term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            for sizes, terms, _ in _decode_blocks(batch, _COUNT_BLOCK_DTYPES):
                counts += np.bincount(terms, minlength=n_terms)
                counts[0] += len(sizes)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["term", "count"]
        )

    partial_counts_df = matrix.mapInArrow(count_partition, "term long, count long")
    totals = (
        partial_counts_df.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(n_terms, np.int64)
    frequencies[totals["term"].to_numpy()] = totals["count"].to_numpy()
    return int(frequencies[0]), frequencies


def _common_column_mask(frequencies: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the columns with the highest passage frequencies."""
    column_counts = np.bincount(np.arange(len(frequencies)) % MAX_COLUMNS, frequencies)
    is_common = np.zeros(len(column_counts), bool)
    is_common[
        np.argsort(-column_counts, kind="stable")[: _COMMON_CELLS // len(column_counts)]
    ] = True
    return is_common


def _compute_normalized_tf_idf(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, n_columns: int
) -> Iterator[list[np.ndarray]]:
    """Yield sparse blocks of ``A`` as row sizes followed by COO rows, columns and values."""
    for batch in batches:
        for block, weight in zip(
            _decode_blocks(batch, _COUNT_BLOCK_DTYPES), batch["weight"].to_pylist()
        ):
            sizes, terms, counts = block
            rows = np.repeat(np.arange(len(sizes)), sizes)
            values = idf.take(terms) * counts
            scales = weight**0.5 / np.maximum(
                np.sqrt(np.bincount(rows, values**2)), 1e-12
            )
            yield [
                sizes,
                rows,
                (terms % n_columns).astype(np.intp),
                values * scales[rows],
            ]


def _store_pair_products(
    matrix: DataFrame, idf: np.ndarray, is_common: np.ndarray, path: str
) -> DataFrame:
    """Sum per-passage products of each column with each common column and store them as row blocks.

    Each pair of entries is counted in one order only, and squared entries are halved. The table
    plus its transpose therefore equals ``A.T @ A``, excluding products of two rare columns.
    """
    shape = (len(is_common), int(is_common.sum()))
    common_indices = (is_common.cumsum() - 1) * is_common

    def sum_pair_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        # Use float64: a cell can sum millions of small products that float32 would round away.
        totals = np.zeros(shape)
        for sizes, rows, columns, values in _compute_normalized_tf_idf(
            batches, idf, len(is_common)
        ):
            # Sort common entries first, so the earlier entry of a pair is rare only if both are.
            order = np.argsort(2 * rows - is_common[columns], kind="stable")
            starts = sizes_to_offsets(sizes)[np.argsort(sizes, kind="stable")[::-1]]
            prev_columns = np.empty((sizes.max(initial=0), len(sizes)), np.intp)
            prev_values = np.empty(prev_columns.shape)
            for n in range(len(prev_columns)):
                active_rows = slice(np.count_nonzero(sizes > n))
                entries = order[starts[active_rows] + n]
                column, value = columns[entries], values[entries]
                prev_columns[n, active_rows], prev_values[n, active_rows] = (
                    common_indices[column],
                    value * is_common[column],
                )
                flat_indices = column * shape[1] + prev_columns[: n + 1, active_rows]
                products = value * prev_values[: n + 1, active_rows]
                products[n] /= 2
                np.add.at(totals.ravel(), flat_indices.ravel(), products.ravel())
        return totals

    _sum_over_tasks(matrix, sum_pair_products).write.parquet(path)
    return matrix.sparkSession.read.schema(_STRIP_SCHEMA).parquet(path)


def _store_rare_columns(
    matrix: DataFrame, idf: np.ndarray, is_common: np.ndarray, path: str
) -> DataFrame:
    """Store every row of ``A``, keeping only the rare ``columns`` and their ``values``."""

    def select_rare_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for sizes, rows, columns, values in _compute_normalized_tf_idf(
            batches, idf, len(is_common)
        ):
            rare_indices = np.flatnonzero(~is_common[columns])
            yield [
                np.bincount(rows[rare_indices], minlength=len(sizes)),
                columns[rare_indices],
                values[rare_indices],
            ]

    return _store_blocks(matrix, select_rare_columns, _VECTOR_BLOCK_DTYPES, path)


def _gram_product(matrix: DataFrame, frame: np.ndarray) -> np.ndarray:
    """Compute ``matrix.T @ matrix @ frame`` for stored vectors by summing per-task products."""

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros(frame.shape, np.float32)
        for batch in batches:
            for sizes, *entries in _decode_blocks(batch, _VECTOR_BLOCK_DTYPES):
                for columns, tile in _iter_dense_tiles(
                    sizes[sizes > 0], *entries, len(frame)
                ):
                    product[columns] += tile.T @ (tile @ frame.take(columns, axis=0))
        return product

    return _collect_strips(_sum_over_tasks(matrix, multiply_partition), frame.shape)


def _multiply_pair_matrix(
    pairs_df: DataFrame, is_common: np.ndarray, frame: np.ndarray
) -> np.ndarray:
    """Multiply the sum of the stored pair-product table and its transpose by ``frame``."""

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        common_basis = frame[is_common]
        product = np.zeros_like(frame)
        transpose_product = np.zeros_like(common_basis)
        for batch in batches:
            for start, row_block in zip(batch["first"].to_pylist(), batch["strip"]):
                values = np.frombuffer(row_block.as_buffer(), np.float32).reshape(
                    -1, len(common_basis)
                )
                rows = slice(start, start + len(values))
                product[rows] += values @ common_basis
                transpose_product += values.T @ frame[rows]
        product[is_common] += transpose_product
        return product

    return _collect_strips(_sum_over_tasks(pairs_df, multiply_partition), frame.shape)


def _sum_over_tasks(df: DataFrame, compute_partial: Callable) -> DataFrame:
    """Apply ``compute_partial`` per partition and return the sum of the matrices as row blocks."""

    def emit_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = compute_partial(batches)
        rows_per_block = max(1, _CELLS_PER_STRIP // matrix.shape[1])
        for start in range(0, len(matrix), rows_per_block):
            row_block = matrix[start : start + rows_per_block].astype(np.float32)
            yield pa.record_batch([[start], [row_block.tobytes()]], ["first", "strip"])

    def sum_row_blocks(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(row_block.as_buffer(), np.float32)
            for row_block in partials["strip"]
        )
        return pa.table(
            [partials["first"][:1], [total.tobytes()]], partials.column_names
        )

    return (
        df.mapInArrow(emit_row_blocks, _STRIP_SCHEMA)
        .groupBy("first")
        .applyInArrow(sum_row_blocks, _STRIP_SCHEMA)
    )


def _collect_strips(row_blocks_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    for start, row_block in row_blocks_df.collect():
        values = np.frombuffer(row_block, np.float32).reshape(-1, shape[1])
        matrix[start : start + len(values)] = values
    return matrix


def _iter_dense_tiles(
    sizes: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the used column indices and a dense tile for each batch of sparse passage vectors."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    row_offsets = sizes_to_offsets(sizes)
    column_map = np.zeros(n_columns, np.intp)
    for start in range(0, len(sizes), _ROWS_PER_TILE):
        entries = slice(
            row_offsets[start], row_offsets[min(start + _ROWS_PER_TILE, len(sizes))]
        )
        is_used = np.zeros(n_columns, bool)
        is_used[columns[entries]] = True
        used_columns = np.flatnonzero(is_used)
        column_map[used_columns] = np.arange(len(used_columns))
        tile = np.zeros(_ROWS_PER_TILE * len(used_columns), np.float32)
        np.add.at(
            tile,
            (rows[entries] - start) * len(used_columns) + column_map[columns[entries]],
            values[entries],
        )
        yield used_columns, tile.reshape(_ROWS_PER_TILE, len(used_columns))


def _sparse_dense_matmul(
    columns: np.ndarray, values: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix, given as fixed-width ``columns`` and ``values``, by ``matrix``."""
    product = np.empty((len(columns), matrix.shape[1]), np.float32)
    for start in range(0, len(columns), _ROWS_IN_CACHE):
        rows = slice(start, start + _ROWS_IN_CACHE)
        product[rows] = (values[rows, None, :] @ matrix.take(columns[rows], axis=0))[
            :, 0
        ]
    return product
