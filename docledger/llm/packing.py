"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Initially, only documents longer than a sequence are split into chunks. Chunks of equal length are
interchangeable, so the plan is built from the length histogram, which has at most ``capacity``
entries regardless of corpus size. Each chunk is then assigned a position based on its rank among
chunks of the same length.

If the corpus has too few short chunks to fill the gaps, the planned sequences with the most padding
are concatenated and split again, which adds at most one split per chunk.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    least,
    lit,
    row_number,
    rpad,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docledger.llm.batches import to_binary_array, enumerate_runs, sizes_to_offsets
from docledger.llm.rows import select_keyed_texts
from docledger.llm.tokenizing import ID_TYPE, encode_batches, broadcast_tokenizer
from docledger.sources.scratch import scratch_table

CAPACITY = 2_048
MAX_PADDING = 0.01

# Packing patterns (multisets of chunk lengths), each with the number of sequences that use it.
PackingPlan = Sequence[tuple[Counter, int]]

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_position",
    "stride",
)
_PACKED_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into sequences.

    Returns the columns of :func:`tokenize_and_chunk` plus ``ids_crc32``, ``sequence_id`` and
    ``offset``. For any length distribution, total padding is at most ``max_padding`` times the
    token count, plus one sequence. If ``with_ids`` is false, token ids are omitted from the output
    and are only materialized and shuffled if chunks must be split again. Edge cases such as null
    texts and duplicate ids are handled as in :func:`tokenize_and_chunk`.
    """
    chunks = tokenize_and_chunk(documents, tokenizer_path, eos_id, capacity)
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    materialized = scratch_table(chunks if with_ids else chunks.drop("ids"))
    padded_plan, resplit_plan = split_plan(
        _build_packing_plan(materialized, capacity), capacity, max_padding
    )
    if resplit_plan and not with_ids:
        materialized = scratch_table(chunks)
    packed = _apply_packing_plan(materialized, padded_plan, resplit_plan, capacity)
    if resplit_plan:
        packed = _split_overflowing_chunks(packed, capacity)
    return packed.select(*_PACKED_COLUMNS, *(["ids"] if with_ids else []))


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text produces only the EOS
    token. Rows with null or duplicate ids are processed normally. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(
        "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_counts, ids in encode_batches(
            batches, tokenizer.value, eos_id
        ):
            row_indices, chunk_indices = enumerate_runs(-(-token_counts // capacity))
            starts = chunk_indices * capacity
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            chunks = to_binary_array(ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize)
            columns = [
                batch["doc_id"].take(row_indices),
                starts,
                lengths,
                token_counts[row_indices],
                chunks,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return (
        select_keyed_texts(documents)
        .drop("text_hash")
        .mapInArrow(chunk_batches, schema)
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks``, preserving all rows and other columns.

    Sequence ids and offsets start at 0 and leave no gaps. Chunks of equal length are assigned in
    order of a hash of ``doc_id`` and ``start``, which mixes sources and is independent of
    partitioning; order is nondeterministic for chunks that tie on all three columns. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Chunks are never split, and empty input
    produces empty output.
    """
    materialized = scratch_table(chunks.drop("sequence_id", "offset"))
    return _apply_packing_plan(
        materialized, _build_packing_plan(materialized, capacity), [], capacity
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ordered ``pieces`` and ``ids``.

    Token ids are padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    ids = aggregate("parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        rpad(ids, padded_length * ID_TYPE.itemsize, padding).alias("ids"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and the number of sequences that use each.

    A pattern combines the longest remaining chunk with the best fit for the remaining capacity. It
    is repeated until too few chunks of one of its lengths remain, which at least halves that
    length's count. This gives at most ``capacity * log2(n_chunks)`` patterns, and about
    ``capacity`` in practice.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold between 1 and {capacity} ids")
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        pattern = Counter([longest]) + solve_subset_sum(available, capacity - longest)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk counts by length that best fill ``capacity`` without exceeding it.

    Lengths listed first are preferred. ``reachable`` is a bitset in which bit ``s`` is set if some
    subset sums to ``s``. Each length's count is split into groups of 1, 2, 4 and so on (binary
    decomposition), which can be combined to form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def split_plan(
    plan: PackingPlan, capacity: int, max_padding: float
) -> tuple[PackingPlan, PackingPlan]:
    """Split the plan into the fullest patterns within the padding budget and those to re-split."""
    sorted_plan = sorted(plan, key=lambda entry: -_total_length(entry[0]))
    budget = max_padding * sum(
        _total_length(pattern) * repeats for pattern, repeats in sorted_plan
    )
    paddings = [
        (capacity - _total_length(pattern)) * repeats
        for pattern, repeats in sorted_plan
    ]
    # Allow one partially filled sequence, which can remain however the chunks are split.
    if sum(paddings) <= budget + capacity:
        return sorted_plan, []
    n_within_budget = sum(
        padding <= budget for padding in itertools.accumulate(paddings)
    )
    return sorted_plan[:n_within_budget], sorted_plan[n_within_budget:]


def _total_length(pattern: Counter) -> int:
    return sum(length * count for length, count in pattern.items())


def _build_packing_plan(chunks: DataFrame, capacity: int) -> PackingPlan:
    histogram = dict(
        chunks.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    return list(plan_sequences(histogram, capacity))


def _apply_packing_plan(
    chunks: DataFrame,
    padded_plan: PackingPlan,
    resplit_plan: PackingPlan,
    capacity: int,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. Chunks in ``resplit_plan`` may overflow their sequence."""
    slots = np.array(list(_iter_slots(padded_plan, resplit_plan, capacity)), np.int64)
    columns = list(slots.reshape(-1, len(_SLOT_COLUMNS)).T)
    plan = chunks.sparkSession.createDataFrame(pa.table(columns, _SLOT_COLUMNS))
    position = (
        "(first_position + (rank - first_rank) div per_sequence * stride"
        " + (rank - first_rank) % per_sequence * length)"
    )
    return (
        _rank_within_length(chunks)
        .join(broadcast(plan), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            f"{position} div {capacity} AS sequence_id",
            f"{position} % {capacity} AS offset",
        )
    )


def _iter_slots(
    padded_plan: PackingPlan, resplit_plan: PackingPlan, capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` tuples mapping each length's rank ranges to global token positions."""
    strides = [capacity] * len(padded_plan) + [
        _total_length(pattern) for pattern, _ in resplit_plan
    ]
    ranks, base_position = Counter(), 0
    for (pattern, repeats), stride in zip([*padded_plan, *resplit_plan], strides):
        position = base_position
        for length, count in pattern.items():
            yield length, ranks[length], ranks[
                length
            ] + count * repeats, count, position, stride
            ranks[length] += count * repeats
            position += length * count
        base_position += stride * repeats


def _split_overflowing_chunks(packed: DataFrame, capacity: int) -> DataFrame:
    """Split chunks at sequence boundaries, moving the overflow to the start of the next sequence."""
    space_left = capacity - col("offset")
    skipped = col("skipped")
    split_offsets = array_compact(
        array(lit(0), when(col("length") > space_left, space_left))
    )
    offset = (col("offset") + skipped) % capacity
    length = least(col("length") - skipped, capacity - offset)
    first_byte, n_bytes = (
        (count * ID_TYPE.itemsize).cast("int") for count in (skipped, length)
    )
    split_chunks = packed.withColumn("skipped", explode(split_offsets)).withColumns(
        {
            "start": col("start") + skipped,
            "length": length,
            "ids": substring("ids", first_byte + 1, n_bytes),
            "sequence_id": col("sequence_id") + (skipped > 0).cast("long"),
            "offset": offset,
        }
    )
    return split_chunks.withColumn("ids_crc32", crc32("ids"))


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return each chunk as ``piece``, with its ``length`` and zero-based ``rank`` in that length.

    The hash range is divided into bands so that a skewed length is ranked across all tasks. Only
    the per-band counts are needed to turn local ranks into global ones.
    """
    n_bands = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = chunks.select(
        struct("*").alias("piece"),
        "length",
        shiftrightunsigned(xxhash64("doc_id", "start"), 32).alias("draw"),
    ).withColumn("band", shiftright(col("draw") * n_bands, 32))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("band"))
    band_counts = banded.groupBy("length", "band").count()
    band_offsets = band_counts.select(
        "length", "band", (running_count - col("count")).alias("before")
    )
    window = Window.partitionBy("length", "band").orderBy(
        "draw", "piece.doc_id", "piece.start"
    )
    return (
        banded.withColumn("place", row_number().over(window) - 1)
        .join(band_offsets, ["length", "band"])
        .selectExpr("piece", "length", "before + place AS rank")
    )
