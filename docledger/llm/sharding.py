"""Assign documents to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference list over the slots of a prime-sized lookup table, derived only from its
id. Shards claim their next preferred free slot in round-robin order, so slot counts differ by at
most one, and adding or removing a shard reassigns little more than that shard's own slots.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, when, xxhash64

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 5_000_011


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. Using 100 slots per shard keeps the imbalance within 1%."""
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(
            "shards must be distinct, and between one and the table size in number"
        )
    slot_to_shard: list[int | None] = [None] * size
    round_robin = itertools.cycle(
        [(shard, _iter_slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in itertools.islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in preferences if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    documents: DataFrame, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``documents`` without a shuffle.

    The slot is a hash of ``doc_id``, so duplicate texts and rows from the same source are evenly
    distributed, while rows with the same id are colocated. Rows with a null id are hashed by their
    text, which may also be null. Existing ``slot`` and ``shard`` columns are replaced. Empty input
    produces empty output.
    """
    slot_to_shard = pa.array(build_lookup_table(shards, table_size), pa.int32())
    slots = pa.array(range(table_size), pa.int32())
    lookup_table = documents.sparkSession.createDataFrame(
        pa.table([slots, slot_to_shard], ["slot", "shard"])
    )
    doc_id = documents["doc_id"].cast("long")
    text = documents["text"].cast("string")
    slot = pmod(xxhash64(doc_id, when(doc_id.isNull(), text)), lit(table_size)).cast(
        "int"
    )
    with_slot = documents.drop("slot", "shard").withColumn("slot", slot)
    return with_slot.join(
        broadcast(lookup_table), with_slot["slot"] == lookup_table["slot"]
    ).drop(lookup_table["slot"])


def write_shards(
    documents: DataFrame,
    output_dir: str,
    shards: Sequence[int],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write each shard as Parquet under ``output_dir/shard=<n>`` and return the written rows.

    ``output_dir`` must not exist. Oversized shards are written by multiple tasks.
    """
    sharded = assign_shards(documents, shards, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _iter_slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Iterate over slots in preference order. As ``size`` is prime, any stride visits each once."""
    shard_key = str(shard).encode()
    offset = xxhash.xxh64_intdigest(shard_key, seed=0) % size
    stride = xxhash.xxh64_intdigest(shard_key, seed=1) % (size - 1) + 1
    return ((offset + stride * rank) % size for rank in range(size))
