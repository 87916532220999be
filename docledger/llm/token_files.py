"""Binary token id storage: fixed-size chunks, split into separately compressed bit or byte planes.

Neighbouring ids have similar high bits, so a plane holding the same bits of every id compresses
better than the raw ids. A store is a directory containing:

``tokens-<shard>-<attempt>.bin``
    Concatenated chunks. Each chunk holds its id count (uint32), bits per plane (uint8) and plane
    count (uint8), then each plane's size (uint32), then the planes as checksummed zstandard frames,
    least significant first. Integers are little-endian. Only a file's last chunk may be partial.
``index``
    Parquet with one row per chunk: its ``file``, ``byte_offset``, ``n_bytes`` and ``n_ids``, its
    global token offset (``start``) and the ``documents`` that start in it.

Each task attempt writes its own file and the index is committed last. Files not referenced by the
index are orphans from lost executors and are never read.
"""

import functools
import math
import struct
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docledger.llm.rows import DOCUMENT_KEY_COLUMNS, select_keyed_texts
from docledger.llm.tokenizing import ID_TYPE, encode_batches, broadcast_tokenizer
from docledger.scaling.running import accumulate, sum_before
from docledger.sources.filesystem import FileSystem, task_file_system
from docledger.sources.scratch import scratch_table

IDS_PER_CHUNK = 1 << 16

_IDS_PER_READ_TASK = 1 << 25
_HEADER_FORMAT = "<IBB"
_CHUNK_INDEX_SCHEMA = (
    "shard int, file string, byte_offset long, n_bytes long, n_ids long,"
    " documents array<struct<doc_id: long, offset: long, n_tokens: long>>"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    plane_bits: int = 8,
    ids_per_chunk: int = IDS_PER_CHUNK,
) -> None:
    """Write each text's untruncated token ids, followed by ``eos_id``, in ``doc_id`` order.

    ``plane_bits`` is 1 for bit planes or 8 for byte planes. ``folder`` must be new or empty, and
    accessible to PyArrow on every executor. A null or empty text is stored as just ``eos_id``. Null
    document ids sort first, ties are broken by text hash, and duplicate rows are kept. Empty input
    produces an empty index. Other columns are ignored.
    """
    if plane_bits not in (1, 8) or ids_per_chunk < 1:
        raise ValueError("plane_bits must be 1 or 8, and ids_per_chunk at least 1")
    spark = documents.sparkSession
    fs = FileSystem(spark, folder)
    if fs.entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    folder = fs.qualified(folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CHUNK_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _split_into_chunks(
            encode_batches(batches, tokenizer.value, eos_id), ids_per_chunk
        )
        for entry in _write_file(folder, chunks, plane_bits):
            yield pa.RecordBatch.from_pylist([entry], arrow_schema)

    sorted_df = (
        select_keyed_texts(documents)
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    )
    chunks_df = scratch_table(
        sorted_df.mapInArrow(write_partition, _CHUNK_INDEX_SCHEMA)
    )
    index_df = accumulate(
        chunks_df, [], ["shard", "byte_offset"], start=sum_before("n_ids")
    )
    index_df.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` are little-endian uint32.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    schema = StructType.fromDDL("doc_id long, start long, n_tokens long, ids binary")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry.as_py() for batch in batches for entry in batch.to_struct_array()
        )
        for rows in _read_documents(folder, entries):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    index_df = spark.read.parquet(f"{folder}/index")
    total_ids = index_df.agg(F.sum("n_ids")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_ids / _IDS_PER_READ_TASK)
    )
    partitioned_df = index_df.where(F.size("documents") > 0).repartitionByRange(
        n_partitions, "start"
    )
    return partitioned_df.sortWithinPartitions("start").mapInArrow(
        read_partition, schema
    )


def encode_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Serialize ``ids`` as one chunk, omitting planes above the highest set bit."""
    n_planes = math.ceil(int(ids.max()).bit_length() / plane_bits)
    planes = [
        (ids >> (plane * plane_bits)).astype(np.uint8) for plane in range(n_planes)
    ]
    if plane_bits == 1:
        planes = [np.packbits(plane & 1) for plane in planes]
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = [compressor.compress(plane) for plane in planes]
    sizes = struct.pack(f"<{n_planes}I", *map(len, frames))
    return b"".join(
        [struct.pack(_HEADER_FORMAT, len(ids), plane_bits, n_planes), sizes, *frames]
    )


def decode_chunk(stream: pa.NativeFile) -> np.ndarray:
    """Read one chunk's token ids from ``stream``, advancing it to the next chunk."""
    n_ids, plane_bits, n_planes = struct.unpack(
        _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
    )
    ids = np.zeros(n_ids, ID_TYPE)
    for plane, size in enumerate(
        struct.unpack(f"<{n_planes}I", stream.read(4 * n_planes))
    ):
        values = np.frombuffer(zstandard.decompress(stream.read(size)), np.uint8)
        if plane_bits == 1:
            values = np.unpackbits(values, count=n_ids)
        ids |= values.astype(ID_TYPE) << (plane * plane_bits)
    return ids


def _split_into_chunks(
    encoded_batches: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    chunk_size: int,
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield chunks of ids, each with the (id, offset, length) of the documents starting in it."""
    pending_docs, buffer = deque(), np.empty(0, ID_TYPE)
    n_received = chunk_start = 0

    def pop_chunk() -> tuple[np.ndarray, list[tuple]]:
        nonlocal buffer, chunk_start
        chunk, buffer = buffer[:chunk_size], buffer[chunk_size:]
        chunk_docs = []
        while pending_docs and pending_docs[0][1] < chunk_start + chunk_size:
            doc_id, position, length = pending_docs.popleft()
            chunk_docs.append((doc_id, position - chunk_start, length))
        chunk_start += chunk_size
        return chunk, chunk_docs

    for batch, lengths, ids in encoded_batches:
        positions = n_received + np.cumsum(lengths) - lengths
        pending_docs.extend(
            zip(batch["doc_id"].to_pylist(), positions.tolist(), lengths.tolist())
        )
        buffer, n_received = np.concatenate([buffer, ids]), n_received + len(ids)
        while len(buffer) >= chunk_size:
            yield pop_chunk()
    if len(buffer):
        yield pop_chunk()


def _write_file(
    folder: str, chunks: Iterator[tuple[np.ndarray, list[tuple]]], plane_bits: int
) -> Iterator[dict]:
    """Write this task's chunks, if any, and yield their index entries."""
    if (chunk := next(chunks, None)) is None:
        return
    task = TaskContext.get()
    filename = f"tokens-{task.partitionId():07d}-{task.taskAttemptId()}.bin"
    fs, root = task_file_system(folder)
    with fs.open_output_stream(f"{root}/{filename}") as stream:
        while chunk is not None:
            ids, chunk_docs = chunk
            offset = stream.tell()
            stream.write(encode_chunk(ids, plane_bits))
            yield {
                "shard": task.partitionId(),
                "file": filename,
                "byte_offset": offset,
                "n_bytes": stream.tell() - offset,
                "n_ids": len(ids),
                "documents": chunk_docs,
            }
            chunk = next(chunks, None)


def _read_documents(folder: str, entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield the documents starting in each entry's chunk; the last may span later chunks."""
    fs, root = task_file_system(folder)

    @functools.lru_cache(maxsize=1)
    def read_chunk(filename: str, offset: int) -> tuple[np.ndarray, int]:
        with fs.open_input_file(f"{root}/{filename}") as stream:
            stream.seek(offset)
            return decode_chunk(stream), stream.tell()

    for entry in entries:
        last_doc = entry["documents"][-1]
        chunks, remaining, offset = (
            [],
            last_doc["offset"] + last_doc["n_tokens"],
            entry["byte_offset"],
        )
        while remaining > 0:
            chunk, offset = read_chunk(entry["file"], offset)
            chunks.append(chunk)
            remaining -= len(chunk)
        ids = np.concatenate(chunks)
        yield [
            {
                "doc_id": document["doc_id"],
                "start": entry["start"] + document["offset"],
                "n_tokens": document["n_tokens"],
                "ids": ids[document["offset"] :][: document["n_tokens"]].tobytes(),
            }
            for document in entry["documents"]
        ]
