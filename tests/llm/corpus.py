"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from docledger.llm.queries import TOKENIZER_FILE
from docledger.llm.tokenizing import resolve_tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that can collide with the ones the operators create.
CLASHING_COLUMNS = (
    "a.b",
    "band",
    "count",
    "distance",
    "document",
    "findings",
    "fingerprint",
    "group",
    "ids",
    "kept",
    "leaks",
    "length",
    "n_words",
    "offset",
    "piece",
    "rank",
    "removed",
    "removed_lines",
    "row",
    "score",
    "shard",
    "slot",
    "start",
    "text_hash",
    "toxic",
    "unwanted",
    "weight",
)

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()
_WORDS = [a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES]
_FREQUENCIES = [1 / rank for rank in range(10, len(_WORDS) + 10)]


def generate_prose(seed: int, n_words: int, words_per_line: int = 30) -> str:
    """Generate text with Zipf-like word frequencies, ending each line with a period."""
    words = random.Random(seed).choices(_WORDS, _FREQUENCIES, k=n_words)
    lines = [
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f\n"),
    (9004, "one"),
    (9005, "İ ẞ 漢字\N{NO-BREAK SPACE}😀 it's \N{EM SPACE} x!\0 \r\n\n  y"),
    (9006, generate_prose(9006, 60_000)),
    (9007, "x" * 20_000),
    (9008, generate_prose(9008, 70)),
    (9008, generate_prose(9008, 70)),
    (9008, generate_prose(9009, 70)),
    (None, generate_prose(9010, 70)),
    (None, None),
    (-5, generate_prose(9011, 70)),
]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples with optional trailing lang and source."""
    records = [
        dict(zip(SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def build_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return spark.createDataFrame(table(rows)).repartition(3).select("*", *extra_columns)


def get_reference_token_ids(
    texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append the EOS token."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
