"""Extract fields with a user-supplied model, caching responses to avoid repeat inference costs."""

import hashlib
import math
import time
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docledger.functions.masking import mask_card_numbers
from docledger.operators.extract import serialize_extractions
from docledger.operators.parse import ELEMENTS, get_readable_documents
from docledger.scaling.joins import lookup
from docledger.schema import Field
from docledger.sources.filesystem import FileSystem
from docledger.sources.scratch import scratch_table
from docledger.sources.vocabulary import Vocabulary

_DOCUMENTS_PER_TASK = 2_000

_RAW_VALUES_TYPE = MapType(StringType(), StringType())
_FINDINGS_SCHEMA = (
    StructType()
    .add("document_type", StringType())
    .add("fields", _RAW_VALUES_TYPE)
    .add("items", ArrayType(_RAW_VALUES_TYPE))
)
_CACHE_SCHEMA = (
    StructType()
    .add("document_id", StringType())
    .add("findings", _FINDINGS_SCHEMA)
    .add("error", StringType())
)
_RESULT_SCHEMA = StructType([*_CACHE_SCHEMA, StructField("outage", StringType())])


class DocumentError(Exception):
    """A non-retryable model failure for a single document."""


class ModelUnavailableError(RuntimeError):
    """Model retries were exhausted. Responses so far are cached; the next run handles the rest."""


class ExtractionSchema(NamedTuple):
    """The header and line item fields that a model should extract."""

    header_fields: Sequence[Field]
    item_fields: Sequence[Field]


class Model(Protocol):
    """A model called on executors in small batches. Changing ``name`` invalidates the cache."""

    name: str

    def __call__(
        self, texts: Sequence[str], schema: ExtractionSchema
    ) -> Sequence[Mapping | DocumentError]:
        """Return header fields by name and a list of ``line_items`` for each document's full text.

        Values may be raw strings or Python numbers and dates. Return a :class:`DocumentError` for
        a document that cannot be processed. Any raised exception is treated as a model outage.
        """


class ResponseCache:
    """Caches responses for one model and schema by ``document_id`` in a folder under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: Model,
        vocabulary: Vocabulary,
        documents_per_call: int = 16,
        documents_per_commit: int = 1_000_000,
        retry_seconds: Sequence[float] = (1, 4),
    ) -> None:
        self.spark = spark
        self.model = model
        self.vocabulary = vocabulary
        self.documents_per_call = documents_per_call
        self.documents_per_commit = documents_per_commit
        self.retry_seconds = retry_seconds
        self.schema = ExtractionSchema(vocabulary.header_fields, vocabulary.item_fields)
        cache_key = hashlib.sha256(repr((model.name, self.schema)).encode()).hexdigest()
        self.path = f"{root}/{cache_key[:16]}"
        FileSystem(spark, root).make_folder(self.path)

    def extract(self, parsed: DataFrame) -> DataFrame:
        """Populate the cache with :meth:`ask_for_new`, then join responses with :meth:`attach`."""
        self.ask_for_new(parsed)
        return self.attach(parsed)

    def ask_for_new(self, parsed: DataFrame) -> int:
        """Run the model on one readable copy of each uncached document and return the count.

        Responses are committed in batches, so a failed job loses only the batch in progress. A
        call that raises is retried after each delay in ``retry_seconds``. Once retries are
        exhausted, the responses so far are committed and :class:`ModelUnavailableError` is raised
        so that the caller does not continue with incomplete results.
        """
        texts = get_readable_documents(parsed).select(
            "document_id", array_join(f"{ELEMENTS}.text", "\n").alias("text")
        )
        pending = scratch_table(texts.join(self._stored(), "document_id", "left_anti"))
        pending_count = pending.count()
        num_batches = math.ceil(pending_count / self.documents_per_commit)
        # Spark sizes partitions by bytes, but model calls are slow even for short texts.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            min(pending_count, self.documents_per_commit) // _DOCUMENTS_PER_TASK,
        )
        for batch_index in range(num_batches):
            is_in_batch = pmod(xxhash64("document_id"), lit(num_batches)) == batch_index
            batch = pending.where(is_in_batch).repartition(
                num_partitions, "document_id"
            )
            results = scratch_table(
                self._ask(batch).withColumn("findings", _mask_card_fields())
            )
            completed = results.where(isnull("outage")).drop("outage")
            completed.write.mode("append").parquet(self.path)
            if outage_row := results.where(isnotnull("outage")).first():
                raise ModelUnavailableError(
                    f"the model {self.model.name} failed: {outage_row.outage}"
                )
        return pending_count

    def failures(self) -> DataFrame:
        """Return the ``document_id`` and ``error`` of each document the model could not process."""
        return self._stored().where(isnotnull("error")).drop("findings")

    def attach(self, parsed: DataFrame) -> DataFrame:
        """Add ``extracted_document`` (null without cached findings) and ``extracted_at``.

        This does not call the model, and ``parsed`` may be a streaming DataFrame.
        """
        responses = self._stored().dropDuplicates(["document_id"])
        return serialize_extractions(
            lookup(parsed, responses, ["document_id"]), self.vocabulary
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self.path)

    def _ask(self, texts: DataFrame) -> DataFrame:
        model = self.model
        schema = self.schema
        retry_seconds = self.retry_seconds
        chunk_size = self.documents_per_call
        arrow_schema = to_arrow_schema(_RESULT_SCHEMA)

        def run_inference(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = _ModelClient(model, schema, retry_seconds)
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size).to_pydict()
                    results = zip(
                        chunk["document_id"],
                        client.outcomes(chunk["text"]),
                        strict=True,
                    )
                    rows = [
                        {"document_id": document_id, **result}
                        for document_id, result in results
                    ]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return texts.mapInArrow(run_inference, _RESULT_SCHEMA)


class _ModelClient:
    """Per-task model client. Captures errors, as failing the task would lose paid-for responses."""

    def __init__(
        self, model: Model, schema: ExtractionSchema, retry_seconds: Sequence[float]
    ) -> None:
        self._model = model
        self._schema = schema
        self._pauses = retry_seconds
        self._outage = None

    def outcomes(self, texts: list[str], may_repeat: bool = True) -> Iterator[dict]:
        """Yield a dict with ``findings``, an ``error`` or an ``outage`` for each text.

        A text with a malformed response is retried once in its own request. After an outage, no
        further model calls are made.
        """
        responses = None if self._outage else self._answers(texts)
        if responses is None:
            yield from [{"outage": self._outage}] * len(texts)
            return
        for text, response in responses:
            if isinstance(response, DocumentError):
                yield {"error": str(response)}
            elif _is_well_formed(response):
                yield {"findings": _response_to_findings(response)}
            elif may_repeat:
                yield from self.outcomes([text], may_repeat=False)
            else:
                yield {"error": "the answer was malformed twice"}

    def _answers(self, texts: list[str]) -> list[tuple] | None:
        for delay in (0, *self._pauses):
            time.sleep(delay)
            try:
                return list(zip(texts, self._model(texts, self._schema), strict=True))
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        self._outage = last_error
        return None


def _mask_card_fields() -> Column:
    def mask(name: Column, value: Column) -> Column:
        return when(name == "payment_method", mask_card_numbers(value)).otherwise(value)

    return col("findings").withField(
        "fields", transform_values("findings.fields", mask)
    )


def _is_well_formed(response: object) -> bool:
    if not isinstance(response, Mapping):
        return False
    items = response.get("line_items") or ()
    return isinstance(items, Sequence) and all(
        isinstance(item, Mapping) for item in items
    )


def _response_to_findings(response: Mapping) -> dict:
    fields = _stringify_values(
        {name: value for name, value in response.items() if name != "line_items"}
    )
    items = [_stringify_values(item) for item in response.get("line_items") or ()]
    return {
        "document_type": fields.get("document_type"),
        "fields": fields,
        "items": items,
    }


def _stringify_values(values: Mapping) -> dict[str, str]:
    """Convert non-null values to strings.

    Numbers use six decimal places so the decimal point is not mistaken for a thousands separator.
    """
    return {
        name: (
            f"{Decimal(str(value)):.6f}"
            if type(value) in (int, float, Decimal)
            else str(value)
        )
        for name, value in values.items()
        if value is not None
    }
