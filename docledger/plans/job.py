"""Pipeline job that incrementally loads new files into the append tables, then recomputes gold."""

import math
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docledger.operators.model_extraction import ResponseCache
from docledger.operators.repairs import (
    extract_or_reuse,
    merge_reviews,
    get_valid_extractions,
)
from docledger.plans.handover import ID, Handover
from docledger.plans.lease import RunLease
from docledger.plans.tables import (
    APPEND_TABLES,
    GOLD_TABLES,
    TABLES,
    WATCHED_FOLDER,
    Table,
)
from docledger.plans.target import Settings, Target
from docledger.plans.totals import control_totals
from docledger.session import build_stream_session
from docledger.sources.datasets import Dataset
from docledger.sources.filesystem import write_with_success_marker
from docledger.sources.folder import read_folder
from docledger.sources.listing import is_mounted, stream_from_listing
from docledger.sources.vocabulary import Vocabulary
from docledger.sources.warehouse import Warehouse
from docledger.streaming.trigger import run_until_idle

CORRECTIONS_TABLE = "review_corrections"

_FILES = "bronze_documents"
_PARSES = "silver_parsed_documents"
_EXTRACTIONS = "silver_extracted_documents"
_HEADERS = "silver_documents"
_ERASED = "erased_ids"
_MODEL_ANSWERS = "model_answers"

# Rows in these tables are carried over during an erasure. Downstream tables are cheap to recompute.
_PRESERVED_TABLES = (_FILES, _PARSES, _EXTRACTIONS)

_SMALL_FILES_CONF = {
    # Spark's default file open cost of 4 MB would limit each task to 32 documents.
    "spark.sql.files.openCostInBytes": str(256 << 10),
    # By default Parquet buffers 100 rows (entire files here) before its first page size check.
    "parquet.page.size.row.check.min": "1",
}

# Spark targets one task per core, but whole files never pack evenly into partitions. The few extra
# tasks would run as a second full-length wave while the other cores sit idle.
_TASKS_PER_CORE = 4

# These columns are nearly unique, so dictionary encoding would only add hashing overhead.
_NO_DICTIONARY_ENCODING_CONF = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (
        "source_file_path",
        "source_file_name",
        "document_content",
        "extracted_document",
        "parsed_document.elements.list.element.text",
        "line_items.list.element.value",
    )
}

# Each bronze row holds an entire file, so the default batch of 4096 rows would not fit in memory.
_WIDE_ROWS_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


class DocumentJob:
    """Keeps the tables of one target up to date. All pipeline state is persisted in storage.

    Args:
        spark: Session used to read results. Its configuration is not modified.
        target: The watched folder, database and storage location.
        settings: Document processing settings.
        given: Existing external append tables to use as the job's inputs.
        tables: Tables to materialize. Defaults to all tables after ``given`` in processing order.
            Any other table they depend on is computed on the fly.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        settings: Settings | None = None,
        *,
        given: Mapping[str, Dataset] | None = None,
        tables: Collection[str] | None = None,
    ) -> None:
        self.spark = spark
        self.target = target
        self.settings = settings or Settings()
        self.given = dict(given or {})
        names = list(TABLES)
        available = names[max(map(names.index, self.given), default=-1) + 1 :]
        self.tables = _select_in_processing_order(
            available if tables is None else tables, available
        )
        session = build_stream_session(
            spark, _SMALL_FILES_CONF | _NO_DICTIONARY_ENCODING_CONF
        )
        self.warehouse = Warehouse(session, target.database, target.storage_path)

    def update(self, through: str | None = None, only_if_new: bool = True) -> None:
        """Process new data and replace the gold tables, stopping after table ``through`` if given.

        An interrupted run resumes where it stopped. An append table whose input has been refreshed
        is rebuilt to avoid duplicating every row. With ``only_if_new``, the gold tables are skipped
        if they are newer than all their inputs, which keeps frequent polling cheap.
        """
        last = (
            _select_in_processing_order([through], self.tables)[0]
            if through
            else self.tables[-1]
        )
        names = self.tables[: self.tables.index(last) + 1]
        with self._lease() as lease:
            self._append_all(names, lease, reset=False)
            if not only_if_new or self._gold_is_stale():
                self._publish(names, lease)
            else:
                self._attach(name for name in names if TABLES[name] in GOLD_TABLES)

    def refresh(self, tables: Collection[str]) -> None:
        """Fully refresh ``tables``: reset their data and checkpoints, and rebuild from their inputs.

        Other tables are not modified, so downstream tables stay stale until the next :meth:`update`.
        """
        names = _select_in_processing_order(tables, self.tables)
        with self._lease() as lease:
            self._attach(name for name in self.tables if name not in names)
            self._append_all(names, lease, reset=True)
            self._publish(names, lease)

    def refresh_all(self) -> None:
        """Reset all tables and the ingestion history, and reprocess the folder's current contents."""
        self.refresh(self.tables)

    def apply_reviews(self, reviews: DataFrame) -> None:
        """Override extracted values with reviewers' labels, then revalidate and republish.

        ``reviews`` contains ``document_id`` and any subset of the header fields; null labels are
        ignored. Extraction is not rerun. Labels are persisted, so they survive refreshes and also
        apply to duplicates ingested later.
        """
        _select_in_processing_order([_HEADERS], self.tables)
        with self._lease() as lease:
            merged = merge_reviews(self.warehouse.snapshot(CORRECTIONS_TABLE), reviews)
            self.warehouse.replace(CORRECTIONS_TABLE, self._without_erased(merged))
            self.attach()
            self._rebuild_from(_HEADERS, self._next_version(), lease)

    def reextract_rejected(self, vocabulary: Vocabulary) -> None:
        """Switch to ``vocabulary`` and re-extract rejected documents from their stored parsed text.

        Valid documents keep their extraction. If interrupted, the next :meth:`update` resumes it.
        """
        _select_in_processing_order([_EXTRACTIONS, _HEADERS], self.tables)
        self.settings = replace(self.settings, vocabulary=vocabulary)
        with self._lease() as lease:
            self.attach()
            version = self._next_version()
            reusable = get_valid_extractions(self.warehouse.read(_HEADERS))
            write_with_success_marker(
                reusable, f"{self.warehouse.folder(_EXTRACTIONS, version)}/kept"
            )
            self._rebuild_from(_EXTRACTIONS, version, lease)

    def erase(self, documents: DataFrame) -> list[str]:
        """Update all tables and permanently delete every ``document_id`` in ``documents`` from them.

        Erased paths still count as ingested, and their content is never re-ingested, even by a
        refresh. The remaining documents are not re-parsed or re-extracted. Null IDs are ignored.
        If interrupted, call this method again.

        Old table versions are removed only if this instance wrote them. The return value lists the
        folders that may still contain erased content, and **the erasure is complete only once you
        have deleted them**. Work queues and streaming outputs derived from the tables are not
        modified, and neither is the watched folder.
        """
        _select_in_processing_order(TABLES, self.tables)
        with self._lease() as lease:
            erased_ids = documents.select(documents[ID].cast("string")).dropna()
            if (previous_ids := self.warehouse.snapshot(_ERASED)) is not None:
                erased_ids = previous_ids.union(erased_ids)
            self.warehouse.replace(_ERASED, erased_ids.distinct())
            if (corrections := self.warehouse.snapshot(CORRECTIONS_TABLE)) is not None:
                self.warehouse.replace(
                    CORRECTIONS_TABLE, self._without_erased(corrections)
                )

            self._append_all(_PRESERVED_TABLES, lease, reset=False)
            handovers = (
                self._hand_over()
                if self._holds_erased(self.warehouse.read(_FILES))
                else []
            )
            self._append_all(self.tables, lease, reset=False)
            self._publish(self.tables, lease)
            for handover in handovers:
                handover.release()
            return self._purge()

    def attach(self) -> list[str]:
        """Re-register the stored tables in the catalog and return their names."""
        return self._attach(self.tables)

    def read(self, table_name: str) -> DataFrame:
        """Read a stored table as a batch DataFrame."""
        return self.spark.table(self.warehouse.qualified(table_name))

    def stream(self, table_name: str) -> DataFrame:
        """Read a stored append table as a stream, using a session tuned for streaming."""
        warehouse = self.warehouse
        if conf := self._short_tasks(table_name) | (
            _WIDE_ROWS_CONF if table_name == _FILES else {}
        ):
            session = build_stream_session(warehouse.spark, conf)
            warehouse = Warehouse(session, warehouse.database, warehouse.root)
        return warehouse.stream(table_name, self.settings.bytes_per_batch)

    def control_totals(self, tables: Collection[str] | None = None) -> DataFrame:
        """Return each table's quality tag, row, document and valid-row counts, and total amount.

        A metric is null if the table has no column to compute it from.
        """
        names = _select_in_processing_order(
            self.tables if tables is None else tables, self.tables
        )
        return control_totals(
            {name: self.read(name) for name in names},
            {name: self.warehouse.quality(name) for name in names},
        )

    def _short_tasks(self, table_name: str) -> dict[str, str]:
        """Return the Spark conf that splits a scan of the table into more, smaller partitions.

        The count is capped at one per file, since splitting a small file only adds empty tasks.
        """
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(
            len(self.warehouse.read(table_name).inputFiles()), _TASKS_PER_CORE * cores
        )
        return (
            {"spark.sql.files.minPartitionNum": str(num_partitions)}
            if num_partitions > cores
            else {}
        )

    def _lease(self) -> RunLease:
        return RunLease(
            self.warehouse.files,
            f"{self.warehouse.root}/runs",
            self.settings.queue_seconds,
            self.settings.claim_expiry_seconds,
        )

    def _attach(self, names: Iterable[str]) -> list[str]:
        schemas = {name: self.warehouse.stored_schema(name) for name in names}
        stored_names = [name for name, schema in schemas.items() if schema is not None]
        for name in stored_names:
            self._register(TABLES[name], schemas[name])
        return stored_names

    def _without_erased(self, df: DataFrame) -> DataFrame:
        erased_ids = self.warehouse.snapshot(_ERASED)
        return df if erased_ids is None else df.join(erased_ids, ID, "left_anti")

    def _holds_erased(self, df: DataFrame) -> bool:
        return not df.join(self.warehouse.snapshot(_ERASED), ID, "left_semi").isEmpty()

    def _hand_over(self) -> list[Handover]:
        """Stage the non-erased rows of each preserved table for its next version.

        Bronze is staged last so that an interruption never forces a table to be recomputed.
        """
        session = build_stream_session(self.warehouse.spark, _WIDE_ROWS_CONF)
        handovers = []
        for version, name in reversed(
            list(enumerate(_PRESERVED_TABLES, self._next_version()))
        ):
            df = session.table(self.warehouse.qualified(name))
            current_dir = self.warehouse.folder(
                name, self.warehouse.current_version(name)
            )
            handover = Handover(session, self.warehouse.open_version(name, version))
            handover.prepare(
                self._without_erased(df), df, Handover(session, current_dir)
            )
            handovers.append(handover)
        return handovers

    def _purge(self) -> list[str]:
        remaining = [
            path
            for name in (*TABLES, CORRECTIONS_TABLE)
            for path in self.warehouse.purge(name)
        ]
        cache_root = f"{self.warehouse.root}/{_MODEL_ANSWERS}"
        reader = self.warehouse.spark.read.schema(f"{ID} string")
        cache_dirs = [
            f"{cache_root}/{name}" for name in self.warehouse.files.entries(cache_root)
        ]
        return remaining + [
            path for path in cache_dirs if self._holds_erased(reader.parquet(path))
        ]

    def _append_all(self, names: Collection[str], lease: RunLease, reset: bool) -> None:
        for table in APPEND_TABLES:
            if table.name in names:
                self._append(table, self._version_to_write(table, reset))
                lease.confirm()

    def _version_to_write(self, table: Table, reset: bool) -> int:
        """Return the version of ``table`` that this run should write to.

        Append tables share one version sequence, so a lower number means an earlier build.
        """
        if table.name in _PRESERVED_TABLES and not reset:
            # A pending handover remains valid as long as no later version has been started.
            pending = (
                self._next_version()
                - len(_PRESERVED_TABLES)
                + _PRESERVED_TABLES.index(table.name)
            )
            if Handover(
                self.spark, self.warehouse.folder(table.name, pending)
            ).is_prepared():
                return pending
        names = [append_table.name for append_table in APPEND_TABLES]
        versions = [self.warehouse.current_version(name) for name in names]
        *upstream_versions, current_version = versions[: names.index(table.name) + 1]
        is_up_to_date = current_version > max(upstream_versions, default=0)
        return current_version if is_up_to_date and not reset else self._next_version()

    def _next_version(self) -> int:
        max_versions = [
            max(self.warehouse.versions(table.name), default=0)
            for table in APPEND_TABLES
        ]
        return max(max_versions) + 1

    def _rebuild_from(self, name: str, version: int, lease: RunLease) -> None:
        self._append(TABLES[name], version)
        downstream = self.tables[self.tables.index(name) + 1 :]
        self._append_all(downstream, lease, reset=False)
        self._publish(downstream, lease)

    def _append(self, table: Table, version: int) -> None:
        version_dir = self.warehouse.open_version(table.name, version)
        df = self._new_rows(table, version_dir)
        if table.name == _FILES and self.settings.deduplicate_content:
            self.warehouse.append_unseen(table.name, version, df, ID)
        else:
            self.warehouse.append(table.name, version, df)
        self.warehouse.files.touch(f"{version_dir}/caught-up")
        self._register(table, df.schema)

    def _new_rows(self, table: Table, version_dir: str) -> DataFrame:
        if table.name not in _PRESERVED_TABLES:
            return self._derive(table, version_dir)
        handover = Handover(self.warehouse.spark, version_dir)
        if handover.is_prepared():
            handover = Handover(
                build_stream_session(self.warehouse.spark, _WIDE_ROWS_CONF), version_dir
            )
        input_df = self._input(*table.inputs, version_dir)
        if table.name == _FILES:
            df = handover.unseen(
                self._without_erased(table.build(input_df, self.settings))
            )
            if self.settings.deduplicate_content:
                df = handover.unseen(df, ID)
        else:
            # Unlike the watched folder, an upstream table never re-emits a path it has delivered.
            if not self.warehouse.files.exists(f"{version_dir}/caught-up"):
                input_df = handover.unseen(input_df)
            if table.name == _EXTRACTIONS:
                df = self._extractions(table, version_dir, input_df)
            else:
                df = table.build(input_df, self.settings)
        return handover.with_carried(df, self.settings.bytes_per_batch)

    def _extractions(
        self, table: Table, version_dir: str, parsed: DataFrame
    ) -> DataFrame:
        """Extract fields, reusing any extractions staged for this version until it has caught up."""

        def extract(parsed: DataFrame) -> DataFrame:
            if self.settings.model:
                return self._model_answers(parsed, version_dir)
            return table.build(parsed, self.settings)

        fs = self.warehouse.files
        if fs.exists(f"{version_dir}/caught-up") or not fs.is_marked(
            f"{version_dir}/kept"
        ):
            return extract(parsed)
        reusable = self.warehouse.spark.read.parquet(f"{version_dir}/kept")
        return extract_or_reuse(parsed, reusable, extract)

    def _model_answers(self, parsed: DataFrame, version_dir: str) -> DataFrame:
        """Call the model for uncached documents and attach the cached responses to ``parsed``.

        The cache is stored outside the table's versions, so even a refresh repeats no model calls.
        """
        cache = ResponseCache(
            self.warehouse.spark,
            f"{self.warehouse.root}/{_MODEL_ANSWERS}",
            self.settings.model,
            self.settings.vocabulary,
        )
        writer = parsed.writeStream.foreachBatch(
            lambda batch, _: cache.ask_for_new(batch)
        )
        run_until_idle(writer, f"{version_dir}/model_progress")
        return cache.attach(parsed)

    def _gold_is_stale(self) -> bool:
        """Return whether any gold table is out of date with respect to its inputs.

        An input that this job does not store may change at any time, so it always counts as newer.
        """
        changed_at = {name: self.warehouse.changed_at(name) for name in self.tables}
        return any(
            changed_at.get(source, math.inf) >= changed_at[table.name]
            for table in GOLD_TABLES
            if table.name in self.tables
            for source in table.inputs
        )

    def _publish(self, names: list[str], lease: RunLease) -> None:
        """Write the gold tables concurrently, starting each once its dependencies have finished."""
        futures: dict[str, Future] = {}

        def write_table(table: Table) -> None:
            for name in table.inputs:
                if name in futures:
                    futures[name].result()
            df = self._derive(table, None)
            lease.confirm()
            self.warehouse.replace(table.name, df)
            lease.confirm()
            self._register(table, df.schema)
            self.warehouse.retire(table.name, self.settings.kept_versions)

        with ThreadPoolExecutor(len(GOLD_TABLES)) as pool:
            for table in GOLD_TABLES:
                if table.name in names:
                    write_in_job_group = inheritable_thread_target(self.spark)(
                        write_table
                    )
                    futures[table.name] = pool.submit(write_in_job_group, table)
        for future in futures.values():
            future.result()

    def _derive(self, table: Table, sink_dir: str | None) -> DataFrame:
        """Build ``table`` as a stream for the version in ``sink_dir``, or as a batch if ``None``."""
        inputs = [self._input(name, sink_dir) for name in table.inputs]
        if table.name == _HEADERS:
            return table.build(
                *inputs, self.settings, self.warehouse.snapshot(CORRECTIONS_TABLE)
            )
        return (
            table.build(*inputs)
            if table in GOLD_TABLES
            else table.build(*inputs, self.settings)
        )

    def _input(self, name: str, sink_dir: str | None) -> DataFrame:
        session = self.warehouse.spark
        streaming = sink_dir is not None
        if name == WATCHED_FOLDER:
            return self._watched_files(sink_dir)
        if name in self.given:
            return (
                self.given[name].stream(session)
                if streaming
                else self.given[name].read(session)
            )
        if name in self.tables:
            return self.stream(name) if streaming else self.warehouse.read(name)
        return self._derive(TABLES[name], sink_dir)

    def _watched_files(self, sink_dir: str | None) -> DataFrame:
        """Read the watched folder as a stream, or as a batch if ``sink_dir`` is ``None``.

        A version started with Spark's file source keeps using it, since no other source can resume
        from its checkpoint.
        """
        session = self.warehouse.spark
        fs = self.warehouse.files
        source_path = self.target.source_path
        extensions = self.settings.extensions
        max_files = self.settings.files_per_batch
        if sink_dir is None:
            return read_folder(session, source_path, extensions)
        listing_dir = f"{sink_dir}/listing"
        has_checkpoint = fs.exists(f"{sink_dir}/progress") or fs.exists(
            f"{sink_dir}/model_progress"
        )
        if is_mounted(session, source_path) and (
            fs.exists(listing_dir) or not has_checkpoint
        ):
            ingested = Handover(session, sink_dir).seen_paths()
            return stream_from_listing(
                session, source_path, listing_dir, extensions, max_files, ingested
            )
        return read_folder(
            session, source_path, extensions, streaming=True, files_per_batch=max_files
        )

    def _register(self, table: Table, schema: StructType) -> None:
        self.warehouse.register(table.name, schema, table.comment, table.quality)
        self.spark.catalog.refreshTable(self.warehouse.qualified(table.name))


def _select_in_processing_order(
    requested: Collection[str], available: list[str]
) -> list[str]:
    """Validate the ``requested`` table names and return them in processing order."""
    unknown = set(requested) - set(available)
    if unknown or not requested:
        raise ValueError(
            f"expected some of the tables {available}, got {sorted(requested)}"
        )
    return [name for name in available if name in requested]
