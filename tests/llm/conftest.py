from collections.abc import Callable
from types import ModuleType

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docledger.sources.scratch import scratch_table
from tests.comparison import get_final_plan
from tests.llm.corpus import table


@pytest.fixture
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Write documents, (doc_id, toxic) labels and benchmark texts to a temp directory as Parquet."""

    def write_tables(rows, labels=(), benchmark=()) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        doc_ids, toxic_flags = (
            pa.array([label[i] for label in labels], pa.int64()) for i in (0, 1)
        )
        benchmark_columns = [
            pa.array(range(len(benchmark)), pa.int64()),
            pa.array(benchmark, pa.string()),
        ]
        pq.write_table(table(rows), data_dir / "documents.parquet")
        pq.write_table(
            pa.table([doc_ids, toxic_flags], ["doc_id", "toxic"]),
            data_dir / "labels.parquet",
        )
        pq.write_table(
            pa.table(benchmark_columns, ["item_id", "text"]),
            data_dir / "benchmark.parquet",
        )
        return str(data_dir)

    return write_tables


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> Callable[[ModuleType], list[str]]:
    """Capture the query plans of the intermediate tables that a module writes."""

    def capture_plans(module: ModuleType) -> list[str]:
        plans = []

        def scratch_table_spy(df):
            plans.append(get_final_plan(df))
            return scratch_table(df)

        monkeypatch.setattr(module, "scratch_table", scratch_table_spy)
        return plans

    return capture_plans
