"""Compare DataFrames as row multisets, against each other or against DuckDB results."""

import io
import re
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def collect_row_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return _to_multiset(row.values() for row in df.toArrow().to_pylist())


def format_sorted_rows(df: DataFrame) -> list[str]:
    """Format rows as sorted text lines, with compact numbers and ``-`` for null."""

    def format_value(value) -> str:
        if isinstance(value, float | Decimal):
            return f"{round(float(value), 4):.12g}"
        return "-" if value is None else str(value)

    return sorted(" ".join(map(format_value, row)) for row in df.collect())


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    _assert_multisets_equal(
        collect_row_multiset(actual_df), collect_row_multiset(expected_df)
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert rows match a DuckDB ``query`` over the tables in ``data_dir``; return the row count."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        expected_rows = expected.fetchall()
    _assert_multisets_equal(
        collect_row_multiset(actual_df), _to_multiset(expected_rows)
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", _explain_plan(actual_df))
    return len(expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return _explain_plan(df).partition("\n+- == Initial Plan ==")[0]


def capture_all_plans(build_df: Callable[[], DataFrame]) -> str:
    """Capture the plan of every DataFrame that ``build_df`` writes, checkpoints or returns."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans.append(_explain_plan(df))
            return action(df)

        return wrapper

    with patch.multiple(
        ClassicDataFrame,
        write=property(with_plan_capture(ClassicDataFrame.write.fget)),
        checkpoint=with_plan_capture(ClassicDataFrame.checkpoint),
    ):
        plans.append(_explain_plan(build_df()))
    return "".join(plans)


def _explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _to_multiset(rows) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        # Scale by an arbitrary factor to move round numbers away from rounding boundaries.
        return f"{value * 1.000123456789 + 0.0:.7g}"
    if isinstance(value, datetime):
        return round(value.timestamp(), 6)
    return repr(value) if isinstance(value, list | dict) else value


def _assert_multisets_equal(actual: Counter, expected: Counter) -> None:
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {unexpected[:3]}, "
        f"{len(missing)} missing rows such as {missing[:3]}"
    )
