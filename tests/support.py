"""Test helpers for comparing results with expected rows and DuckDB reference queries."""

import io
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{round(value, 6) + 0.0}" for value in row if isinstance(value, float)
    ]


def table_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return [
        tuple(_normalize_value(value) for value in row.values())
        for row in table.to_pylist()
    ]


def rows(source: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        table_rows(source.toArrow()) if isinstance(source, DataFrame) else source,
        key=_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, in any order, within floating-point tolerance."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `df.explain()`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail, to simulate an interrupted write."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "stopped on purpose").isNull()
    )


def _base_type_name(data_type: pa.DataType) -> str:
    return str(data_type).removeprefix("large_").partition("<")[0].partition("[")[0]


def run_queries_concurrently(
    request, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Concurrently run the query for each `name` parameter in the module's selected tests, returning futures of Arrow tables."""
    spark = request.getfixturevalue("spark")
    cases = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    query_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), queries[name]
            )
            for name in query_names
        }


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result's column names, base types and rows match the DuckDB reference query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert [(f.name, _base_type_name(f.type)) for f in actual.schema] == [
        (f.name, _base_type_name(f.type)) for f in expected.schema
    ]
    assert_rows(table_rows(actual), table_rows(expected))
