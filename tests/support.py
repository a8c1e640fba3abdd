"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.plans import sql
from seismart.runtime import run_concurrently, create_local_dataframe
from seismart.sources import inputs

INPUT_TABLES = {
    table.name: table
    for table in vars(inputs).values()
    if isinstance(table, inputs.InputTable)
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
OPEN_PERIOD = {
    "registry_id": 1,
    "estacao": "AAA",
    "sigla_da_rede": "N1",
    "data_inicio_greg": 20000101,
    "ativa": "Sim",
}


def make_recording(record_id, month=1, **values):
    start_time = f"2024-{month:02}-01 00:00:00+00:00"
    return {
        "record_id": record_id,
        "network": "N1",
        "station": "AAA",
        "starttime": start_time,
        **values,
    }


def notice(update_id, filename, status, update_date):
    return {
        "update_id": update_id,
        "filename": filename,
        "status": status,
        "update_date": update_date,
    }


def write_rows(name: str, rows: list[dict], path: Path) -> None:
    """Write rows of an input table to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in INPUT_TABLES[name].types.items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, and ``metadata_files`` rows are also written as raw files."""
    for name in INPUT_TABLES:
        write_rows(name, tables.get(name, []), data_dir / f"{name}.parquet")
    (data_dir / "metadata_files").mkdir(exist_ok=True)
    for file in tables.get("metadata_files", []):
        (data_dir / "metadata_files" / file["file_path"]).write_bytes(
            file["body"].encode()
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference query and return its result."""
    return run_sql(data_dir, sql.statement(name))


def _normalize_types(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""

    def sort_key(row: tuple) -> tuple:
        floats = [
            math.inf if value != value else value
            for value in row
            if isinstance(value, float)
        ]
        return (
            repr([... if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(
        zip(*(column.to_pylist() for column in _normalize_types(table).columns)),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a tolerance as summation order can vary."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def assert_matches_sql(
    spark: SparkSession, job: Callable, query: str, data_dirs: Iterable[str]
) -> None:
    """Assert that the job output matches the query result for each data directory. Checks run concurrently."""

    def check(data_dir: str) -> None:
        try:
            assert_tables_equal(job(spark, data_dir), run_sql(data_dir, query))
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    run_concurrently(spark, [partial(check, data_dir) for data_dir in data_dirs])


def evaluate_column_function(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value, evaluating it in Spark tasks as it would run on real data."""
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(2)
    result_col: Column = column_fn(F.col("value"))
    return [
        value
        for _, value in sorted(
            to_sorted_rows(df.select("position", result_col)), key=lambda row: row[0]
        )
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(owner: object, name: str, at_call: int = 1) -> Iterator[None]:
    """Patch function ``name`` on a class or module so call number ``at_call`` raises ``SimulatedJobFailure``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == at_call:
            raise SimulatedJobFailure("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, fail_once):
        yield


def split_batches_with_replay(
    rows: list[dict], num_batches: int = 3
) -> list[list[dict]]:
    """Split rows into batches round-robin, replaying every other row of the first batch in the last."""
    batches = [rows[batch_idx::num_batches] for batch_idx in range(num_batches)]
    batches[-1] = batches[-1] + batches[0][::2]
    return batches
