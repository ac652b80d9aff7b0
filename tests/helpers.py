"""Test helpers for writing source tables, querying them with DuckDB, and comparing results."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from portillon.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


def add_file(source_dir, table_name, rows):
    """Append row tuples to a source table as a new Parquet file."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    table_dir = Path(table_path(source_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def write_sources(source_dir, **tables):
    """Write all source tables to a directory; unspecified tables are empty."""
    for name in SCHEMAS:
        add_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def read_source_rows(source_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(source_dir, table_name)).to_pylist()
    ]


def counts(*rows, first_id=1):
    """Build validations rows from (day, hour, station, line, count), with sequential IDs and on-time arrival."""
    records = []
    for row_id, (day, hour, station, line, count) in enumerate(rows, first_id):
        midnight = datetime.fromisoformat(day)
        records.append(
            (
                row_id,
                midnight.date(),
                hour,
                station,
                line,
                count,
                midnight + timedelta(hours=hour + 1),
            )
        )
    return records


def connect_duckdb(source_dir):
    """Open a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(table_path(source_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def get_job_sql(job):
    """Return a job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def _sort_key(row):
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df, sql, source_dir):
    """Assert that the result's schema and rows match the SQL run in DuckDB over the source tables."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dict(result_df.dtypes) == dict(
            zip(expected.columns, expected_types, strict=True)
        ), result_df.dtypes
        assert_same_rows(
            result_df.select(*expected.columns).collect(), expected.fetchall()
        )


def column(df, name, *order_by):
    """Collect one column as a list, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


@contextmanager
def session_options(spark, options):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
