"""Test helpers for writing small input tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docforge.sources.schemas import SCHEMAS


def _to_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that Spark has size statistics."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write each list of tuples to `<name>.parquet` with its declared schema."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def append_parquet_file(data_dir, table, rows):
    """Write tuples to a new part file in the `<table>.parquet` directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def read_table_rows(data_dir, table):
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_row_counts(df, *columns):
    """Collect rows into a Counter of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_dict(df, key_column, value_column):
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def evaluate_expression(spark, column_fn, values, data_type="string"):
    """Apply a column function to `values` and return the results in input order."""
    df = create_df(spark, enumerate(values), f"place int, value {data_type}")
    results = collect_as_dict(df, "place", column_fn("value"))
    return [results[index] for index in range(len(values))]


def _reject_json_constant(constant):
    raise ValueError(constant)


def strict_loads(text):
    """Parse JSON like `json.loads`, but reject NaN and Infinity."""
    return json.loads(text, parse_constant=_reject_json_constant)


def is_valid_json(text):
    """Return whether `text` is strictly valid JSON according to Python's parser."""
    try:
        strict_loads(text)
    except (TypeError, ValueError):
        return False
    return True


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_row_counts(table, json_columns):
    def normalize_value(column, value):
        if column in json_columns and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    return Counter(
        tuple(normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )


def assert_matches_sql(df, sql, data_dir, json_columns=()):
    """Assert that `df` matches a DuckDB query, ignoring formatting and key order in `json_columns`."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert _to_row_counts(actual, json_columns) == _to_row_counts(
        expected, json_columns
    ), f"on {data_dir}"


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by the session's tasks."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_parquet_codecs(data_dir):
    """Return the compression codecs used by the Parquet files under `data_dir`."""
    footers = (
        pq.read_metadata(path) for path in Path(data_dir).rglob("part-*.parquet")
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }
