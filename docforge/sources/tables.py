"""Read input tables from files and validate their schemas and primary keys."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    CharType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from docforge.operators.sets import union_with_label
from docforge.session import run_concurrently
from docforge.sinks.tables import KeyedTable, drop_quarantined
from docforge.sources.schemas import SCHEMAS, SourceError
from docforge.sources.text_dumps import read_text_dump
from docforge.storage import join_path, exists

# Maps each declared type to the source types that can be cast to it losslessly.
_WIDENS_TO = {
    LongType: (ByteType, ShortType, IntegerType),
    IntegerType: (ByteType, ShortType),
    DoubleType: (FloatType,),
    StringType: (VarcharType, CharType),
    TimestampNTZType: (TimestampType,),
}


@dataclass(frozen=True)
class TweetSources:
    """The six source tables used to build tweet documents."""

    tweets: DataFrame
    accounts: DataFrame
    tweet_mentions: DataFrame
    tweet_hashtags: DataFrame
    hashtags: DataFrame
    countries: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {name: getattr(self, name) for name in SOURCE_TABLES}


SOURCE_TABLES = tuple(field.name for field in fields(TweetSources))


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast the columns in `schema`, raising if any is missing or incompatible.

    Timezone-aware timestamps are converted to local time in the session time zone.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    for field in schema:
        if field.name not in actual_types:
            raise SourceError(f"Table {table} has no column {field.name}")
        expected_type = type(field.dataType)
        if not isinstance(
            actual_types[field.name],
            (expected_type, NullType, *_WIDENS_TO.get(expected_type, ())),
        ):
            raise SourceError(
                f"Column {table}.{field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def table_path(location: str, table: str, file_format: str = "parquet") -> str:
    """Return `<location>/<table>.<format>`, which may be a file or a directory."""
    return join_path(location, f"{table}.{file_format}")


def find_table(
    spark: SparkSession, location: str, table: str, file_format: str = "parquet"
) -> str:
    """Return `table_path` if it exists, else `<location>/<table>`, the path used for job output."""
    candidates = (table_path(location, table, file_format), join_path(location, table))
    for path in candidates:
        if exists(spark, path):
            return path
    raise SourceError(
        f"Table {table} is missing: there is no {' or '.join(candidates)}"
    )


def _require_json_keys(
    spark: SparkSession, path: str, schema: StructType, table: str
) -> None:
    """Raise if a schema field is absent from every record of a non-empty JSON Lines table.

    Each scan stops at the first record with a previously unseen key, so little data is read.
    """
    keys_df = spark.read.text(path).select(F.json_object_keys("value").alias("keys"))
    missing = schema.names
    while missing and (
        row := keys_df.where(F.arrays_overlap("keys", F.lit(missing))).first()
    ):
        missing = [name for name in missing if name not in row["keys"]]
    if missing and not keys_df.dropna().isEmpty():
        raise SourceError(f"Table {table} has no column {missing[0]}")


def read_table(
    spark: SparkSession,
    location: str,
    table: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table from CSV dumps, JSON Lines or a self-describing format such as ORC.

    `schema` defaults to the table's entry in `SCHEMAS`. Extra columns are ignored. Missing columns
    and malformed text records fail the job; use `load_text_dump` to quarantine malformed records
    instead. For a `KeyedTable`, the current snapshot is read.
    """
    path = find_table(spark, location, table, file_format)
    schema = schema or SCHEMAS[table]
    if file_format == "csv":
        return read_text_dump(spark, path, schema)
    if file_format == "json":
        _require_json_keys(spark, path, schema, table)
        return spark.read.json(path, schema, mode="FAILFAST").select(*schema.names)
    keyed_table = KeyedTable(spark, path, schema.names[:1])
    df = (
        keyed_table.read()
        if keyed_table.version()
        else spark.read.load(path, file_format)
    )
    return conform_to_schema(drop_quarantined(df), schema, table)


def read_tables(
    spark: SparkSession, location: str, *tables: str, file_format: str = "parquet"
) -> list[DataFrame]:
    """Read multiple tables with `read_table`, listing their files concurrently."""
    read_tasks = (
        partial(read_table, spark, location, table, file_format) for table in tables
    )
    return run_concurrently(spark, *read_tasks)


def require_unique_ids(tables: Mapping[str, DataFrame]) -> None:
    """Raise if any table with an `id` column contains a null or duplicate id.

    Duplicate ids would silently fan out documents in joins. All tables are checked in one job.
    """
    violations = {
        name: df.groupBy("id")
        .count()
        .where(F.col("id").isNull() | (F.col("count") > 1))
        .select(F.col("id").cast("string"), "count")
        for name, df in tables.items()
        if "id" in df.columns
    }
    violation = union_with_label(violations, "table").orderBy("table", "id").first()
    if violation:
        detail = (
            "a null id" if violation["id"] is None else f"the id {violation['id']!r}"
        )
        raise SourceError(
            f"Table {violation['table']} has {detail} in {violation['count']} row(s)"
        )


def load_sources(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    check_ids: bool = False,
) -> TweetSources:
    """Read the six source tables. With `check_ids`, validate that ids are unique and non-null."""
    sources = TweetSources(
        *read_tables(spark, location, *SOURCE_TABLES, file_format=file_format)
    )
    if check_ids:
        require_unique_ids(sources.by_name())
    return sources
