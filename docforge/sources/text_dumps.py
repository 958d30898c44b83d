r"""Read and write lossless, splittable CSV dumps.

Files have a header row and use RFC 4180 quoting. As in most database text dumps, `\N` represents
null, and backslashes, line feeds and carriage returns in strings are escaped as `\\`, `\n` and
`\r`. Every record is therefore a single line, so Spark can split a file of any size across tasks,
and null is distinguishable from any string.

The readers also support `plain` CSV as written by PostgreSQL's COPY, where strings are not escaped
and an unquoted empty field is null. Its records may span lines, so each file is read by one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from docforge.functions.columns import quote_identifier
from docforge.functions.text import replace_if_present
from docforge.sinks.tables import write_with_quarantine
from docforge.sources.schemas import TEXT, SourceError, columns

_QUOTING = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
DIALECT = {
    **_QUOTING,
    "nullValue": r"\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Database text cannot contain NUL. Using it as the null marker prevents quoted empty strings from
# being read as null.
PLAIN_DIALECT = {**_QUOTING, "nullValue": "\0", "multiLine": "true", "lineSep": "\n"}
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_CORRUPT_RECORD = "unfit_record"


def _escape(text: Column) -> Column:
    return replace_if_present(text, {"\\": r"\\", **_ESCAPES})


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        return replace_if_present(
            segment, {escaped: char for char, escaped in _ESCAPES.items()}
        )

    # Split on escaped backslashes first so the second backslash cannot start another escape.
    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def _text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def write_text_dump(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame as CSV files to `path`, which must not already exist."""
    escaped = {
        name: _escape(F.col(quote_identifier(name)))
        for name in _text_columns(df.schema)
    }
    df.withColumns(escaped).write.options(**DIALECT).csv(path, quoteAll=True)


def read_text_dump(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_unfit: bool = False,
    plain: bool = False,
) -> DataFrame:
    """Read the columns in `schema` from a dump by header name. All files must share one header.

    Missing columns fail the job. Malformed records (wrong value type or field count) also fail it
    unless `keep_unfit` is set. In that case, their raw text is returned in the `unfit_record`
    column, and extra columns are kept as strings so that the parser counts every field.
    """
    reader = spark.read.options(
        **(PLAIN_DIALECT if plain else DIALECT), enforceSchema="false"
    )
    header = [name.lower() for name in reader.csv(path).columns] or schema.names
    if missing := [name for name in schema.names if name not in header]:
        raise SourceError(f"The dump {path} has no column {missing[0]}")
    file_schema = columns(
        **dict.fromkeys(header, TEXT) | {f.name: f.dataType for f in schema}
    )
    if keep_unfit:
        read_schema = file_schema.add(_CORRUPT_RECORD, TEXT)
        df = reader.csv(
            path,
            read_schema,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=_CORRUPT_RECORD,
        )
    else:
        df = reader.csv(path, file_schema, mode="FAILFAST").select(*schema.names)
    if plain:
        return df
    return df.withColumns(
        {name: _unescape(F.col(name)) for name in _text_columns(schema)}
    )


def load_text_dump(
    spark: SparkSession, path: str, schema: StructType, output: str, plain: bool = False
) -> DataFrame:
    """Load a dump into a typed table under `output` and return that table.

    Malformed records are quarantined alongside it, with any fields that could be parsed.
    """
    records_df = read_text_dump(spark, path, schema, keep_unfit=True, plain=plain)
    result = write_with_quarantine(
        records_df, F.col(_CORRUPT_RECORD).isNotNull(), output
    )
    return result.clean.select(*schema.names)
