"""Column transformations that convert source values to JSON. None requires a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from docforge.functions import geometry
from docforge.functions.columns import ColumnOrName, as_column
from docforge.functions.json_text import (
    count_null_fields,
    is_json,
    strip_null_fields,
    to_sparse_json,
)
from docforge.functions.text import clean_text, iso_time


def normalize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given string columns with their cleaned values; see `clean_text`."""
    return df.withColumns({name: clean_text(name) for name in columns})


def build_documents(
    df: DataFrame, fields: Mapping[str, ColumnOrName], output_col: str = "doc"
) -> DataFrame:
    """Add a struct column built from `fields`, using its keys as field names, in order."""
    field_cols = [as_column(value).alias(field) for field, value in fields.items()]
    return df.withColumn(output_col, F.struct(*field_cols))


def _format_timestamps(value: Column, data_type: DataType) -> Column:
    if "timestamp" not in data_type.simpleString():
        return value
    if isinstance(data_type, StructType):
        fields = [
            _format_timestamps(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _format_timestamps(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, v: _format_timestamps(v, data_type.valueType)
        )
    return iso_time(value, zoned=isinstance(data_type, TimestampType))


def serialize_documents(
    df: DataFrame, doc_col: str = "doc", output_col: str = "jsn"
) -> DataFrame:
    """Replace a struct or array column with single-line JSON, omitting null fields.

    Timestamps at any depth keep microsecond precision; `to_json` alone truncates to milliseconds.
    """
    json_text = to_sparse_json(
        _format_timestamps(F.col(doc_col), df.schema[doc_col].dataType)
    )
    return df.withColumn(doc_col, json_text).withColumnRenamed(doc_col, output_col)


def sparse_json(df: DataFrame, json_col: str = "jsn") -> DataFrame:
    """Strip null fields from arbitrary JSON, adding the `stripped` result and `n_removed` count.

    Both are null when the input is null or invalid JSON.
    """
    validated = df.withColumn("_valid", F.when(is_json(json_col), F.col(json_col)))
    return validated.withColumns(
        {
            "stripped": strip_null_fields("_valid"),
            "n_removed": count_null_fields("_valid"),
        }
    ).drop("_valid")


def add_geojson_columns(df: DataFrame, wkt_col: str = "location") -> DataFrame:
    """Add `geojson` and `geometry_type` from a WKT column. Both are null if conversion fails."""
    converted = df.withColumn("geojson", geometry.wkt_to_geojson(wkt_col))
    return converted.withColumn("geometry_type", geometry.geometry_type("geojson"))
