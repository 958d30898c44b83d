"""Field-level profiling of JSON documents.

A field path starts with `$`, followed by `.key` for each object level and `[]` for each array
level, e.g. `$.parent.mentions[].name`.
"""

import json
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from docforge.functions.columns import ColumnOrName, zero_if_null
from docforge.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    json_skeleton,
)
from docforge.operators.joins import lookup
from docforge.storage import stage

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
# Maps the first character of a skeleton token to its JSON type.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_SKELETON_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*":?|[\[\]{}]|\w+')
_PATHS_PER_BATCH = 1000


class _SchemaPath(NamedTuple):
    """A path in a declared schema. Inside an array, `value` is an array of all the path's values."""

    path: str
    data_type: DataType
    value: Column
    repeated: bool

    def as_array(self) -> Column:
        return self.value if self.repeated else F.array(self.value)

    def n_values(self) -> Column:
        if self.repeated:
            return zero_if_null(F.array_size(F.array_compact(self.value)))
        return self.value.isNotNull().cast("bigint")


def _descendant_paths(node: _SchemaPath) -> Iterator[_SchemaPath]:
    path, data_type, value, repeated = node
    children = []
    if isinstance(data_type, StructType):
        children = [
            _SchemaPath(f"{path}.{f.name}", f.dataType, value[f.name], repeated)
            for f in data_type
        ]
    elif isinstance(data_type, ArrayType):
        elements = F.flatten(F.array_compact(value)) if repeated else value
        children = [_SchemaPath(f"{path}[]", data_type.elementType, elements, True)]
    for child in children:
        yield child
        yield from _descendant_paths(child)


def _schema_paths(schema: StructType) -> list[_SchemaPath]:
    return list(_descendant_paths(_SchemaPath("$", schema, F.col("doc"), False)))


def parse_documents(docs: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `jsn` column into a `doc` struct with the given schema."""
    return docs.select(F.from_json("jsn", schema, STRICT_JSON_OPTIONS).alias("doc"))


def field_coverage(docs: DataFrame, schema: StructType) -> DataFrame:
    """Return document and value counts for each field of `schema` present in `doc`.

    `doc` must be a struct matching `schema`. Each task shuffles only one row of partial counts.
    """
    nodes = _schema_paths(schema)
    fields = {
        f"n{i}": node for i, node in enumerate(nodes) if not node.path.endswith("[]")
    }
    counts = docs.select(
        *(node.n_values().alias(name) for name, node in fields.items())
    )
    totals = [
        F.struct(
            F.lit(node.path).alias("path"),
            F.count_if(F.col(name) > 0).alias("n_docs"),
            F.sum(name).alias("n_values"),
        )
        for name, node in fields.items()
    ]
    coverage = counts.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
    return coverage.where(F.col("n_docs") > 0)


def field_cardinality(docs: DataFrame, schema: StructType) -> DataFrame:
    """Return total and approximate distinct value counts for each string field present in `doc`.

    `doc` must be a struct matching `schema`, optionally with all strings replaced by hashes.
    """
    string_fields = [
        F.struct(F.lit(node.path).alias("path"), node.as_array().alias("texts"))
        for node in _schema_paths(schema)
        if isinstance(node.data_type, StringType)
    ]
    by_path = docs.select(F.inline(F.array(*string_fields)))
    values = by_path.select("path", F.explode("texts").alias("text")).dropna()
    # Hash first so that empty strings are counted; the HLL sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64("text"), _SKETCH_BITS)
    return values.groupBy("path").agg(
        F.count("*").alias("n_values"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def _json_shape(json_col: ColumnOrName) -> Column:
    """Return a valid JSON object's skeleton, otherwise `{}`. Many documents usually share one."""
    return F.when(is_json_object(json_col), json_skeleton(json_col)).otherwise("{}")


def _parse_shape(shape: str) -> dict:
    """Parse a skeleton into nested dicts mapping each key or array index to (type, children)."""
    stack, key = [{}], None
    for token in _SKELETON_TOKEN.findall(shape)[1:-1]:
        if token in ("]", "}"):
            stack.pop()
        elif token.endswith(":"):
            key = json.loads(token[:-1]).encode(errors="replace").decode()
        else:
            parent, children = stack[-1], {}
            parent[len(parent) if key is None else key] = (
                _JSON_TYPES[token[0]],
                children,
            )
            key = None
            if token in ("[", "{"):
                stack.append(children)
    return stack[0]


def _typed_paths(shape: str) -> Iterator[tuple[str, str]]:
    """Yield (path, type) for every value. Traversal is iterative to support any nesting depth."""
    stack = [("$", _parse_shape(shape))]
    while stack:
        parent_path, container = stack.pop()
        for key, (json_type, children) in container.items():
            path = (
                f"{parent_path}.{key}" if isinstance(key, str) else f"{parent_path}[]"
            )
            yield path, json_type
            if children:
                stack.append((path, children))


def typed_path_hashes(json_col: ColumnOrName) -> Column:
    """Return the distinct 32-bit hashes of the (path, type) pairs in a JSON object.

    Built-in functions cannot traverse arbitrary nesting, so an Arrow UDF processes each distinct
    shape once per batch.
    """

    def hash_shape_paths(shape: str) -> list[int]:
        return list(
            {
                zlib.crc32(" ".join(typed_path).encode())
                for typed_path in _typed_paths(shape)
            }
        )

    @F.arrow_udf("array<bigint>")
    def path_hashes(shapes: pa.Array) -> pa.Array:
        encoded = shapes.dictionary_encode()
        hashes = pa.array(
            map(hash_shape_paths, encoded.dictionary.to_pylist()), pa.list_(pa.int64())
        )
        return hashes.take(encoded.indices)

    return path_hashes(_json_shape(json_col))


def _count_values_by_shape(doc_shapes: DataFrame) -> DataFrame:
    """Count values per shape, `path` and `json_type`, with each shape's `first_id` and `n_docs`."""

    def explode_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = enumerate(batch["shape"].to_pylist())
            values = (
                (i, *typed_path)
                for i, shape in shapes
                for typed_path in _typed_paths(shape)
            )
            while chunk := list(islice(values, _PATHS_PER_BATCH)):
                row_indices, paths, types = map(pa.array, zip(*chunk, strict=True))
                shape_stats = batch.drop_columns("shape").take(row_indices)
                yield shape_stats.append_column("path", paths).append_column(
                    "json_type", types
                )

    shapes = doc_shapes.groupBy("shape").agg(
        F.sha2("shape", 256).alias("shape_id"),
        F.min("id").cast("bigint").alias("first_id"),
        F.count("*").alias("n_docs"),
    )
    schema = (
        "shape_id string, first_id bigint, n_docs bigint, path string, json_type string"
    )
    values = shapes.mapInArrow(explode_paths, schema)
    return values.groupBy(*values.columns).count()


def _build_profile(value_counts: DataFrame) -> DataFrame:
    by_type = value_counts.groupBy("path", "json_type").agg(
        F.sum(F.col("n_docs") * F.col("count")).alias("n_values"),
        F.sum("n_docs").alias("n_docs"),
        F.min("first_id").alias("first_id"),
    )
    n_types = F.count_if(F.col("json_type") != "null").over(Window.partitionBy("path"))
    return by_type.withColumn("conflict", n_types > 1)


def mapping_profile(docs: DataFrame) -> DataFrame:
    """Profile the paths and JSON types in schemaless documents, flagging type conflicts."""
    return _build_profile(
        _count_values_by_shape(docs.select("id", _json_shape("jsn").alias("shape")))
    )


def type_conflicts(docs: DataFrame) -> DataFrame:
    """Return each document `id` and `path` where `json_type` differs from `usual_type`.

    `usual_type` is the type found in the most documents at that path, with ties broken
    alphabetically. Null is compatible with any type.
    """
    doc_shapes = stage(docs.select("id", _json_shape("jsn").alias("shape")))
    value_counts = stage(
        _count_values_by_shape(doc_shapes).where(F.col("json_type") != "null")
    )
    frequency_window = Window.partitionBy("path").orderBy(F.desc("n_docs"), "json_type")
    usual_type = F.first("json_type").over(frequency_window).alias("usual_type")
    conflict_paths = (
        _build_profile(value_counts)
        .where("conflict")
        .select("path", usual_type)
        .distinct()
    )
    with_usual_type = lookup(value_counts, stage(conflict_paths), "path", "inner")
    conflicts = F.collect_list(F.struct("path", "json_type", "usual_type")).alias(
        "conflicts"
    )
    mismatches = with_usual_type.where(F.col("json_type") != F.col("usual_type"))
    ids = doc_shapes.select("id", F.sha2("shape", 256).alias("shape_id"))
    doc_conflicts = lookup(
        ids, stage(mismatches.groupBy("shape_id").agg(conflicts)), "shape_id", "inner"
    )
    return doc_conflicts.select("id", F.inline("conflicts"))
