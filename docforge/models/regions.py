"""Classify geographic points by weighted voting over a multi-resolution grid.

The grid has quarter-degree cells at its finest level and gets coarser at each level above. At each
level, a cell votes for the most frequent label in its 3x3 neighbourhood. A point's prediction sums
the votes of the cells containing it, with finer levels weighted more heavily. Fine cells therefore
dominate near borders where training data is dense, coarse cells where it is sparse, and label noise
is outvoted. This approximates k-nearest neighbours without pairwise comparisons, and the model size
is bounded regardless of data volume.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 4
# Column and row indices each fit in this many bits, so all cells are neighbours at the last level.
_LEVELS = 11
# Weight of each level's vote relative to the next finer level.
_DECAY = 0.7


def _cell_key(level: Column | int, column: Column, row: Column) -> Column:
    return (level * 2**_LEVELS + column) * 2**_LEVELS + row


def _finest_cell_key() -> Column:
    """Return the key of a point's finest cell, clamping out-of-range coordinates."""

    def to_grid_index(col_name: str, limit: int) -> Column:
        clamped = F.greatest(F.least(col_name, F.lit(limit)), F.lit(-limit))
        return F.floor((clamped + limit) * CELLS_PER_DEGREE)

    return _cell_key(0, to_grid_index("longitude", 180), to_grid_index("latitude", 90))


def _explode_levels(cells: DataFrame) -> DataFrame:
    """Explode each finest `cell` into one row per level, with its enclosing cell key as `area`."""
    level = F.col("level")
    column = F.shiftright("cell", _LEVELS)
    row = F.col("cell").bitwiseAND(2**_LEVELS - 1)
    parent_indices = (
        F.call_function("shiftright", index, level) for index in (column, row)
    )
    exploded = cells.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))
    )
    return exploded.withColumn("area", _cell_key(level, *parent_indices))


def train(points: DataFrame, label_col: str) -> DataFrame:
    """Train on `longitude`, `latitude` and `label_col`, returning one weighted vote per `area`."""
    counts = points.groupBy(
        _finest_cell_key().alias("cell"), F.col(label_col).alias("label")
    ).count()
    neighbours = [
        F.col("area") + _cell_key(0, *offset)
        for offset in product((-1, 0, 1), repeat=2)
    ]
    exploded = _explode_levels(counts).withColumn(
        "area", F.explode(F.array(*neighbours))
    )
    label_counts = exploded.groupBy("area", "level", "label").agg(
        F.sum("count").alias("tally")
    )
    # Add 1 to the denominator to down-weight majorities based on few samples.
    confidence = F.max("tally") / (F.sum("tally") + 1)
    return (
        label_counts.groupBy("area", "level")
        .agg(
            F.max_by("label", F.struct("tally", "label")).alias("label"),
            (confidence * F.pow(F.lit(_DECAY), "level"))
            .cast("decimal(18,12)")
            .alias("weight"),
        )
        .drop("level")
    )


def predict(model: DataFrame, points: DataFrame, output_col: str) -> DataFrame:
    """Add each point's predicted label as `output_col`. It is null only if the model is empty."""
    binned = points.withColumn("cell", _finest_cell_key())
    votes = _explode_levels(binned.select("cell").distinct()).join(model, "area")
    totals = votes.groupBy("cell", "label").agg(F.sum("weight").alias("total"))
    labels = totals.groupBy("cell").agg(
        F.max_by("label", F.struct("total", "label")).alias(output_col)
    )
    # Safe to broadcast: at most one label per finest cell (about a million) for any input size.
    return binned.join(F.broadcast(labels), "cell", "left").drop("cell")
