"""Remove duplicate runs of lines, detected by winnowing over line hashes.

A window is a run of lines just long enough to count as a duplicate. Its minimum line hash is its
fingerprint (Schleimer et al., "Winnowing", 2003), so identical runs always select the same line.
Only fingerprints are joined. Matches are extended left and right into the surrounding windows, and
overlapping windows combine into complete runs.

Boilerplate such as a menu entry may match billions of times, so matches are not extended pairwise.
Instead, each extension is hashed and compared with the earliest one that has the same hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from struct import pack

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.columns import let
from docforge.llm.corpus import DOC_KEY_TYPE, join_doc_attributes, doc_key
from docforge.operators.joins import salted_join
from docforge.storage import stage

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_LINES_ARROW_TYPE = pa.struct(
    {"numbers": _INTS, "hashes": _LONGS, "words_before": _INTS, "minima": _INTS}
)
# A run spans lines `first` to `last`, or `top` to `bottom` including adjacent blank lines.
_RUN_FIELDS = ("top", "first", "last", "bottom", "hash")
_RUNS_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_RUN_FIELDS, pa.int64())))


def _signed_hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


@dataclass(frozen=True)
class _LineWindows:
    """Sliding windows over a text's non-blank lines. Positions index non-blank lines only."""

    min_lines: int
    min_words: int

    def _is_window(self, words_before: list[int], start: int, end: int) -> bool:
        """Check that the run is long enough, but would not be without its first or last line."""

        def meets_min_length(start: int, end: int) -> bool:
            n_words = words_before[end] - words_before[start]
            return end - start >= self.min_lines or n_words >= self.min_words

        return meets_min_length(start, end) and not (
            meets_min_length(start + 1, end) and meets_min_length(start, end - 1)
        )

    def _from(self, words_before: list[int], start: int) -> Iterator[range]:
        for end in range(start + 1, min(start + self.min_lines + 1, len(words_before))):
            if self._is_window(words_before, start, end):
                yield range(start, end)

    def winnow(self, text: bytes | None) -> tuple[list[int], ...]:
        """Return line numbers, hashes, cumulative word counts and positions of window minima."""
        lines = [line.strip() for line in (text or b"").split(b"\n")]
        numbers = [line_number for line_number, line in enumerate(lines) if line]
        hashes = [_signed_hash(lines[line_number]) for line_number in numbers]
        words_before = [
            0,
            *accumulate(len(lines[line_number].split()) for line_number in numbers),
        ]
        minima = {
            min(window, key=hashes.__getitem__)
            for start in range(len(hashes))
            for window in self._from(words_before, start)
        }
        return numbers, hashes, words_before, sorted(minima)

    def extend(
        self,
        numbers: list[int],
        hashes: list[int],
        words_before: list[int],
        matched: list[int],
    ) -> Iterator[tuple[int, ...]]:
        """Yield the `_RUN_FIELDS` of every window that contains a matched position."""
        windows = {
            window
            for pos in matched
            for start in range(max(pos - self.min_lines + 1, 0), pos + 1)
            for window in self._from(words_before, start)
            if pos in window
        }
        padded_numbers = [numbers[0] - 1, *numbers, numbers[-1] + 1]
        for window in windows:
            prev_line, *window_lines, next_line = padded_numbers[
                window.start : window.stop + 2
            ]
            packed_hashes = pack(
                f"<{len(window)}q", *hashes[window.start : window.stop]
            )
            yield prev_line + 1, window_lines[0], window_lines[
                -1
            ], next_line - 1, _signed_hash(packed_hashes)


def _winnow_documents(docs: DataFrame, windows: _LineWindows) -> DataFrame:
    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [windows.winnow(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                {"doc": batch["doc"], "lines": pa.array(results, _LINES_ARROW_TYPE)}
            )

    lines_schema = "numbers: array<int>, hashes: array<long>, words_before: array<int>, minima: array<int>"
    texts = docs.select(doc_key(), F.col("text").cast("binary").alias("text"))
    winnowed = texts.mapInArrow(
        winnow, f"doc {DOC_KEY_TYPE}, lines struct<{lines_schema}>"
    )
    return winnowed.select("doc", "lines.*")


def _find_matched_positions(lines: DataFrame) -> DataFrame:
    """Return, per `doc`, the positions of fingerprints selected more than once in the corpus."""
    selected = F.transform(
        "minima",
        lambda pos: F.struct(pos.alias("place"), F.col("hashes")[pos].alias("hash")),
    )
    fingerprints = lines.select("doc", F.inline(selected))
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    matches = salted_join(fingerprints, duplicate_hashes, "hash", "left_semi")
    return matches.groupBy("doc").agg(F.collect_set("place").alias("matched"))


def _extend_matches(
    lines: DataFrame, matched: DataFrame, windows: _LineWindows
) -> DataFrame:
    """Return `doc` and the `_RUN_FIELDS` for every window that contains a match."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [
                list(windows.extend(**row))
                for row in batch.drop_columns("doc").to_pylist()
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "runs": pa.array(runs, _RUNS_ARROW_TYPE)}
            )

    run_schema = ", ".join(f"{field}: bigint" for field in _RUN_FIELDS)
    schema = f"doc {DOC_KEY_TYPE}, runs array<struct<{run_schema}>>"
    with_matches = lines.drop("minima").join(matched.hint("shuffle_hash"), "doc")
    return with_matches.mapInArrow(extend, schema).select("doc", F.inline("runs"))


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    start = F.struct("doc", "first")
    earliest = runs.groupBy("hash").agg(F.min(start).alias("earliest"))
    duplicates = salted_join(runs, earliest, "hash", "inner").where(
        start > F.col("earliest")
    )
    # A blank line is in both sets only if the lines above and below it are both removed.
    line_ranges = F.sequence("top", "last"), F.sequence("first", "bottom")
    removed = F.array_intersect(
        *(F.flatten(F.collect_set(lines)) for lines in line_ranges)
    )
    return duplicates.groupBy("doc").agg(
        F.sort_array(removed).cast("array<int>").alias("removed")
    )


def _remove_lines(attrs: Column, name: str) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), attrs["removed"]
        )
        return F.array_join(F.transform(retained_indices, lambda idx: lines[idx]), "\n")

    return {
        "text": F.when(attrs.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), rebuild_text)
        ),
        name: F.coalesce(attrs["removed"], F.array()),
    }


def remove_duplicate_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    name: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate runs from `text` and add their zero-based line numbers as column `name`.

    A line is removed if it belongs to a run of at least `min_lines` lines or `min_words` words that
    also starts earlier, either in a document with a smaller id or in the same document. The first
    occurrence of every line is therefore kept. Lines are split on line feeds, stripped of leading
    and trailing whitespace, and compared by 64-bit hash. Blank lines are ignored when matching and
    are removed only between removed lines.

    Every row is returned; a fully duplicated document ends up with empty text. Null and empty
    texts are unchanged, and long texts are never truncated. Null ids sort first, and ties on id are
    broken by text hash. Duplicate rows get the same result, since neither precedes the other.
    Empty input returns no rows.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    windows = _LineWindows(min_lines, min_words)
    lines = stage(_winnow_documents(docs, windows))
    runs = stage(_extend_matches(lines, _find_matched_positions(lines), windows))
    return join_doc_attributes(
        docs, _find_duplicate_lines(runs), lambda attrs: _remove_lines(attrs, name)
    )
