from datetime import datetime, timezone

from docforge.functions.text import byte_length, clean_text, iso_time, single_line
from tests.support import evaluate_expression, settings

CLEANED_BY_INPUT = {
    '""a"b""': 'a"b',
    '"opens only': "opens only",
    'closes only"': "closes only",
    "a\\nb": "a b",
    "a\nb": "a\nb",
    ' "a" ': ' "a" ',
    '"""': "",
    "C:\\new": "C: ew",
    "\\\\n": "\\ ",
    "\\N": "\\N",
    '\\n"a"\\n': ' "a" ',
    "“curly”": "“curly”",
    "": "",
    None: None,
}


def test_clean_text_strips_outer_quotes_then_replaces_escaped_newlines(spark):
    assert evaluate_expression(spark, clean_text, list(CLEANED_BY_INPUT)) == list(
        CLEANED_BY_INPUT.values()
    )


def test_clean_text_is_idempotent(spark):
    cleaned = list(CLEANED_BY_INPUT.values())
    assert evaluate_expression(spark, clean_text, cleaned) == cleaned


def test_single_line_replaces_each_line_break_with_a_space(spark):
    assert evaluate_expression(spark, single_line, ["a\r\nb", "a\\nb", None]) == [
        "a  b",
        "a\\nb",
        None,
    ]


def test_byte_length_counts_utf8_bytes(spark):
    assert evaluate_expression(spark, byte_length, ["", "é", "😀", None]) == [
        0,
        2,
        4,
        None,
    ]


def test_iso_time_trims_trailing_zeros_only_from_fractional_seconds(spark):
    timestamps = [datetime(2020, 10, 10, 0, 0, 0, micros) for micros in (0, 120_000, 1)]
    assert evaluate_expression(
        spark, iso_time, [*timestamps, None], "timestamp_ntz"
    ) == [
        "2020-10-10T00:00:00",
        "2020-10-10T00:00:00.12",
        "2020-10-10T00:00:00.000001",
        None,
    ]


def test_timestamp_ntz_in_dst_gap_is_not_shifted(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Vienna"}):
        formatted = evaluate_expression(
            spark, iso_time, [datetime(2024, 3, 31, 2, 30)], "timestamp_ntz"
        )
    assert formatted == ["2024-03-31T02:30:00"]


def test_zoned_timestamp_includes_utc_offset(spark):
    instant = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Vienna"}):
        formatted = evaluate_expression(
            spark, lambda ts: iso_time(ts, zoned=True), [instant], "timestamp"
        )
    assert formatted == ["2024-01-01T11:00:00+01:00"]
