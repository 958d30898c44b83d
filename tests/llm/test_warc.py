import hashlib
import struct
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from docforge.llm import warc_format
from docforge.llm.warc import read_archives, read_pages, write_archives
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import create_df, collect_row_counts

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


def page(seed):
    return (
        seed,
        f"https://example.org/{seed}",
        f"<nav>{generate_text(0, 150)}</nav><p>{generate_text(seed)}</p>",
    )


def test_edge_case_pages_round_trip_and_large_duplicates_revisit_highest_id(
    spark, output
):
    originals = [
        (3, "http://a/3", LARGE),
        (3, "http://a/3", LARGE),
        (4, "http://a/é", SMALL),
        (5, None, SMALL),
        (6, "http://a/6", None),
        (None, None, ""),
        (7, "http://a/7", "\r\n\r\nWARC/1.1\r\n\x00😀\r\n\r\n"),
        (8, "http://a/8", generate_text(8, 200_000)),
    ]
    duplicates = [
        (1, "http://a/1", LARGE),
        (-2, None, LARGE),
        (None, "http://a/", LARGE),
    ]
    write_archives(
        with_clashing_columns(create_df(spark, originals + duplicates, PAGE_SCHEMA)),
        output,
    )

    def build_expected_record(page_id, url, html, is_duplicate):
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if is_duplicate else ("response", payload)
        digest = hashlib.sha1(payload).hexdigest()
        return (
            page_id,
            url,
            *type_and_payload,
            len(payload),
            digest,
            3 if is_duplicate else None,
        )

    records_df = read_archives(spark, output).drop("archive", "offset", "stored_bytes")
    assert collect_row_counts(records_df) == Counter(
        build_expected_record(*row, row in duplicates) for row in originals + duplicates
    )
    expected_pages = Counter(
        (page_id, url, html or "") for page_id, url, html in originals + duplicates
    )
    assert collect_row_counts(read_pages(spark, output)) == expected_pages


def test_revisit_with_missing_response_raises(spark, tmp_path):
    duplicate, original = (
        {"page_id": page_id, "url": None, "payload": b"<p>"} for page_id in (1, 2)
    )
    revisit = warc_format.format_record(duplicate, "2024-05-01T00:00:00Z", original)
    (tmp_path / "alone.warc.zst").write_bytes(zstandard.compress(revisit))
    with pytest.raises(Exception, match="Page 1 revisits a missing response"):
        read_pages(spark, str(tmp_path)).collect()


def test_archives_embed_dictionary_and_records_decompress_independently(spark, output):
    pages_df = create_df(spark, map(page, range(300)), PAGE_SCHEMA)
    write_archives(
        pages_df,
        output,
        datetime(2024, 5, 1, tzinfo=timezone.utc),
        archive_bytes=30_000,
    )
    records = read_archives(spark, output).collect()
    paths = list(Path(output).glob("*.warc.zst"))
    assert len(records) == 300 and len(paths) > 1
    for path in paths:
        archive = path.read_bytes()
        magic, dict_size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
        )
        frame_spans = sorted(
            (r.offset, r.stored_bytes) for r in records if r.archive.endswith(path.name)
        )
        decompressed_records = [
            decompressor.decompress(archive[offset : offset + size])
            for offset, size in frame_spans
        ]
        assert decompressor.stream_reader(
            archive, read_across_frames=True
        ).read() == b"".join(decompressed_records)
        assert all(
            b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n" in record
            for record in decompressed_records
        )
        assert sum(size for _, size in frame_spans) < 0.5 * sum(
            len(zstandard.compress(r)) for r in decompressed_records
        )


def test_empty_input_writes_no_archives_and_existing_output_is_rejected(spark, output):
    write_archives(create_df(spark, [], PAGE_SCHEMA), output)
    assert read_archives(spark, output).isEmpty() and not list(
        Path(output).glob("*.zst")
    )
    assert read_pages(spark, output).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_archives(create_df(spark, [page(1)], PAGE_SCHEMA), output)


def test_url_is_escaped_to_prevent_header_injection():
    malicious_page = {"page_id": 1, "url": "http://a/ b\r\nPage-ID: 2", "payload": b""}
    parsed = warc_format.parse_record(
        warc_format.format_record(malicious_page, "2024-05-01T00:00:00Z")
    )
    assert (parsed["page_id"], parsed["url"]) == (1, "http://a/%20b%0D%0APage-ID:%202")


def test_detects_corrupt_records_and_truncated_frames():
    # The records and frames below are corrupted on purpose.
    record = warc_format.format_record(
        {"page_id": 1, "url": None, "payload": b"<p>"}, "2024"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_format.parse_record(record.replace(b"<p>", b"<b>"))
    with pytest.raises(ValueError, match="length"):
        warc_format.parse_record(record[:-1])
    for truncated_frame in (
        zstandard.compress(record)[:-3],
        warc_format.skippable_frame(b"abc")[:-1],
    ):
        with pytest.raises(ValueError, match="ends inside"):
            list(warc_format.iter_archive_records(memoryview(truncated_frame)))
