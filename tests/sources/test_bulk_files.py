from docforge.sources import bulk_files
from docforge.sources.bulk_files import load_bulk_files
from docforge.sources.schemas import LONG, columns
from tests.support import collect_as_dict, get_parquet_codecs, collect_row_counts

SCHEMA = columns(n=LONG)


def action(doc_id, op_type="create"):
    return f'{{ "{op_type}": {{ "_index": "cards", "_id": "{doc_id}" }} }}'


def test_unpaired_and_malformed_lines_are_quarantined(spark, tmp_path, output):
    # Synthetic archive with deliberately corrupt records.
    lines = [
        '{"n":0}',
        action("a"),
        '{"n":1}',
        action("b"),
        action("c"),
        '{"n":',
        action("d", "delete"),
        action("e", "index"),
        '{"n":"text"}',
        action("f")[:-3],
        "{}",
        action("g", "index"),
        '{"n":7,"unknown":true}',
        action("h"),
    ]
    archive = tmp_path / "archive.ndjson"
    archive.write_text("\n".join(lines) + "\n")
    loaded_df = load_bulk_files(spark, str(archive), SCHEMA, output)
    assert set(collect_row_counts(loaded_df, "action", "doc_id", "doc.n")) == {
        ("create", "a", 1),
        ("delete", "d", None),
        ("index", "g", 7),
    }
    quarantine_df = spark.read.parquet(f"{output}/sorted_into=quarantine")
    assert collect_as_dict(quarantine_df, "line_number", "problem") == {
        1: "unpaired_document",
        4: "unpaired_action",
        6: "unreadable_document",
        9: "unreadable_document",
        11: "unreadable_action",
        14: "unpaired_action",
    }


def test_lines_are_never_paired_across_files(spark, tmp_path, output):
    archive = tmp_path / "archive"
    archive.mkdir()
    (archive / "1.ndjson").write_text(action("a") + "\n")
    (archive / "2.ndjson").write_text("{}\n")
    assert load_bulk_files(spark, str(archive), SCHEMA, output).isEmpty()
    assert spark.read.parquet(f"{output}/sorted_into=quarantine").count() == 2


def test_range_partitions_load_into_zstd_table_without_staging(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.delattr(bulk_files, "scratch_folder")
    for range_id in range(2):
        partition_dir = tmp_path / "archive" / f"range={range_id}"
        partition_dir.mkdir(parents=True)
        # The last line is deliberately unpaired.
        (partition_dir / "body.ndjson").write_text(
            f'{action(range_id)}\n{{"n":{range_id}}}\n{{}}\n'
        )
    for _ in range(2):
        loaded_df = load_bulk_files(spark, str(tmp_path / "archive"), SCHEMA, output)
    assert collect_row_counts(loaded_df, "doc_id", "doc.n") == {
        ("0", 0): 1,
        ("1", 1): 1,
    }
    assert spark.read.parquet(f"{output}/sorted_into=quarantine").count() == 2
    assert get_parquet_codecs(output) == {"ZSTD"}
