import pytest

from docforge.plans.document_tables import account_documents
from docforge.plans.exports import export_tweets
from docforge.sources.schemas import SCHEMAS, SourceError
from docforge.sources.tables import load_sources, read_table, table_path
from docforge.sources.text_dumps import write_text_dump
from tests.awkward_tables import TABLES, account, tweet
from tests.support import get_physical_plan, create_df, collect_row_counts, write_tables


def write_hashtags(spark, data_dir, row, schema, file_format="parquet"):
    df = create_df(spark, [row], schema)
    path = table_path(data_dir, "hashtags", file_format)
    if file_format == "csv":
        write_text_dump(df, path)
    else:
        df.write.save(path, file_format)


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_columns_are_resolved_by_name_in_every_format(spark, tmp_path, file_format):
    extra_column_dir = str(tmp_path / "wide")
    missing_column_dir = str(tmp_path / "narrow")
    write_hashtags(
        spark,
        extra_column_dir,
        ("a", "x", 1),
        "value string, `ex.tra` string, id bigint",
        file_format,
    )
    assert collect_row_counts(
        read_table(spark, extra_column_dir, "hashtags", file_format)
    ) == {(1, "a"): 1}
    write_hashtags(
        spark, missing_column_dir, (1, "value"), "id bigint, other string", file_format
    )
    with pytest.raises(SourceError, match="no column value"):
        read_table(spark, missing_column_dir, "hashtags", file_format)


def test_narrow_types_are_widened_and_extra_columns_ignored(spark, output):
    write_hashtags(spark, output, (True, "a", 1), "extra boolean, VALUE string, id int")
    hashtags_df = read_table(spark, output, "hashtags")
    assert hashtags_df.schema == SCHEMAS["hashtags"]
    assert collect_row_counts(hashtags_df) == {(1, "a"): 1}


@pytest.mark.parametrize(
    ("row", "schema", "message"),
    [
        ((1,), "id bigint", "no column value"),
        (("1", "a"), "id string, value string", "hashtags.id is string"),
        ((1.0, "a"), "id double, value string", "hashtags.id is double"),
    ],
)
def test_missing_or_incompatible_column_raises(spark, output, row, schema, message):
    write_hashtags(spark, output, row, schema)
    with pytest.raises(SourceError, match=message):
        read_table(spark, output, "hashtags")


def test_missing_table_raises(spark, output):
    with pytest.raises(SourceError, match="Table tweets is missing"):
        load_sources(spark, output)


@pytest.mark.parametrize(
    ("job", "broken", "message"),
    [
        (
            export_tweets,
            {"tweets": [tweet("a"), tweet("A"), tweet("a")]},
            "tweets has the id 'a'",
        ),
        (
            account_documents,
            {"accounts": [account(1), account(1)]},
            "accounts has the id '1'",
        ),
    ],
)
def test_duplicate_id_raises(spark, output, job, broken, message):
    with pytest.raises(SourceError, match=message):
        job(spark, write_tables(output, **TABLES | broken))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_other_formats_match_parquet(spark, awkward, output, file_format):
    tweets_df = read_table(spark, awkward, "tweets")
    path = table_path(output, "tweets", file_format)
    if file_format == "csv":
        write_text_dump(tweets_df, path)
    else:
        tweets_df.write.save(
            path, file_format, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
    assert collect_row_counts(
        read_table(spark, output, "tweets", file_format)
    ) == collect_row_counts(tweets_df)


def test_filters_and_projections_are_pushed_down(spark, small):
    plan = get_physical_plan(
        read_table(spark, small, "tweets").where("parent_id IS NULL").select("id")
    )
    assert "PushedFilters: [IsNull(parent_id)]" in plan
    assert "ReadSchema: struct<id:string,parent_id:string>" in plan
