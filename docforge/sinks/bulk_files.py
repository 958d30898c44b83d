"""Write bulk requests to text files or a table so that they can be sent later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.text import byte_length
from docforge.operators.layout import partition_columns
from docforge.session import unless_configured
from docforge.sinks.tables import read_or_empty
from docforge.storage import REQUEST_WRITE_OPTIONS, claim_output_path, staged_groups

# Number of consecutive batches per `range` partition. Each is committed and listed separately.
BATCHES_PER_RANGE = 10_000
# Use small splits: each write task sorts its requests, which are about 10x their staged size.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def write_bulk_files(
    requests: DataFrame,
    path: str,
    compression: str = "none",
    n_batches: int | None = None,
) -> None:
    """Overwrite `path` with one UTF-8 file per request, containing exactly the request body.

    Files are partitioned by range and batch, e.g. `range=1/batch_id=10007`. If the job is
    interrupted, only the earlier ranges are present until it is rerun.
    `compression` is a Spark text writer codec, such as `gzip`, that Spark decompresses on read.
    Requests are staged by range first, unless `n_batches`, numbered from 0, fit in a single range.
    """
    # Strip the trailing newline, since the text writer adds it back.
    body = F.substring(
        F.col("request").cast("binary"), 1, F.octet_length("request") - 1
    )
    files_df = requests.select(
        F.expr(f"batch_id div {BATCHES_PER_RANGE}").alias("range"),
        "batch_id",
        body.cast("string").alias("body"),
    )
    spark = requests.sparkSession
    is_partitioned = bool(partition_columns(requests))
    if n_batches is not None and n_batches <= BATCHES_PER_RANGE:
        range_dfs = [files_df]
    else:
        range_dfs = list(
            staged_groups(
                files_df, "range", is_partitioned, options=REQUEST_WRITE_OPTIONS
            )
        )
    for i, range_df in enumerate(range_dfs or [files_df.limit(0)]):
        writer = range_df.write.partitionBy("range", "batch_id")
        writer = writer.options(
            partitionOverwriteMode="static", compression=compression
        )
        with unless_configured(spark, _SMALL_SPLIT_CONF):
            writer.mode("append" if i else "overwrite").text(
                claim_output_path(spark, path)
            )


def write_request_table(
    requests: DataFrame, path: str, lie_together: bool = False
) -> DataFrame:
    """Write requests and their `n_bytes` to a table partitioned by `index_name`, and read it back.

    Only the partitions present in `requests` are overwritten. Set `lie_together` to skip the
    shuffle when the requests are already co-located by index.
    """
    with_size = requests.withColumn("n_bytes", byte_length("request"))
    # Without rebalancing, every task would write a small file to every index partition.
    partitioned = (
        with_size if lie_together else with_size.hint("rebalance", "index_name")
    )
    writer = partitioned.write.partitionBy("index_name")
    writer = writer.options(
        **REQUEST_WRITE_OPTIONS, partitionOverwriteMode="dynamic"
    ).mode("overwrite")
    writer.parquet(claim_output_path(requests.sparkSession, path))
    return read_or_empty(requests.sparkSession, path, with_size.schema)
