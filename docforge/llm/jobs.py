"""Jobs that each apply one corpus operator to the full tables stored at a location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    pii,
    quality,
    sharding,
    warc,
)
from docforge.llm.corpus import bounded_sample
from docforge.llm.fingerprints import fingerprint
from docforge.llm.tokens import Tokenizer
from docforge.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from docforge.sources.schemas import INT, LONG, TEXT, columns
from docforge.sources.tables import read_table
from docforge.storage import join_path, output_folder

__all__ = [
    "similar_documents",
    "shard_documents",
    "pseudonymise_documents",
    "deduplicate_lines",
    "filter_urls",
    "find_contamination",
    "score_documents",
    "fingerprint_documents",
    "archive_pages",
    "restore_pages",
    "pack_documents",
    "training_batches",
]

SCHEMAS = {
    "documents": columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "labels": columns(doc_id=LONG, quality=INT),
    "benchmark": columns(item_id=LONG, text=TEXT),
    "pages": columns(page_id=LONG, url=TEXT, html=TEXT),
    "url_rules": columns(host=TEXT, path=TEXT, verdict=TEXT),
}
# (host, path, verdict) rules used when no rules table is provided.
DEFAULT_URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
ARCHIVES_FOLDER = "archives"
QUALITY_THRESHOLD = 0.7
SURROGATE_SECRET_CONF = "spark.docforge.surrogates.secret"


def read_corpus_table(
    spark: SparkSession, location: str, table: str = "documents"
) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, enforcing its declared schema."""
    return read_table(spark, location, table, schema=SCHEMAS[table])


def similar_documents(
    spark: SparkSession, location: str, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents into connected components by five-word shingle similarity."""
    return jaccard_join.jaccard_join(read_corpus_table(spark, location), threshold)


def shard_documents(
    spark: SparkSession, location: str, n_regions: int = 2
) -> DataFrame:
    """Shard documents by id, with four shards per region, and assign slots within each shard.

    `size` is the text length in bytes including its terminator; null text counts as empty.
    `grown_shard` is the document's shard after adding one more shard in a new region.
    """
    encoded = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(encoded).cast("bigint") + 1).alias("size")
    checksum = F.crc32(encoded).alias("text_crc32")
    docs = read_corpus_table(spark, location).select("doc_id", size, checksum)
    topology, grown_topology = (
        sharding.regular_topology(4 * n_regions + n_extra, 2, 2) for n_extra in (0, 1)
    )
    with_grown_shard = sharding.assign_shards(docs, grown_topology).withColumnRenamed(
        "shard", "grown_shard"
    )
    sharded = sharding.assign_slots(sharding.assign_shards(with_grown_shard, topology))
    strategy = F.lit("key").alias("law")
    return sharded.select(
        *docs.columns, strategy, "shard", "slot", "grown_shard", "region", "rack"
    )


def pseudonymise_documents(spark: SparkSession, location: str) -> DataFrame:
    """Replace PII in every document with surrogates keyed by `spark.docforge.surrogates.secret`."""
    docs = read_corpus_table(spark, location).select("doc_id", "text")
    pseudonymised = pii.replace_personal_data(
        docs, spark.conf.get(SURROGATE_SECRET_CONF, None)
    )
    return pseudonymised.withColumn("n_replaced", F.size("replaced_kinds"))


def deduplicate_lines(
    spark: SparkSession, location: str, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines from the corpus, keeping the first occurrence."""
    docs = read_corpus_table(spark, location).select("doc_id", "text")
    deduplicated = line_dedup.remove_duplicate_runs(docs, min_lines, min_words)
    return deduplicated.withColumn("n_removed_lines", F.size("removed_lines"))


def filter_urls(
    spark: SparkSession, location: str, rules_location: str | None = None
) -> DataFrame:
    """Mark each page as allowed or blocked by URL, using a `url_rules` table or the defaults."""
    if rules_location:
        rules = read_corpus_table(spark, rules_location, "url_rules")
    else:
        default_rules = F.array(
            *(F.struct(*map(F.lit, rule)) for rule in DEFAULT_URL_RULES)
        )
        rules = spark.tvf.inline(default_rules).toDF(*SCHEMAS["url_rules"].names)
    pages = read_corpus_table(spark, location, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def find_contamination(
    spark: SparkSession, location: str, threshold: float = 0.75
) -> DataFrame:
    """Report which items from the `benchmark` table each document contains."""
    docs, benchmark = (
        read_corpus_table(spark, location, t) for t in ("documents", "benchmark")
    )
    matches = F.col("benchmark_items")
    return decontamination.find_benchmark_items(docs, benchmark, threshold).select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        F.size(matches).alias("n_items"),
        F.coalesce(F.array_max(matches["containment"]), F.lit(0.0)).alias(
            "containment"
        ),
        matches,
    )


def _is_held_out() -> Column:
    """Return a predicate selecting the 25% of ids held out for testing."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, sample_rows: int = quality.SAMPLE_ROWS
) -> quality.QualityModel:
    """Fit a quality model using positive labels (1) outside the holdout set. Label 0 is ignored."""
    positive_ids = labels.where((F.col("quality") == 1) & ~_is_held_out()).select(
        "doc_id"
    )
    sampled_ids = F.broadcast(
        bounded_sample(positive_ids, F.col("doc_id"), sample_rows)
    )
    positive_docs = docs.join(sampled_ids, "doc_id", "left_semi")
    return quality.fit_quality_model(positive_docs, docs, sample_rows=sample_rows)


def score_documents(
    spark: SparkSession, location: str, sample_rows: int = quality.SAMPLE_ROWS
) -> DataFrame:
    """Fit a quality model using the `labels` table and score every document."""
    docs, labels = (
        read_corpus_table(spark, location, t) for t in ("documents", "labels")
    )
    scored = quality.score_quality(docs, fit_on_labels(docs, labels, sample_rows))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def fingerprint_documents(spark: SparkSession, location: str) -> DataFrame:
    """Compute an order-independent fingerprint of each document's paragraphs."""
    docs = read_corpus_table(spark, location)
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def archive_pages(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `<output>/archives` and read back the record metadata."""
    folder = join_path(output_folder(spark, output), ARCHIVES_FOLDER)
    warc.write_archives(read_corpus_table(spark, location, "pages"), folder)
    output_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return warc.read_archives(spark, folder).select(*output_cols)


def restore_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read all pages, including their HTML, from the output of `archive_pages`."""
    return warc.read_pages(spark, join_path(location, ARCHIVES_FOLDER))


def pack_documents(
    spark: SparkSession,
    location: str,
    vocabulary: str | None = None,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token of every document to a training batch, minimizing padding."""
    docs = read_corpus_table(spark, location)
    tokenizer = Tokenizer.load(vocabulary)
    return packing.plan_batches(docs, tokenizer, max_length, n_buckets, token_budget)


def training_batches(
    spark: SparkSession,
    location: str,
    vocabulary: str | None = None,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Build the training batches planned by `pack_documents`, with padded token ids."""
    docs = read_corpus_table(spark, location)
    tokenizer = Tokenizer.load(vocabulary)
    plan = packing.plan_batches(docs, tokenizer, max_length, n_buckets, token_budget)
    return packing.fill_batches(docs, plan, tokenizer)
