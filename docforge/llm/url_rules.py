"""Allow or block URLs by any number of host and path rules, using a sort-merge range join.

With host labels reversed, a domain and all its subdomains share a key prefix, so they form an
interval of the sorted keys. The same holds for path prefixes. These intervals are always nested
or disjoint. A sweep over the sorted interval endpoints and keys pushes a rule when its interval
opens and pops it when it closes, so the stack holds exactly the rules that match the current key.
The first sweep finds each URL's matching rule hosts, and the second finds the longest matching
path rule for each of those hosts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.llm.corpus import unique_column_name
from docforge.operators.joins import salted_join
from docforge.storage import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PUSH, _LOOK, _POP = 1, 0, -1
# This byte never occurs in UTF-8, so appending it to a prefix bounds all keys with that prefix.
_UPPER_BOUND_SUFFIX = b"\xff"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column | str) -> Column:
    """Map `www.example.org` to `org.example.www.`. The final dot prevents partial label matches."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(host: Column | str, path: Column | str) -> Column:
    return F.concat(host, F.lit("/"), path).cast("binary")


def _prefix_range_join(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each matched `point` with the `stack` of intervals containing it, outermost first.

    Each `interval` has a unique `key` and contains all keys with that prefix. Events are
    range-partitioned, which may split equal keys across partitions. Each partition is swept
    independently after reopening the intervals that extend into it.
    """
    pushes = intervals.withColumn("step", F.lit(_PUSH))
    pops = intervals.withColumns(
        {"key": F.concat("key", F.lit(_UPPER_BOUND_SUFFIX)), "step": F.lit(_POP)}
    )
    lookups = points.withColumn("step", F.lit(_LOOK))
    events = pushes.unionByName(pops).unionByName(lookups, allowMissingColumns=True)
    order = F.col("key"), F.col("step").desc()
    partitioned = events.repartitionByRange(*order, "point").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = stage(partitioned)
    reopened = (
        partitioned.where(F.col("step") != _LOOK)
        .groupBy("interval")
        .agg(
            F.min("key").alias("key"),
            F.min("range").alias("first"),
            F.max("range").alias("last"),
        )
        .where(F.col("first") < F.col("last"))
        .withColumn("range", F.explode(F.sequence(F.col("first") + 1, "last")))
        .select("key", "interval", F.lit(_PUSH).alias("step"), "range")
    )
    events = partitioned.unionByName(reopened, allowMissingColumns=True)
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(window).alias("height")
    max_height = (
        events.where(F.col("step") != _LOOK)
        .select(height)
        .agg(F.max("height"))
        .first()[0]
    )

    def get_interval_at(level: int) -> Column:
        is_push = (F.col("step") == _PUSH) & (F.col("height") == level)
        return F.last(F.when(is_push, F.col("interval")), ignorenulls=True).over(window)

    stack_entries = F.array(*map(get_interval_at, range(1, (max_height or 1) + 1)))
    return (
        events.select("*", height)
        .withColumn("stack", F.slice(stack_entries, 1, F.col("height").cast("int")))
        .where((F.col("step") == _LOOK) & (F.col("height") > 0))
        .select("point", "stack")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by normalized `host` and `path`, preferring `block`."""
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    valid_rules = rules.where(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        verdict.alias("verdict")
    )


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `address`, best `rule` and `verdict` for each distinct matched `host` and `path`."""
    host_matches = _prefix_range_join(
        addresses.select(
            _host_key("host").alias("key"), F.struct("host", "path").alias("point")
        ),
        rules.select(
            _host_key("host").alias("key"), F.col("host").alias("interval")
        ).distinct(),
    ).select("point", F.explode("stack").alias("rule_host"))
    path_matches = _prefix_range_join(
        host_matches.select(_path_key("rule_host", "point.path").alias("key"), "point"),
        rules.select(
            _path_key("host", "path").alias("key"), F.struct("*").alias("interval")
        ),
    )
    rule = F.element_at("stack", -1)
    rule_name = F.concat(rule["host"], rule["path"])
    rank = F.length(rule_name), F.length(rule["host"])
    best_rule = F.max(
        F.struct(*rank, rule_name.alias("rule"), rule["verdict"].alias("verdict"))
    )
    address = F.concat("point.host", "point.path").alias("address")
    best_matches = path_matches.groupBy(address).agg(best_rule.alias("best"))
    return best_matches.select("address", "best.rule", "best.verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased
    and any userinfo or port retained. The path continues to `?`, `#` or the end. Both are empty
    for a null URL or one without `://`. URLs are never truncated, and duplicate rows are preserved.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`) columns. A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The rule with the longest
    combined host and path takes precedence; ties go to the longer host, then to `block`. If no
    rule matches, `rule` is null and the verdict is `default`. A null path matches all paths. Rules
    with a null host or an invalid verdict are ignored. Either DataFrame may be empty, and neither
    is broadcast.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}, not {default}")
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.select(
        F.struct("*").alias("page"),
        _lower_ascii(host).alias("host"),
        path.alias("path"),
    ).withColumn("address", F.concat("host", "path"))
    matches = _find_best_matching_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    )
    fields = ("host", "path", "rule", "verdict")
    temp_col = unique_column_name(pages)
    joined = salted_join(parsed, matches, "address").fillna({"verdict": default})
    unpacked = joined.select("page.*", F.struct(*fields).alias(temp_col))
    return unpacked.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
