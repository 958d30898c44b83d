import random
import re
from collections import Counter

from docforge.llm.url_rules import apply_url_rules
from tests.llm.corpora import has_clashing_columns, with_clashing_columns
from tests.support import get_physical_plan, create_df, collect_row_counts

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.net/",
    "://",
    "http://a.net",
    "http://a.net?x=/",
    "HTTP://B.A.NET/A#/b",
    "http://É.net/é/\n",
    "http://a.net./",
    "http://user@a.net:80/",
    "http://planet/",
    "http://.net//",
    "x?to=http://a.net/a/?then=ftp://b.org/",
    "http://" + "a." * 5000 + "net/" + "a/" * 50_000,
    *["http://a.net/a/"] * 100,
]
EDGE_CASE_RULES = [
    ("NET", "/", "block"),
    ("a.net", None, "allow"),
    ("a.net", "/a/", "allow"),
    ("a.net", "/a/", "block"),
    ("a.net", "/a/", "block"),
    ("É.net", "/é", "allow"),
    (None, "/", "block"),
    ("planet", "/", None),
]


def brute_force_rule_match(url, rules):
    def lowercase_ascii(text):
        return text.encode().lower().decode()

    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lowercase_ascii(host), slash + path
    valid_rules = [
        (lowercase_ascii(h), p or "", verdict)
        for h, p, verdict in rules
        if h and verdict
    ]
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in valid_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (host, path, *max(matching_rules, default=(None, "allow"))[-2:])


def generate_host_and_path(rng):
    host = ".".join(
        [
            *rng.choices(["a", "b", "ab", "a-"], k=rng.randrange(4)),
            rng.choice(["net", "org"]),
        ]
    )
    return host, "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))


def test_nested_rules_and_edge_case_urls_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    rules = EDGE_CASE_RULES + [
        (*generate_host_and_path(rng), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(generate_host_and_path(rng)) for _ in range(1000)
    ]
    pages_df = with_clashing_columns(
        create_df(spark, [(None, url) for url in urls], PAGES)
    )
    result_df = apply_url_rules(pages_df, create_df(spark, rules, RULES))
    rows = result_df.collect()
    actual = Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == Counter((url, *brute_force_rule_match(url, rules)) for url in urls)
    assert all(map(has_clashing_columns, rows))
    assert not re.search(
        "Python|Broadcast|SinglePartition", get_physical_plan(result_df)
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = create_df(spark, [(1, "http://a.net/")], PAGES)
    result_df = apply_url_rules(pages_df, create_df(spark, [], RULES), default="block")
    assert collect_row_counts(result_df, "rule", "verdict") == {(None, "block"): 1}


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(
        create_df(spark, [], PAGES), create_df(spark, EDGE_CASE_RULES, RULES)
    ).isEmpty()
