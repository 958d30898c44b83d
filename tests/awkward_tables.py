"""Edge-case rows for every table. All data is synthetic, including the malformed text."""

import json
from datetime import datetime, timedelta

NOON = datetime(2024, 3, 2, 12)
DOUBLE_UNSAFE_INT = 2**53 + 1


def at(seconds):
    """Return the timestamp `seconds` after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def tweet(
    tweet_id,
    content=None,
    *,
    parent=None,
    author=None,
    country=None,
    where=None,
    time=None,
):
    """Build a `tweets` row with null counters."""
    return (tweet_id, content, where, None, None, time, author, country, parent)


def account(account_id, screen_name=None, followers=None):
    """Build an `accounts` row with an optional screen name and follower count."""
    return (account_id, screen_name, None, None, followers, None, None)


def item(doc_id, status, error=None, action="create"):
    """Build one element of a bulk response's `items` array."""
    return {
        action: {"_id": doc_id, "status": status, **({"error": error} if error else {})}
    }


def reply(*items, errors=True, took=5, indent=None):
    """Build the JSON body of a bulk response."""
    return json.dumps({"took": took, "errors": errors, "items": items}, indent=indent)


ACCOUNTS = [
    (1, '"alice"', "Alice", "hi\\nthere", 10, 2, 30),
    (2, "bob", "Bob", None, 0, None, 5),
    (3, '"bob"', "Bob", None, 0, None, 5),
    account(4),
    account(5, "same", followers=10),
    account(6, "same", followers=9),
    account(7, "😀"),
    account(8, "～"),
    (DOUBLE_UNSAFE_INT, "", '"""', 'tab\t"q"\\ \x01\r\n', -1, 2**40, None),
]

TWEETS = [
    ("t1", '"hello\\nworld"', "POINT(17.1 48.15)", 2, 7, at(0), 1, 1, None),
    ("t2", "tags only", None, 1, 0, at(1.12), 2, None, None),
    tweet("t3", "RT1", parent="t1"),
    tweet("t4", "RT2", parent="t2", author=4),
    tweet("t5", "RT3", parent="t3", author=99, country=99),
    tweet("t6", '"""', parent="t404"),
    tweet("t7"),
    tweet("t8", "a\nb"),
    tweet("twin of t7"),
    tweet("of t7", "null", parent="t7", author=1, time=at(-86_400 * 20_000.5)),
    tweet(
        "",
        "an empty id",
        author=DOUBLE_UNSAFE_INT,
        country=2,
        where="POINT(1 2",
        time=at(0),
    ),
    tweet(
        "of the empty id",
        "]}\\",
        parent="",
        author=1,
        where=" polygon empty ",
        time=at(1e-6),
    ),
    tweet(
        "padded", "C:\\new", parent=" t1", country=3, where="POINT Z (1e2 -0.0 3.50)"
    ),
    tweet(
        'say "é"',
        "😀\u2028",
        parent="t5",
        where="LINESTRING(0 0,1 1.5)",
        time=at(86_400),
    ),
    tweet("self", parent="self"),
    tweet("ping", parent="pong"),
    tweet("pong", parent="ping"),
    tweet("into a loop", parent="ping"),
    tweet("010", "ten", author=5, time=at(0)),
    tweet("9", "nine", author=6, parent="010", time=at(0)),
]

MENTIONS = [
    *[("t1", 2), ("t1", 2), ("t1", 3), ("t2", 99), ("t3", 4), ("t404", 1), ("", 4)],
    *[("010", account_id) for account_id in (8, 7, 6, 5, 4, DOUBLE_UNSAFE_INT)],
    *[(None, 1), ("t8", None), (None, None)],
]
HASHTAGS = [
    (1, "spark"),
    (2, "data"),
    (3, "spark"),
    (4, None),
    (5, ""),
    (6, '"Spark"'),
    (7, None),
]
HASHTAG_LINKS = [
    *[
        ("t1", 1),
        ("t1", 2),
        ("t1", 3),
        ("t2", 1),
        ("t2", 4),
        ("t3", 2),
        ("", 4),
        ("", 7),
    ],
    *[("padded", 1), ("padded", 5), ("padded", 6), ("padded", 6), ("t404", 1)],
    *[(None, 1), ("t8", None), ("t8", 99)],
]

DOCS = [
    (-7, None),
    (-3, '{"a":1,"b":null,"c":{"d":null},"e":[null,{"f":null}]}'),
    (1, "{}"),
    (2, '{\r\n"a": "two lines"\n}'),
    (3, '{"a":1,}'),
    (4, ""),
    (13, "[1]"),
    (14, '{"a":1} and more'),
    (992, '{"a":"%s"}' % ("é" * 40_000)),
    (993, ' {"a":1,"a":[true]}'),
    (994, '{"n":%d}' % DOUBLE_UNSAFE_INT**2),
    (4000, None),
    (9000, "null"),
    (2**40, "{}"),
]

_BAD_DOC_ERROR = {
    "type": "bad_doc",
    "reason": 'field [a] is "x"',
    "caused_by": {"type": "inner"},
}
_BUSY_ERROR = {"type": "busy", "reason": "queue of 200 is full"}
_MALFORMED_ITEMS = [
    {},
    5,
    None,
    {"create": 1},
    item("1", "400"),
    {**item("1", 400), "index": {}},
]
_ITEM_WITH_NUMERIC_FIELDS = item(4, 400, {"type": 1})
_DUPLICATE_RESPONSE = (
    2,
    "docs_raw",
    0,
    at(1),
    200,
    reply(item("1", 429, _BUSY_ERROR), item("3", 400, _BAD_DOC_ERROR)),
)
RESPONSES = [
    (1, "docs_raw", 0, at(0), 503, "<html>down</html>"),
    _DUPLICATE_RESPONSE,
    _DUPLICATE_RESPONSE,
    (
        3,
        "docs_raw",
        0,
        at(1),
        200,
        reply(item("2", 503, "plain"), item("-3", 201), indent=2),
    ),
    (4, "docs_raw", 1, at(599), None, None),
    (5, "docs_raw", 1, at(600), 200, reply(item("13", 201))[:-1]),
    (6, "docs_raw", 49, at(600), 201, reply(item("992", 201))),
    (
        7,
        "docs_raw",
        0,
        at(3600),
        200,
        reply(*_MALFORMED_ITEMS, item("-3", 429), _ITEM_WITH_NUMERIC_FIELDS),
    ),
    (8, "docs_raw", 777, at(3601), 200, ""),
    (
        9,
        "tweets_raw",
        0,
        at(0),
        200,
        reply(item("t3", 400, _BAD_DOC_ERROR), item("t2", 400), item("?", 400)),
    ),
    (
        10,
        "tweets_raw",
        0,
        at(-5),
        200,
        reply(item("t2", 200, action="index"), item("t3", 429)),
    ),
    (
        11,
        "tweets_raw",
        1,
        at(9),
        200,
        reply(item("t5", 404), item(None, 400), errors="true"),
    ),
    (12, "tweets_raw", 2, at(9), 200, None),
    (13, "tweets_raw", 3, at(9), 200, '[{"errors":true,"took":1}]'),
    (14, "tweets_raw", 4, at(9), 200, '{"Errors":true,"took":"7","items":{}}'),
    (15, "Tweets_raw", 0, at(9), 200, reply(item("t1", 409)) + "x"),
    (
        16,
        "tweets_raw",
        5,
        at(700),
        200,
        reply(item("gone", 201), item("t1", 201), item("t2", 409)),
    ),
    (17, "elsewhere", 0, at(700), 200, reply(item("t1", 201), errors=False)),
]

TWEET_CHANGES = [
    (2, at(0), "upsert", *tweet("t1", "edited", author=1)),
    (1, at(9), "delete", *tweet("t1")),
    (3, at(0), "delete", *tweet("")),
    (3, at(0), "delete", *tweet("")),
    (4, at(0), "delete", *tweet("unknown")),
    (5, at(0), "upsert", *tweet("t404", "found at last")),
    (6, at(0), "DELETE", *tweet("t8", '"a\nb"')),
]
ACCOUNT_CHANGES = [
    (1, at(0), "upsert", *account(99, "new")),
    (3, at(0), "delete", *account(5)),
    (2, at(9), "upsert", *account(5, "too late")),
    (4, at(0), "upsert", *account(7, '"😀"')),
    (5, at(0), "delete", *account(1234)),
]

TABLES = {
    "accounts": ACCOUNTS,
    "tweets": TWEETS,
    "tweet_mentions": MENTIONS,
    "tweet_hashtags": HASHTAG_LINKS,
    "hashtags": HASHTAGS,
    "countries": [(1, "SK", "Slovakia"), (2, None, '"Quoted\\n"'), (3, "AT", None)],
    "docs": DOCS,
    "responses": RESPONSES,
    "tweet_changes": TWEET_CHANGES,
    "account_changes": ACCOUNT_CHANGES,
    "orders": [
        (1, 1, "O", at(0.5)),
        (2, 2, None, None),
        (3, 99, '"F"', at(0)),
        (4, None, "", None),
    ],
    "lineitem": [(1, 1, 1), (1, 1, 1), (1, 2, 2), (1, 3, 3), (2, None, 99), (99, 1, 1)],
    "customer": [(1, "Ann", 1, "TOYS"), (2, None, 99, None)],
    "nation": [(1, "PERU")],
    "part": [(1, "bolt"), (2, None), (3, "Axle")],
    "supplier": [(1, "Acme", 10), (2, None, None), (3, "Acme", 9)],
    "events": [
        (
            1,
            at(0.12),
            DOUBLE_UNSAFE_INT,
            '"view"',
            0.0,
            '{"k": null,\n"l": [{"m": null}]}',
        ),
        (1, None, None, None, None, None),
        (2, at(0), 0, "", float("nan"), "[1]"),
        (3, None, None, None, float("-inf"), '{"k":1'),
        (4, None, None, None, 1e21, "{}"),
    ],
}
