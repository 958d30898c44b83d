import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docforge.functions import json_text
from tests import brute_force
from tests.support import evaluate_expression, is_valid_json

# Each example is a whole table of values, so a few examples give enough coverage.
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)

TEXTS = st.text('ab "\\:,{}[]é😀\n\x01', max_size=6) | st.sampled_from(
    ["null", '"a":null', ":null"]
)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=4),
    max_leaves=10,
)
DOCUMENTS = st.builds(json.dumps, VALUES, indent=st.sampled_from([None, 1]))
# Synthetic JSON that is deliberately corrupted.
CORRUPTED = st.builds(
    lambda text, offset, n_deleted, replacement: text[:offset]
    + replacement
    + text[offset + n_deleted :],
    DOCUMENTS,
    st.integers(0, 20),
    st.integers(0, 2),
    st.sampled_from(["", ",", "]", "}", '"', "1", " ", ",{}", "],[", "\\"]),
)

VALID_JSON = [
    "{}",
    ' \t{"a":1}\r\n',
    '{"a":1,"a":2}',
    '{"docforge_seal":"of another type"}',
    "[]",
    "null",
    "-0.5E+400",
    "9" * 3000,
    '"\\ud83d"',
    '{"a":' * 1500 + "1" + "}" * 1500,
    "[" * 1500 + "]" * 1500,
    '{"%s":1}' % ("k" * 60_000),
]
# Synthetic JSON that is deliberately malformed.
INVALID_JSON = [
    None,
    "",
    " ",
    "{",
    '{"a":1,}',
    "[1,]",
    "{}{}",
    "{},{}",
    "{}]",
    '{},{"docforge_seal":1}]',
    '{"docforge_seal":tru}',
    '1,"a":2',
    "1 2",
    "{'a':1}",
    "{a:1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":"\\x"}',
    '{"a":"real\ttab"}',
    "{} // remark",
    "\ufeff{}",
    "\x0c{}",
    "True",
]


def test_is_json_follows_json_standard(spark):
    texts = VALID_JSON + INVALID_JSON
    results = evaluate_expression(spark, json_text.is_json, texts)
    mismatches = [
        text[:30]
        for text, is_valid in zip(texts, results)
        if is_valid is not (text in VALID_JSON)
    ]
    assert not mismatches


@few_examples
@given(st.lists(CORRUPTED, min_size=30, max_size=30))
def test_is_json_matches_python_parser(spark, texts):
    assert evaluate_expression(spark, json_text.is_json, texts) == [
        is_valid_json(text) for text in texts
    ]


@few_examples
@given(st.lists(DOCUMENTS, min_size=30, max_size=30))
def test_null_fields_are_stripped_and_counted_at_every_depth(spark, texts):
    def strip_and_count(text):
        return F.struct(
            json_text.strip_null_fields(text), json_text.count_null_fields(text)
        )

    for text, (stripped, n_removed) in zip(
        texts, evaluate_expression(spark, strip_and_count, texts)
    ):
        assert json.loads(stripped) == brute_force.without_null_fields(json.loads(text))
        assert n_removed == brute_force.count_null_fields(json.loads(text))
        assert "\n" not in stripped


def test_strip_null_fields_handles_large_documents(spark):
    document = {"text": '"\\' * 200_000, **{str(key): None for key in range(20_000)}}
    texts = [json.dumps(document), json.dumps(dict.fromkeys(document))]
    stripped = evaluate_expression(spark, json_text.strip_null_fields, texts)
    assert [json.loads(text) for text in stripped] == [{"text": document["text"]}, {}]


def test_json_string_uses_minimal_escaping(spark):
    texts = ["", "null", "[a]", 'q"\\/', "\n\t\x01\x7f", "é😀\u2028"]
    expected = [json.dumps(text, ensure_ascii=False) for text in texts]
    assert evaluate_expression(spark, json_text.json_string, [*texts, None]) == [
        *expected,
        None,
    ]


def test_json_object_embeds_fragments_and_omits_nulls(spark):
    def build_object(value):
        return json_text.json_object({"z": value, 'a"': value})

    assert evaluate_expression(spark, build_object, ["[1.50]", None]) == [
        '{"z":[1.50],"a\\"":[1.50]}',
        "{}",
    ]


def test_non_finite_floats_are_serialized_as_strings(spark):
    numbers = [1.5, float("nan"), float("-inf"), None]
    serialized = evaluate_expression(spark, json_text.json_float, numbers, "double")
    assert serialized == ["1.5", '"NaN"', '"-Infinity"', None]
