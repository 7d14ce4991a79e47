"""Test strict parsing of feed lines. The malformed lines are synthetic test data."""

import json
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.awkward_data import MALFORMED_LINES
from tests.support import make_df, get_physical_plan, tuples
from tillworks.functions import json_values
from tillworks.plans.feed.schema_drift import profile_field_types
from tillworks.sources import feed
from tillworks.sources.tables import read_table

TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
}
TEXT = st.text('ab "\\:,{}[]é\n\N{PACKAGE}', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(TEXT, children, max_size=2),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["x", " x", "X", "end"]) | TEXT, JSON_VALUES, max_size=4
)


@st.composite
def sometimes_damaged(draw):
    line = json.dumps(draw(JSON_OBJECTS), ensure_ascii=False)
    start = draw(st.integers(0, len(line)))
    corrupted = (
        line[:start]
        + draw(st.text('"\\,}] ', max_size=2))
        + line[start + draw(st.integers(0, 3)) :]
    )
    return draw(st.sampled_from([line, corrupted, line[:start]]))


def parse_expected_object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def make_feed_df(spark, texts):
    return make_df(
        spark,
        "shop_feed",
        [(i, "a", datetime(2022, 1, 1), text) for i, text in enumerate(texts)],
    )


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(sometimes_damaged(), min_size=30, max_size=60))
def test_parsing_matches_stdlib_json(spark, texts):
    objects = [
        (text, parse_expected_object(text))
        for text in texts
        if parse_expected_object(text) is not None
    ]
    expected_rows = [
        (text, value["x"] if isinstance(value.get("x"), str) else None)
        for text, value in objects
    ]
    entries = [entry for _, value in objects for entry in value.items()]
    type_counts = Counter(
        (name, TYPE_NAMES.get(type(item), "object")) for name, item in entries
    )

    feed_df = make_feed_df(spark, texts)
    assert (
        tuples(
            feed.parse_records(feed_df, {"x": json_values.as_string}).select(
                "raw_line", "x"
            )
        )
        == expected_rows
    )
    assert {
        (row.field_name, row.json_type): row.records
        for row in profile_field_types(feed_df).collect()
    } == type_counts


def test_only_well_formed_json_objects_are_records(spark):
    invalid_lines = [
        *MALFORMED_LINES,
        '{"x":NaN}',
        '{"x":01}',
        '{"x":1,}',
        '{"x":"\\q"}',
        '{"x":1},{"end":""}]',
    ]
    parsed = feed.parse_lines(
        make_feed_df(spark, [*invalid_lines, " {} \r"]), {"x": json_values.as_text}
    )
    assert tuples(parsed.select("is_object", "x")) == [(False, None)] * (
        len(invalid_lines) - 3
    ) + [(True, None)]


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            json_values.as_text,
            {
                "3": "3",
                '"3"': "3",
                '" 3"': " 3",
                '""': "",
                '{"a":"b"}': '{"a":"b"}',
                "null": None,
            },
        ),
        (json_values.as_identifier, {'"a"': "a", '" "': " ", '""': None, "3": None}),
        (
            json_values.as_number,
            {
                "2": 2.0,
                "-1.5e2": -150.0,
                '"2"': None,
                '"NaN"': None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            json_values.as_int,
            {
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "2.0": None,
                "1e2": None,
                '"2"': None,
            },
        ),
        (json_values.as_tinyint, {"-128": -128, "128": None}),
        (
            json_values.as_key,
            {
                "-5": -5,
                '"007"': 7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                '"-5"': None,
            },
        ),
        (
            json_values.as_key,
            {
                '"5 "': None,
                '"5\\n"': None,
                '"\N{ARABIC-INDIC DIGIT FIVE}"': None,
                "5.0": None,
            },
        ),
    ],
)
def test_type_mismatch_returns_null(spark, read, cases):
    parsed = feed.parse_records(
        make_feed_df(spark, [f'{{"x":{text}}}' for text in cases]), {"x": read}
    )
    assert [row.x for row in parsed.collect()] == list(cases.values())


def test_duplicate_key_uses_last_value(spark):
    feed_df = make_feed_df(spark, ['{"x":1,"y":{"k":1,"k":2},"x":"one"}'])
    assert feed.parse_records(feed_df, {"x": json_values.as_number}).first().x is None
    assert sorted(row[:3] for row in tuples(profile_field_types(feed_df))) == [
        ("x", "string", 1),
        ("y", "object", 1),
    ]


def test_parses_long_escaped_string_without_truncation(spark):
    long_value = '"\\' * 200_000
    line = json.dumps({"x": long_value})
    parsed = feed.parse_lines(
        make_feed_df(spark, [line, line[:-5]]), {"x": json_values.as_string}
    )
    assert tuples(parsed.select("x")) == [(long_value,), (None,)]


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, sample_dir):
    records = feed.parse_records(
        read_table(spark, sample_dir, "shop_feed"), feed.TYPED_FIELDS
    )
    assert (
        get_physical_plan(records.filter("amount > 0 AND region_id = 3")).count(
            "from_json"
        )
        == 1
    )
