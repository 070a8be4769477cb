"""Tests for parsing payloads, tags, timestamps and amounts. Malformed inputs are intentional."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relaylens import flatten
from relaylens.functions.documents import integer, extract_path_scalars
from relaylens.functions.profiles import profile_fields
from relaylens.functions.sql import identifier, literal
from relaylens.functions.tags import decode_tags, removed_entries
from relaylens.functions.times import instant
from relaylens.functions.zaps import request_fields
from relaylens.quality.payloads import extract_scalars, schema_drift, validate
from relaylens.session import configured
from relaylens.sources.flatten import FLAT_COLUMNS, SIGHTINGS_SCHEMA
from tests import plain
from tests.helpers import to_multiset, make_raw_df, sighting, make_sightings_df

COMPARED_COLUMNS = (*FLAT_COLUMNS, "pubkey", "readable")


def evaluate(spark, build_expr, texts):
    raw_df = make_raw_df(spark, [(text, None, None) for text in texts])
    return dict(to_multiset(raw_df.selectExpr("payload", build_expr("payload"))).keys())


def expected(reference_fn, texts):
    return dict(to_multiset((text, reference_fn(text)) for text in texts).keys())


def assert_matches_reference_parser(spark, payloads):
    rows = [(payload, None, None) for payload in payloads]
    actual = to_multiset(make_sightings_df(spark, rows).select(*COMPARED_COLUMNS))
    assert actual == to_multiset(
        plain.fields(plain.parse_sighting(*row), COMPARED_COLUMNS) for row in rows
    )


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**20), 10**20)
    | st.text(max_size=5)
    | st.sampled_from(["[", "{}", '["e"]', "7", "e", "2024-01-30 01:02:03"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["id", "tags"]), children),
    max_leaves=6,
)
documents = st.dictionaries(
    st.sampled_from(
        [
            "id",
            "ID",
            "kind",
            "npub",
            "pubkey",
            "createdAt",
            "content",
            "tags",
            "sig",
            "error",
        ]
    ),
    json_values
    | st.lists(st.lists(json_values, max_size=3) | json_values, max_size=3).map(
        json.dumps
    ),
).map(json.dumps)
malformed_documents = st.builds(
    lambda text, trim_length, suffix: text[: len(text) - trim_length] + suffix,
    documents,
    st.integers(0, 4),
    st.sampled_from(["", " ", "}", "]", ",{}", "{}", ',"a":1', "x"]),
)


@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(payloads=st.lists(documents | malformed_documents, min_size=30, max_size=40))
def test_generated_payloads_match_reference_parser(spark, payloads):
    assert_matches_reference_parser(spark, payloads)


def test_extracts_fields_only_from_single_valid_json_object(spark):
    assert_matches_reference_parser(
        spark,
        [
            None,
            "",
            '""',
            "5",
            '[{"id":"a"}]',
            '{"id":"a"}{"id":"b"}',
            '{"id":"a",}',
            "{'id':'a'}",
            '{"id":"a","x":NaN}',
            '{"id":"a","x":01}',
            '{"id":"a","x":"\t"}',
            '{"id":"a\\q,"kind":1}',
            ' \n{ "id" : "a" }\t',
            '{"\\u0069d":"\\ud83d\\ude00"}',
            '{"id":"a","kind":1,"kind":1,"meta":{"x":1,"x":1}}',
            '{"id":"[a]","npub":["a"],"pubkey":"{}","sig":{},"content":"{}","tags":[]}',
        ],
    )


def test_kind_filter_matches_all_json_representations(spark):
    payloads = [
        '{"id":"plain","kind":3,"sig":""}',
        '{"id":"quoted","kind":"03","sig":""}',
        '{"id": "spaced", "kind": 3}',
        '{"meta":{"kind":1,"a":1},"id":"nested","kind":3}',
        '{"meta":{"a":1,"kind":1,"b":1},"id":"inner","kind":3}',
        '{"kind":3,"id":"first","meta":[{"a":1,"kind":1,"b":1}]}',
        '{"content":"\\",\\"kind\\":1,","id":"decoy","kind":3}',
        '{"id":"escaped","\\u006bind":3}',
        '{"id":"other","kind":30,"sig":""}',
        '{"id":"other","kind":"1","sig":""}',
        '{"id":"cut","kind":3,"sig',
        None,
    ]
    rows = flatten(
        make_raw_df(spark, [(payload, None, None) for payload in payloads]),
        kinds=[3, 7],
    ).collect()
    assert {row.id for row in rows} == {
        "plain",
        "quoted",
        "spaced",
        "nested",
        "inner",
        "first",
        "decoy",
        "escaped",
    }


def test_flatten_has_the_declared_schema(spark):
    assert (
        flatten(make_raw_df(spark, [])).dtypes
        == spark.createDataFrame([], SIGHTINGS_SCHEMA).dtypes
    )


def test_integer_parsing_accepts_only_optional_sign_and_digits_within_64_bits(spark):
    texts = [
        "7",
        "+007",
        "-0",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "٧",
        "",
        "-",
    ]
    assert evaluate(spark, integer, texts) == expected(plain.integer, texts)


def test_timestamp_parsing_requires_complete_valid_date_and_time(spark):
    texts = [
        "2024-01-30T23:59:59.1234567Z",
        "2024-01-30 00:30:00",
        "2024-03-10 02:30:00",
        "2024-01-30T00:30:00+05:30",
        "1969-12-31T23:59:59.5-01:00",
        "0001-01-01T00:00:00Z",
        "0001-01-01T00:30:00+01:00",
        "9999-12-31T23:30:00-01:00",
        "9999-12-31T23:30:00+01:00",
        "0000-01-01T00:00:00Z",
        "2023-02-29T00:00:00Z",
        "2024-01-30T24:00:01Z",
        "2024-01-30T10:00:60Z",
        "2024-01-30T10:00Z",
        "2024-01-30T10:00:00 UTC",
        "2024-01-30T10:00:00Z\n",
        "2024-01-30",
        "1706608800",
        "now",
    ]
    assert evaluate(spark, instant, texts) == expected(plain.instant, texts)


def test_malformed_tag_does_not_affect_other_tags(spark):
    texts = [
        '[["e","x"],"bad",5,null,["p"],[],{"e":"x"}]',
        '[["e","x"],""]',
        '[null,["e",["x"]]]',
        '[["e","[x]"],["n",1,true,null]]',
        '["[\\"e\\",\\"x\\"]"]',
        " [ ] ",
        '[["e","x"]',
        '[["e","x"]]]',
        '[["e"]],[["p"]]',
        '"[]"',
        '""',
        "null",
        "{}",
        "",
    ]
    assert evaluate(spark, decode_tags, texts) == expected(plain.tags, texts)


@pytest.mark.parametrize(
    "tags, by_position, by_name",
    [
        ([["relays", "r"], ["amount", "21"]], 21, 21),
        ([["amount", 21], ["other", "5"], ["amount", "9"]], 5, 21),
        (["junk", ["amount"], ["amount", "9"]], None, None),
        ([["relays"], ["amount", 1.5]], None, None),
        (json.dumps([["relays"], ["amount", "21"]]), None, None),
    ],
)
def test_extracts_amounts_by_position_and_by_name(spark, tags, by_position, by_name):
    receipt_tags = [
        ["description", json.dumps({"pubkey": "payer", "tags": tags})],
        ["description", "{}"],
    ]
    sightings_df = make_sightings_df(spark, [sighting("z", 9735, tags=receipt_tags)])
    assert tuple(sightings_df.selectExpr(request_fields("tags")).first()[0]) == (
        "payer",
        by_position,
        by_name,
    )


def test_removed_entries_keeps_duplicates_and_skips_nulls(spark):
    removed_expr = removed_entries(
        "array('a', 'b', NULL, 'a', 'c', 'c', NULL, 'a', 'd')", "array('c', 'x', 'd')"
    )
    assert sorted(spark.sql(f"SELECT {removed_expr}").first()[0]) == [
        "a",
        "a",
        "a",
        "b",
    ]


def test_json_paths_extract_nested_scalars_without_parsing_string_values(spark):
    payload = json.dumps({"a b": {"c": [1, {"d": True}]}, "text": "[1]"})
    paths = {
        "deep": "$['a b'].c[1].d",
        "array": "$['a b'].c",
        "inside": "$.text[0]",
        "odd `name'": "$.text",
    }
    [row] = extract_scalars(
        make_raw_df(spark, [(payload, None, None)]), paths
    ).collect()
    assert row.asDict() == {
        "deep": "true",
        "array": None,
        "inside": None,
        "odd `name'": "[1]",
    }
    with pytest.raises(ValueError, match="JSON path"):
        extract_path_scalars("payload", {"x": "a.b"})


def test_schema_drift_counts_duplicate_key_once(spark):
    rows = [
        ('{"a":1,"a":2,"b":{"c":1,"c":2}}', None, None),
        ("{}", None, None),
        ("[]", None, None),
    ]
    assert set(to_multiset(schema_drift(make_raw_df(spark, rows)))) == {
        (None, "a", "number", 1, 0.5),
        (None, "b", "object", 1, 0.5),
    }


def test_validation_splits_the_input_without_loss(spark, tmp_path):
    valid_rows = [sighting("a"), sighting("a"), sighting("")]
    invalid_rows = [sighting(None), ("{cut", None, None)] * 2
    accepted_df, quarantined_df = validate(
        make_raw_df(spark, valid_rows + invalid_rows), str(tmp_path / "out")
    )
    assert to_multiset(accepted_df) == to_multiset(valid_rows)
    assert to_multiset(quarantined_df.drop("reason")) == to_multiset(invalid_rows)


def test_sql_quoting_preserves_special_characters(spark):
    text = "it's \\ `odd` {text} ${name}"
    assert spark.sql(
        f"SELECT {literal(text)} AS {identifier('a`b')}"
    ).first().asDict() == {"a`b": text}


@pytest.mark.parametrize(
    "suffix", ['],"closed":true} junk', r'],"\u0001":""} junk', '],"\x01":""}', "]}"]
)
def test_injected_suffix_cannot_close_json_envelope(spark, suffix):
    def parse_with_suffix(build_expr, text):
        return evaluate(spark, build_expr, [text + suffix])[text + suffix]

    assert_matches_reference_parser(spark, ['{"id":"a","kind":1}' + suffix])
    assert parse_with_suffix(
        lambda text: extract_path_scalars(text, {"id": "$.id"}), '{"id":"a"}'
    ) == (None,)
    assert parse_with_suffix(profile_fields, '{"name":"eve"}') == (
        "",
        "",
        None,
        None,
        None,
    )
    assert parse_with_suffix(decode_tags, '[["e","x"]]') is None
    request = '{"pubkey":"p","tags":[[],["amount","5"]]}'
    assert (
        parse_with_suffix(
            lambda text: request_fields(f"array(array('description', {text}))"), request
        )
        == (None,) * 3
    )


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_key_in_nested_object_does_not_affect_other_values(spark, allowed):
    dup_key_json = '{"x":{"a":1,"a":2},"content":"inner","id":7}'
    payload = f'{{"id":"a","content":{dup_key_json},"kind":1,"tags":"[]"}}'
    tags = f'[{dup_key_json},["amount","5",{dup_key_json}]]'
    request = f'{{"tags":{tags},"pubkey":"p"}}'
    paths = {"id": "$.id", "whole": "$.content", "inner": "$.content.id"}
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        assert_matches_reference_parser(
            spark, [payload, f'{{"id":{dup_key_json},"content":"{{}}","tags":{tags}}}']
        )
        assert evaluate(
            spark, lambda text: extract_path_scalars(text, paths), [payload]
        ) == {payload: ("a", None, "7")}
        assert evaluate(spark, decode_tags, [tags]) == {
            tags: (None, ("amount", "5", None))
        }
        actual = evaluate(
            spark,
            lambda text: request_fields(f"array(array('description', {text}))"),
            [request],
        )
        assert actual == {request: ("p", 5, 5)}


def test_json_paths_are_case_sensitive(spark):
    raw_df = make_raw_df(spark, [('{"id":"lower","ID":"upper"}', None, None)])
    assert extract_scalars(
        raw_df, {"a": "$.id", "b": "$.ID", "c": "$.Id"}
    ).collect() == [("lower", "upper", None)]
