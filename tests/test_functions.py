"""Test column expressions and generic DataFrame operators."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, make_df, rows
from tidebook.functions import dates, money, payload, text
from tidebook.functions.keys import surrogate_key
from tidebook.operators.fields import (
    FieldColumnMapping,
    assign_column_names,
    column_name,
    flatten_fields,
)
from tidebook.operators.joins import remap_ids
from tidebook.operators.merge import upsert
from tidebook.operators.nested import flatten_structs
from tidebook.operators.series import build_period_spine


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        indexed_df = make_df(
            spark,
            f"n int, value {data_type}",
            ({"n": n, "value": v} for n, v in enumerate(values)),
        )
        return [
            result
            for _, result in rows(indexed_df.select("n", column_fn(F.col("value"))))
        ]

    return evaluate


def test_email_and_name_masking(apply):
    cases = {
        "john@x.io": "j***n@x.io",
        "jo@x.io": "j***o@x.io",
        "j@x.io": "j***@x.io",
        "😀a😎@b@c": "😀***😎@b@c",
        "@x.io": "@x.io",
        "plain": "plain",
        None: None,
    }
    assert apply(text.mask_email, cases) == list(cases.values())
    assert apply(text.mask_name, ["Émile", "", None]) == ["É***", "***", None]


def test_convert_text_returns_null_for_ambiguous_or_invalid_values(apply):
    timestamps = [
        "2025-05-01T09:30:00Z",
        "2025-05-01 11:30:00+02",
        "2025",
        "10:00",
        "",
        "2025-02-30T00:00:00Z",
    ]
    assert (
        apply(lambda v: text.convert_text(v, "timestamp"), timestamps)
        == [at("2025-05-01T09:30")] * 2 + [None] * 4
    )
    assert apply(
        lambda v: text.convert_text(v, "boolean"), ["TRUE", "false", "y", "1"]
    ) == [True, False, None, None]


def test_overlapping_value_returns_first_match(apply):
    matches = apply(
        lambda v: text.overlapping_value(v, ["ONLINE_MEDIA", "MEDIA"]),
        ["media", "new media", "x", "", None],
    )
    assert matches == ["ONLINE_MEDIA", "MEDIA", None, "ONLINE_MEDIA", None]


def test_folder_names_are_safe_and_distinct(apply):
    names = apply(
        text.folder_name, ["deals", "a b", "a/b", "a_b", "../..", "", "é" * 500]
    )
    assert names[0] == "deals"
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and len(name) < 200 and not set(name) & set("/. ")
        for name in names
    )


def test_money_text_has_one_or_two_decimals(apply):
    assert apply(money.money_text, ["1200", "19.5", "7.25", "0", "-3.1"]) == [
        "1200.0",
        "19.5",
        "7.25",
        "0.0",
        "-3.1",
    ]


def test_percent_rounds_half_away_from_zero(apply):
    assert apply(lambda v: money.percent(v, F.lit(800)), [1, -1], "int") == [
        Decimal("0.13"),
        Decimal("-0.13"),
    ]
    assert (
        apply(lambda v: money.percent(F.lit(1), v), [0, -5, None], "int") == [None] * 3
    )


def test_hour_difference_counts_boundaries_crossed(apply):
    end_times = [
        at("2025-01-01T11:01"),
        at("2025-01-01T10:59:59"),
        at("2025-01-02T10:00"),
    ]
    assert apply(
        lambda end: dates.hour_boundaries_between(F.lit(at("2025-01-01T10:59")), end),
        end_times,
        "timestamp",
    ) == [1, 0, 24]


def test_bucket_number_rounds_down_before_epoch(apply):
    timestamps = [
        at("1969-12-31T23:30"),
        at("1970-01-01T00:00"),
        at("1970-01-01T01:00"),
    ]
    assert apply(
        lambda v: dates.bucket_number(v, timedelta(hours=1)), timestamps, "timestamp"
    ) == [-1, 0, 1]


def test_surrogate_key_preserves_null_position(apply):
    assert apply(lambda v: surrogate_key(v, F.lit(date(2025, 1, 1))), ["a"]) == [
        md5(b"a-2025-01-01").hexdigest()
    ]
    assert apply(
        lambda v: surrogate_key(v, F.lit("a")) == surrogate_key(F.lit("a"), v), [None]
    ) == [False]


def test_payload_extraction_matches_field_names_exactly(apply):
    documents = [
        '{"a.b": {"c\\"d?": 1}, "Name": "upper", "n": "12", "half": 1.5, "far": 1e18}'
    ]

    def extract(column_fn):
        return apply(lambda v: column_fn(F.parse_json(v)), documents)[0]

    assert extract(lambda v: payload.text(v, "a.b", 'c"d?')) == "1"
    assert extract(lambda v: payload.text(v, "name")) is None
    assert extract(lambda v: payload.extract_typed(v, "n", data_type="int")) == 12
    assert extract(lambda v: payload.extract_typed(v, "half", data_type="int")) is None
    assert (
        extract(lambda v: payload.is_object(v, "a.b")),
        extract(lambda v: payload.is_object(v, "n")),
    ) == (True, False)
    assert extract(lambda v: payload.extract_epoch_timestamp(v, "far")) is None


def test_json_kind_detects_value_types(apply):
    kinds = apply(
        lambda v: payload.json_kind(F.parse_json(v)),
        ["[]", "true", "1", "1.5", "1e3", "{}", '"1"', "null"],
    )
    assert kinds == [
        "array",
        "boolean",
        "number",
        "number",
        "number",
        "object",
        "string",
        None,
    ]


def test_flatten_structs_stops_at_max_depth(spark):
    nested_df = make_df(
        spark,
        "id int, a struct<b: int, c: struct<d: int>>",
        [{"id": 1, "a": {"b": 2, "c": {"d": 3}}}],
    )
    assert flatten_structs(nested_df).first().asDict() == {
        "id": 1,
        "a__b": 2,
        "a__c__d": 3,
    }
    assert flatten_structs(nested_df, max_depth=1).first().asDict() == {
        "id": 1,
        "a__b": 2,
        "a__c": '{"d":3}',
    }


def test_flatten_fields_infers_column_types(spark):
    documents = [
        '{"n": 1, "x": 1, "mixed": 1, "o": {"flag": true}, "id": 5}',
        '{"x": 0.5, "mixed": "a", "N": [1], "v": null}',
    ]
    df = make_df(
        spark,
        "id int, text string",
        ({"id": n, "text": doc} for n, doc in enumerate(documents)),
    )
    df = df.select("id", F.parse_json("text").alias("fields"))
    flattened_df, _ = flatten_fields(df, FieldColumnMapping(depth=2).discover(df), {})
    assert dict(flattened_df.dtypes) == {
        "id": "int",
        column_name(("N",), []): "string",
        column_name(("id",), ["id"]): "bigint",
        "mixed": "string",
        "n": "bigint",
        "o__flag": "boolean",
        "x": "double",
    }
    assert rows(flattened_df) == [
        (0, None, 5, "1", 1, True, 1.0),
        (1, "[1]", None, "a", None, None, 0.5),
    ]


def test_column_names_are_unique_and_simple_names_are_unchanged():
    paths = [
        ("name",),
        ("a", "b"),
        ("Name",),
        ("NAME",),
        ("name_",),
        ("a__b",),
        ("a_", "b"),
        ("",),
        ("id",),
    ]
    names = [column_name(path, ["id"]).lower() for path in paths]
    assert names[:2] == ["name", "a__b"]
    assert len({"id", *names}) == len(paths) + 1


def test_colliding_column_names_get_underscore_suffix():
    assert assign_column_names({"b": "name", "A": "Name", "c": "ID"}, ["id"]) == {
        "b": "name",
        "A": "Name_",
        "c": "ID_",
    }


def test_upsert_schema_modes(spark):
    target_df = make_df(
        spark,
        "id int, old int",
        [{"id": 1, "old": 1}, {"id": 2, "old": 2}, {"id": None, "old": 3}],
    )
    batch_df = make_df(
        spark, "id int, new int", [{"id": 2, "new": 9}, {"id": None, "new": 8}]
    )
    assert rows(upsert(target_df, batch_df, ["id"])) == [
        (None, None, 8),
        (1, 1, None),
        (2, None, 9),
    ]
    assert rows(upsert(target_df, batch_df, ["id"], "sync")) == [
        (None, 8),
        (1, None),
        (2, 9),
    ]
    with pytest.raises(ValueError, match="schema mode"):
        upsert(target_df, batch_df, ["id"], "drop")


def test_remap_ids_preserves_unmapped_and_null_ids(spark):
    df = make_df(
        spark,
        "company string",
        [{"company": "a"}, {"company": "b"}, {"company": "c"}, {}],
    )
    id_map = make_df(
        spark,
        "old_id string, new_id string",
        [{"old_id": "a", "new_id": "z"}, {"old_id": "b"}],
    )
    assert rows(remap_ids(df, "company", id_map)) == [
        (None, False),
        ("b", False),
        ("c", False),
        ("z", True),
    ]


def test_period_spine_spans_multiple_blocks_and_handles_empty_input(spark):
    df = make_df(
        spark,
        "t timestamp",
        [{"t": at("2020-01-01T00:30")}, {"t": at("2023-01-01T00:10")}],
    )
    assert build_period_spine(df, "t", "hour").distinct().count() == 1096 * 24 + 1
    assert build_period_spine(df, "t", "quarter").count() == 13
    assert build_period_spine(df.limit(0), "t", "day").count() == 0
