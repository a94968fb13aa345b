"""Tests for column expressions, including deliberately malformed sheet cells and JSON."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from belfry.functions.attributes import _SENTINEL
from belfry.functions.cells import sheet_count, sheet_date, sheet_flag, sheet_time
from belfry.functions.dates import iso_week, iso_year, utc_date, week_start
from belfry.functions.ratios import rounded_ratio
from belfry.functions.text import (
    SPACE,
    WHITE_SPACE,
    cleaned,
    hash_key,
    phone_key,
    trimmed,
)
from belfry.staging.resources import (
    attribute,
    relationship,
    with_parsed_json,
    with_fields,
)
from tests.support import collect_by_key, make_df, collect_rows, utc


def assert_function_cases(spark, function, cases: dict) -> None:
    cells_df = make_df(spark, "cell string", [(cell,) for cell in cases])
    assert (
        collect_by_key(
            cells_df.withColumn("read", function(col("cell"))), "cell", "read"
        )
        == cases
    )


def assert_field_cases(spark, field, cases: dict) -> None:
    documents_df = make_df(
        spark, f"{field.document} string", [(text,) for text in cases]
    )
    assert (
        collect_by_key(with_fields(documents_df, field), field.document, field.column)
        == cases
    )


def test_trimming_removes_only_unicode_whitespace(spark):
    padded = {f"{space}a b{space}": "a b" for space in WHITE_SPACE}
    unchanged = {
        text: text for text in ["é", "~", "~a", "\x1fa\x1f", "\u200ba\ufeff", "", None]
    }
    assert_function_cases(
        spark,
        trimmed,
        padded | unchanged | {"a\xa0": "a", "\u3000à": "à", WHITE_SPACE: ""},
    )
    assert_function_cases(
        spark, cleaned, {" a ": "a", "": None, WHITE_SPACE: None, None: None}
    )


def test_whitespace_regex_matches_whitespace_character_set(spark):
    characters_df = make_df(
        spark, "text string", [(chr(code),) for code in range(1, 0x3100)]
    )
    matches = collect_rows(characters_df.filter(col("text").rlike(SPACE)))
    assert sorted(text for (text,) in matches) == sorted(WHITE_SPACE)


def test_counts_are_floored(spark):
    valid = {
        "35": 35,
        " 35.9\xa0": 35,
        "-1.5": -2,
        "+.5": 0,
        "7.": 7,
        "1e3": 1000,
        "-1e-30": -1,
    }
    edge_cases = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "1e-999999999": 0}
    invalid = [
        "12d",
        "1,200",
        "NaN",
        "Infinity",
        "1e30",
        str(2**63),
        "1 2",
        "٣",
        ".",
        "",
        None,
    ]
    assert_function_cases(
        spark, sheet_count, valid | edge_cases | dict.fromkeys(invalid)
    )


def test_sheet_flag_is_true_only_when_value_floors_to_one(spark):
    false_cases = dict.fromkeys(["0", "2", "TRUE", " ", None], False)
    assert_function_cases(
        spark, sheet_flag, dict.fromkeys(["1", " 1.0", "1.5"], True) | false_cases
    )


def test_sheet_date_parses_supported_formats(spark):
    same_day = [
        "2026-08-25",
        "2026-08-25 a\nb",
        "8/25/2026 21:56",
        "\t08/25/26 x",
        "46259.9 ",
    ]
    nonexistent_dates = ["2/30/2026", "2026-13-01", "0000-01-01", "1/1/0000"]
    invalid = dict.fromkeys([*nonexistent_dates, "8/25/26x", "25 Aug", "-3", "", None])
    edge_cases = {
        "1/2/68": date(2068, 1, 2),
        "1/2/69": date(1969, 1, 2),
        "2/29/00": date(2000, 2, 29),
        "0": date(1899, 12, 30),
        "2958465": date.max,
        "2958466": None,
        "9" * 30: None,
    }
    assert_function_cases(
        spark,
        sheet_date,
        dict.fromkeys(same_day, date(2026, 8, 25)) | invalid | edge_cases,
    )


def test_sheet_time_converts_local_time_to_utc(spark):
    valid = {
        "8/25/2026 21:56:03": utc("2026-08-26T04:56:03"),
        " 2026-08-25T9:56:03\xa0": utc("2026-08-25T16:56:03"),
        "46259.914355": utc("2026-08-26T04:56:40"),
        **dict.fromkeys(
            ["2026-01-15", "1/15/2026", "1/15/26"], utc("2026-01-15T08:00")
        ),
    }
    dst_transitions = {
        "11/2/2025 1:30:00": utc("2025-11-02T08:30"),
        "3/8/2026 2:30:00": utc("2026-03-08T10:30"),
    }
    invalid = [
        *(
            "8/25/26 21:56:03",
            "8/25/2026 21:56",
            "2026-08-25T21:56:03Z",
            "8/25/2026 9:56:03 PM",
        ),
        *(
            "2026-08-25 24:00:00",
            "2026-08-25 10:00:60",
            "2/30/2026 1:00:00",
            "9" * 30,
            None,
        ),
    ]
    assert_function_cases(
        spark, sheet_time, valid | dst_transitions | dict.fromkeys(invalid)
    )


def test_phone_keys_ignore_punctuation_and_country_code(spark):
    equivalent_numbers = dict.fromkeys(
        ["(555) 010-0199", "+1 555.010.0199", "5550100199"], "5550100199"
    )
    assert_function_cases(
        spark, phone_key, equivalent_numbers | dict.fromkeys(["010-0199", "", None])
    )


def test_hash_key_is_null_when_any_input_is_null(spark):
    cases = {"V1": "869d4d48f3286f131da5bbc9f6de4729", None: None}
    assert_function_cases(
        spark, lambda village: hash_key(village, lit("2026-09-01")), cases
    )


def test_calendar_columns_at_year_boundary(spark):
    day = utc_date("at")
    df = make_df(
        spark, "at timestamp", [(utc("2027-01-03T23:59"),), (utc("1969-12-31T23:59"),)]
    )
    calendar_df = df.select(day, iso_year(day), iso_week(day), week_start(day)).toDF(
        *"abcd"
    )
    assert collect_rows(calendar_df) == [
        (date(2027, 1, 3), 2026, 53, date(2026, 12, 28)),
        (date(1969, 12, 31), 1970, 1, date(1969, 12, 29)),
    ]


def test_ratios_round_half_up_exactly(spark):
    counts_df = make_df(
        spark, "part long, whole long", [(23, 40), (1, 3), (1, 8), (1, 0)]
    )
    rates_df = counts_df.select(rounded_ratio("part", "whole", 2).alias("rate"))
    assert collect_rows(rates_df) == [(0.58,), (0.33,), (0.13,), (None,)]


def test_only_json_scalars_are_extracted_as_strings(spark):
    scalars = {
        '{"a":" x "}': " x ",
        '{"a":7}': "7",
        '{"a":"[x]"}': "[x]",
        '{"a":"{}"}': "{}",
    }
    null_cases = [
        '{"a":["x"]}',
        '{"a":{"a":"x"}}',
        '{"a":null}',
        '{"A":"x"}',
        '{"b":{"a":"x"}}',
    ]
    assert_field_cases(spark, attribute("a"), scalars | dict.fromkeys(null_cases))


def test_fallback_parsing_applies_only_to_edge_case_documents(spark):
    fast_path_docs = [
        '{"a":"é"}',
        '{"a":0,"b":[{"c":"}"}]}',
        '{"a":"1.5"}',
        '{"a":"x","b":1.50}',
    ]
    fallback_cases = {
        '{"a":1.50}': "1.50",
        '{"a":"x"} ': "x",
        f'{{"a":{_SENTINEL}}}': str(_SENTINEL),
        "{}": None,
    }
    documents_df = make_df(
        spark, "attributes string", list(zip([*fast_path_docs, *fallback_cases]))
    )
    reparsed_df = with_parsed_json(documents_df, [attribute("a")]).dropna(
        subset="careful_attributes"
    )
    assert set(collect_rows(reparsed_df, "attributes")) == set(zip(fallback_cases))
    assert_field_cases(spark, attribute("a"), fallback_cases)


def test_json_numbers_preserve_original_formatting(spark):
    numbers = [
        "12345678.90",
        "12.50",
        "1e3",
        "-0",
        "-1.0E+2",
        "1e999",
        "-1e999",
        "1e-9",
        "-0.0",
    ]
    cases = {f'{{"b":[7,"\\":1.0,"], "a" : {number} }}': number for number in numbers}
    assert_field_cases(
        spark,
        attribute("a"),
        cases | {'{"a":"at:1.50, 2.0]","b":0.10}': "at:1.50, 2.0]"},
    )


def test_duplicate_json_keys_do_not_affect_other_fields(spark):
    cases = {'{"a":"[a]","x":1,"x":2}': "[a]", '{"a":["a"],"x":1,"x":2}': None}
    assert_field_cases(spark, attribute("a"), cases)
    text = '{"tags":{"data":[]},"x":1,"x":2,"person":{"data":{"id":7}}}'
    df = make_df(spark, "relationships string", [(text,)])
    parsed_df = with_fields(
        df, relationship("tag", "tags"), relationship("person", "person")
    )
    assert collect_rows(parsed_df, "tag", "person") == [(None, "7")]


def test_malformed_json_returns_null(spark):
    malformed_docs = [
        *(
            '{"a":"x","b":"cut o',
            '{"a":"x"',
            '{"a":"x"}}',
            '{"a":"x"} more',
            '{"a":"x",}',
        ),
        *(
            '{"b":{"c":1,},"a":"x"}',
            "{'a':'x'}",
            '{"a":"x","b":NaN}',
            '[{"a":"x"}]',
            "null",
            "",
        ),
        *(
            '{"a":"x"},"x":1',
            '{"a":"x"},{}',
            '{}],"body":[{},{"a":"x"}',
            '{"a":"x"},{"_seal":1}]}',
        ),
        *('{"a":"x","b":01.5}', '{"a":"x","b":1.5,2.5:1}', '{"a":"x","b":1.}', "1.5"),
        *(
            '{"a":"x"}{"b":1}',
            '{"a":"x","b":{"c":1}',
            '{"a":"x","b":"}',
            "}",
            '{"a":"x","b":}',
        ),
        *(f'{{"a":"x","{key}":{_SENTINEL}}} }}' for key in ("_seal", "\\u005fseal")),
    ]
    assert_field_cases(spark, attribute("a"), dict.fromkeys([*malformed_docs, None]))


@pytest.mark.parametrize(
    ("data_type", "readable", "ill_typed"),
    [
        ("boolean", {"true": True, '"FALSE"': False}, ['"yes"', "1", '"true\\n"']),
        ("bigint", {"-3": -3, '"+04"': 4}, ["12.0", '""', '" 1"', str(2**63)]),
        ("double", {"1.5": 1.5, '"-2e1"': -20.0}, ['"NaN"', '"1.5d"']),
        (
            "date",
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2025-02-30"', '"2026"', '"2026-1-2"'],
        ),
        (
            "timestamp",
            {'"2026-01-02T03:04:05.5-08:00"': utc("2026-01-02T11:04:05.5")},
            ['"2026-01-02"', '"2026-01-02T03:04:05"', '"2026-01-02T24:00:00Z"'],
        ),
    ],
)
def test_typed_attributes_require_strict_format(spark, data_type, readable, ill_typed):
    cases = readable | dict.fromkeys(ill_typed)
    documents = {f'{{"a":{text}}}': value for text, value in cases.items()}
    assert_field_cases(spark, attribute("a", data_type), documents)


def test_invalid_relationship_does_not_affect_other_relationships(spark):
    text = '{"tags":{"data":[{"id":"1"}]},"person":{"data":{"id":7}}}'
    df = make_df(spark, "relationships string", [(text,)])
    parsed_df = with_fields(
        df, relationship("tag", "tags"), relationship("person", "person")
    )
    assert collect_rows(parsed_df, "tag", "person") == [(None, "7")]
