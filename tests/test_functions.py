"""Tests comparing column expressions with their Python equivalents. Edge cases are synthetic."""

from __future__ import annotations

import csv
import io
import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from labelmill.functions import csv_text, json_text, keys, text, times
from labelmill.sources.csv_blocks import RecordSplitter
from labelmill.functions.literals import named
from labelmill.functions.types import inferred_type
from tests.inputs import BYTE_ORDER_MARK, march_datetime, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_not_blank_matches_str_strip(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    assert evaluate(spark, keys.not_blank, characters) == [
        bool(c.strip()) for c in characters
    ]


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        ("null", ["k", "   ", "\xa0", "NA", "null", "na", " NA"]),
        ("blank", ["k", "NA", "null", "na", " NA"]),
        ("na", ["k", "   ", "\xa0", "na", " NA"]),
    ],
)
def test_key_policies_differ_on_whitespace_and_na_tokens(spark, policy, kept):
    values = ["k", None, "", "   ", "\xa0", "NA", "null", "na", " NA"]
    actual = evaluate(spark, lambda value: keys.is_valid_key(value, policy), values)
    assert actual == [value in kept for value in values]


def test_non_string_keys_are_validated_as_strings(spark):
    actual = evaluate(
        spark, lambda v: keys.is_valid_key(v, "na"), [0.0, float("nan"), None], "double"
    )
    assert actual == [True, False, False]


def test_rejects_unknown_key_policy(spark):
    with pytest.raises(ValueError, match="strict"):
        keys.is_valid_key(F.lit("k"), "strict")


def ends_inside_quotes(line):
    (splitter := RecordSplitter()).feed(f"{line}\n".encode())
    return splitter.inside


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_split_fields_matches_stdlib_csv(spark, delimiter):
    texts = generate_all_strings(f'"{delimiter}a ', 6)
    fields = evaluate(
        spark, lambda value: csv_text.split_fields(value, delimiter), texts
    )
    assert fields == [next(csv.reader([t], delimiter=delimiter)) for t in texts]


def test_very_long_quoted_field_does_not_overflow_the_stack(spark):
    record = '"' + 'a"",\n' * 100_000 + '",b' + ',""' * 20_000
    expected = ['a",\n' * 100_000, "b"] + [""] * 20_000
    assert evaluate(spark, csv_text.split_fields, [record]) == [expected]
    assert evaluate(spark, csv_text.is_well_quoted, [record]) == [True]
    assert list(map(ends_inside_quotes, [record, record[:-1]])) == [False, True]


def test_join_fields_matches_stdlib_csv(spark):
    records = [
        list(pair) for pair in product(generate_all_strings('",a\r\n', 2), repeat=2)
    ]

    def format_csv_row(fields):
        csv.writer(buffer := io.StringIO()).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    actual = evaluate(spark, csv_text.join_fields, records, "array<string>")
    assert actual == [format_csv_row(fields) for fields in records]


def test_unclosed_quote_detection_matches_stdlib_csv():
    texts = generate_all_strings('",a', 7)
    continues_on_next_line = [
        len(list(csv.reader([t + "\n", "x\n"]))) == 1 for t in texts
    ]
    assert list(map(ends_inside_quotes, texts)) == continues_on_next_line


def test_only_one_leading_byte_order_mark_is_removed(spark):
    bom = BYTE_ORDER_MARK
    headers = [f'{bom}"a"', f"{bom}{bom}a,{bom}", bom, None]
    assert evaluate(spark, csv_text.header_names, headers) == [
        ["a"],
        [f"{bom}a", bom],
        [],
        [],
    ]


def test_confidence_values_are_validated_as_decimal_strings(spark):
    valid = ["0", "1", "00", "01", "0.5", "1.000", "000.999"]
    invalid = [
        "",
        "2",
        "10",
        "1.01",
        "1.00000000000000000001",
        ".5",
        "1.",
        "+1",
        "1\n",
        " 1",
        "1d",
    ]
    actual = evaluate(
        spark, lambda v: text.matches(v, text.CONFIDENCE_FORMAT), valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_type_inference(spark):
    cases = [
        ("bigint", ["0012", "+3", "-" + "9" * 18]),
        ("double", ["1", "9" * 19]),
        ("double", ["1", "NA"]),
        ("double", [".5", "1.", "-1E+3"]),
        ("double", [None, ""]),
        ("boolean", ["True", "fALSE", None]),
        ("string", ["true", "1"]),
        ("string", ["001d"]),
        ("string", ["y", "n"]),
        ("string", ["2025-03-03"]),
        ("string", ["1", " 1"]),
        ("string", ["1\n"]),
        ("string", ["\N{FULLWIDTH DIGIT ONE}"]),
    ]
    rows = [
        (case_id, value)
        for case_id, (_, values) in enumerate(cases)
        for value in values
    ]
    df = make_df(spark, rows, "n int, value string")
    types_df = df.groupBy("n").agg(inferred_type(F.col("value")))
    assert sorted(map(tuple, types_df.collect())) == [
        (n, c[0]) for n, c in enumerate(cases)
    ]


def test_is_json_object_accepts_only_single_complete_object(spark):
    document = '{"a": [1, {"b": null}], "c": "x\\n", "d": -0.5e1}'
    texts = [document[:end] for end in range(len(document) + 1)]
    texts += [
        document[:index] + document[index + 1 :] for index in range(len(document))
    ]
    texts += [
        document + suffix
        for suffix in (" \n", "x", "{}", ",{}", "]", '],{"_seal":1}]', "}")
    ]
    texts += ['{"a":1,"a":2}', '{"a":NaN}', "{'a':1}", '{"a":1,}', '{"a":"\t"}']
    texts += ["null", "[{}]", "7"]

    def is_object(candidate):
        try:
            return isinstance(json.loads(candidate, parse_constant=int), dict)
        except ValueError:
            return False

    actual = evaluate(spark, json_text.is_json_object, [*texts, None])
    assert actual == [*map(is_object, texts), False]


def test_datetime_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_times = [march_datetime(30, 2, 59, 59.999999)]
    assert evaluate(spark, times.stamp_of, dst_gap_times, "timestamp_ntz") == [
        "20250330_025959"
    ]
    assert evaluate(spark, times.hour_of, dst_gap_times, "timestamp_ntz") == [
        march_datetime(30, 2)
    ]
    assert evaluate(spark, times.week_of, dst_gap_times, "timestamp_ntz") == [
        march_datetime(24).date()
    ]


def test_named_resolves_columns_with_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b` c").select(named("a.`b` c")).first() == (0,)


def test_is_json_object_accepts_key_colliding_with_sentinel(spark):
    texts = [
        f'{{"_seal":{value},"success":true}}'
        for value in ("1", '"x"', "[1]", "{}", "null")
    ]
    assert evaluate(spark, json_text.is_json_object, texts) == [True] * len(texts)
