"""Tests comparing column expressions with Python's parsers on fixed and random synthetic input."""

import csv
import hashlib
import io
import json
import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from tests.builders import column, values
from tripworks.functions import amounts, csv_text, json_text, keys, parsing, times
from tripworks.schemas import TIMESTAMP_TYPE
from tripworks.session import configured

INFINITY = float("inf")


def random_texts(fragments, count=4000, longest=8):
    rng = random.Random(0)
    empty = fragments[0][:0]
    return [
        empty.join(rng.choices(fragments, k=rng.randint(0, longest)))
        for _ in range(count)
    ]


def round_to_cents(number: str) -> Decimal:
    return Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def any_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_integer_parsing_validates_format_and_range(any_mode):
    texts = [
        *random_texts("0019 +-.e\t٣", longest=5),
        "2147483647",
        "2147483648",
        "0" * 30,
    ]
    expected = [
        int(t) if re.fullmatch(r" *[+-]?[0-9]+ *", t) and int(t) < 2**31 else None
        for t in texts
    ]
    parsed_df = column(any_mode, "string", *texts).select(
        parsing.whole_number("v", "int")
    )
    assert values(parsed_df) == expected


def test_number_parsing_accepts_fraction_and_exponent(any_mode):
    texts = [
        *random_texts("0159 +-..eEd\t", longest=6),
        "NaN",
        "Infinity",
        "0x1p3",
        "1e999",
    ]
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    expected = [
        float(t) if re.fullmatch(pattern, t) and math.isfinite(float(t)) else None
        for t in texts
    ]
    assert (
        values(column(any_mode, "string", *texts).select(parsing.number("v")))
        == expected
    )


def test_decimal_parsing_rounds_without_floating_point_error(any_mode):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        " 1.5e3 ": Decimal("1500.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "1e-999999999": Decimal("0.00"),
        "1e16": None,
        "1e999999999": None,
        "1,5": None,
    }
    parsed_df = column(any_mode, "string", *cases).select(parsing.decimal_number("v"))
    assert values(parsed_df) == list(cases.values())


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(any_mode):
    invalid = [
        "2021-02-29 00:00:00",
        "2021-1-01 00:00:00",
        "2021-01-01",
        "2021-01-01T00:00:00",
    ]
    invalid += ["2021-01-01 24:00:00", "2021-01-01 00:00:00\n", "0000-01-01 00:00:00"]
    parsed_df = column(any_mode, "string", "2021-03-14 02:30:00", *invalid).select(
        parsing.parse_time("v")
    )
    assert values(parsed_df) == [datetime(2021, 3, 14, 2, 30)] + [None] * len(invalid)


def test_cents_round_half_away_from_zero(any_mode):
    rng = random.Random(0)
    doubles = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 9), 3) for _ in range(5000)
    ]
    invalid = [math.nan, INFINITY, -1e16, None]
    rounded_df = column(any_mode, "double", *doubles, *invalid).select(
        amounts.cents("v")
    )
    assert values(rounded_df) == [round_to_cents(repr(x)) for x in doubles] + [
        None
    ] * len(invalid)


def test_amount_text_has_no_trailing_zeros(spark):
    formatted_df = column(spark, "double", 12.0, 0.5, 100.0, -0.001, 1e7).select(
        amounts.amount_text("v")
    )
    assert values(formatted_df) == ["12", "0.5", "100", "0", "10000000"]


def test_unknown_payment_codes_map_to_empty_label(spark):
    descriptions_df = column(spark, "int", 1, 6, 7, None).select(
        amounts.payment_description("v")
    )
    assert values(descriptions_df) == ["Credit card", "Voided trip", "EMPTY", "EMPTY"]


def test_growth_is_zero_when_previous_value_is_zero_or_null(spark):
    previous_df = column(spark, "int", 100, 0, None)
    assert values(previous_df.select(amounts.growth_ratio(lit(150), "v"))) == [
        0.5,
        0,
        0,
    ]
    assert values(previous_df.select(amounts.growth_ratio(lit(None), "v"))) == [
        None,
        0,
        0,
    ]


def test_timestamps_ignore_daylight_saving_and_floor_to_seconds(spark):
    timestamps_df = column(
        spark,
        TIMESTAMP_TYPE,
        datetime(2021, 3, 14, 2, 30, 0, 900_000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    )
    expected = ["2021-03-14 02:30:00", "1969-12-31 23:59:59"]
    assert values(timestamps_df.select(times.time_text("v"))) == expected
    floored_col = times.from_second_number(times.second_number.sql("v"))
    assert list(map(str, values(timestamps_df.select(floored_col)))) == expected


def test_epoch_millis_parsing_truncates_fractional_milliseconds(any_mode):
    cases = {
        "1700000000000.99999999": datetime(2023, 11, 14, 22, 13, 20),
        "-1.9": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
        "-62135596800000": datetime(1, 1, 1),
        "253402300800000": None,
        "1e30": None,
        "soon": None,
    }
    parsed_df = column(any_mode, "string", *cases).select(times.from_epoch_millis("v"))
    assert values(parsed_df) == list(cases.values())


def test_fingerprints_of_shifted_fields_collide_without_separator(spark):
    hashes_df = spark.range(1).select(
        keys.fingerprint_hex(["1", "23"]).alias("plain"),
        keys.fingerprint_binary(["12", "NULL", "3"]).alias("shifted"),
        keys.fingerprint_hex(["1", "23"], separator="|").alias("separated"),
        keys.surrogate_key(["1", "NULL"]).alias("surrogate"),
    )
    assert hashes_df.first() == (
        hashlib.md5(b"123").hexdigest(),
        hashlib.md5(b"123").digest(),
        hashlib.md5(b"1|23").hexdigest(),
        hashlib.md5(b"1-_null_").hexdigest(),
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    texts = random_texts(["a", ",", '"', " ", "\\", "$1", "é"], longest=4)
    rows = [texts[i : i + 4] for i in range(0, len(texts), 4)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines_df = column(spark, "string", *buffer.getvalue().splitlines())
    assert values(lines_df.select(csv_text.split_fields("v"))) == rows


def test_split_fields_preserves_text_with_unescaped_or_unclosed_quotes(spark):
    long_field = 'x,""' * 50_000
    lines_df = column(spark, "string", 'a,"b,c', '5" pipe,x', f'"{long_field}",z')
    expected = [["a", "b,c"], ['5" pipe,x'], [long_field.replace('""', '"'), "z"]]
    assert values(lines_df.select(csv_text.split_fields("v"))) == expected


def test_strip_invalid_utf8_matches_python_decoder(spark):
    fragments = [
        bytes([b])
        for b in b"a,\x80\x9f\xa0\xbd\xbf\xc0\xc3\xe0\xe2\xed\xef\xf0\xf4\xff"
    ]
    lines = random_texts(
        [*fragments, "\N{REPLACEMENT CHARACTER}".encode()], count=20_000
    )
    stripped_df = column(spark, "binary", *lines).select(
        csv_text.strip_invalid_utf8("string(v)")
    )
    assert values(stripped_df) == [line.decode(errors="ignore") for line in lines]


def test_json_object_parsing_matches_python_parser(spark):
    rng = random.Random(0)
    valid_json = '{"a": "x", "b": [1, {"a": -2e3}], "c": "\\"3,", "a": 9.90}'
    texts = [
        valid_json,
        "{}",
        "[{}]",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1}]}',
        '{"A": 1}',
        "",
        "null",
    ]
    texts += [
        '{"a":1}],"x":[1',
        '{"a":2},{}]}',
        '{"a":3},{}],"x":[{}',
        '{"a":4}],"damage":null}',
    ]
    for _ in range(4000):
        start = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *'{}[]",:\\ 1.-e'])
        texts.append(
            valid_json[:start]
            + replacement
            + valid_json[start + rng.choice([0, 1, 5, 99]) :]
        )

    def parse_field_a(text):
        try:
            parsed = json.loads(
                text, parse_float=str, parse_int=str, parse_constant=int
            )
        except ValueError:
            return None
        return (parsed.get("a"),) if isinstance(parsed, dict) else None

    df = column(spark, "string", *texts)
    parsed_df = json_text.with_json_object(
        df, "o", json_text.quote_numbers("v"), {"a": "string"}
    )
    assert [
        (row.v, row.o) for row in parsed_df.collect() if row.o != parse_field_a(row.v)
    ] == []
