"""Unit tests for column expressions. All phone numbers and malformed strings are synthetic."""

import itertools
import sys
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, exists, get, lit, struct, transform

from tests.support.brute_force import parse_csv_text
from tidyroll.functions import cells, csv_text, dates, text
from tidyroll.functions.names import deduplicate_names
from tidyroll.functions.phones import standardise_phone

few_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, expected, data_type=pa.string()):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def test_standardises_phone_formats(spark):
    phones = [
        "05123456789",
        "2345123456789",
        "+234 512 345 6789",
        "(+234) 512.345-6789",
        "0512\xa0345\t6789\x1f",
    ]
    phones += [
        f"0512{text.WHITE_SPACE}3456789",
        "002345123456789",
        "+002345123456789",
        "0005123456789",
        "5123456789",
    ]
    expected = dict.fromkeys(phones, "2345123456789")
    expected |= {"02341234567": "2342341234567", "512345678.0": "2345123456780"}
    assert_maps(spark, standardise_phone("value"), expected)


def test_invalid_phones_become_null(spark):
    invalid = [
        None,
        "",
        "2341234567",
        "+234 (0) 5123456789",
        "51234567",
        "++2345123456789",
        "0512/345/6789",
    ]
    invalid += ["5123456789.0", "051234567\uff18\uff19", "0512345678", "0012345678"]
    assert_maps(spark, standardise_phone("value"), dict.fromkeys(invalid))


def test_standardises_phones_with_custom_country_code(spark):
    assert_maps(
        spark,
        standardise_phone("value", "99", 5),
        {"012345": "9912345", "+99 12345": "9912345", "1234": None},
    )


@few_examples
@given(
    st.lists(st.from_regex(r"\+?(00)?(0|234)?[0-9]{9,11}", fullmatch=True), min_size=40)
)
def test_standardise_phone_is_idempotent(spark, phones):
    standardised = standardise_phone("value")
    assert all(
        evaluate(
            spark, standardise_phone(standardised).eqNullSafe(standardised), phones
        )
    )


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_title_case_matches_python(spark):
    alphabet = "aZ\xc9\xdf\u01c6\u1e62 -4\u0301\xa0\n\U0001f600"
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    texts += ["kelu-DARA 4b", "cross  RIVER", "f.c.t", "o'neil", "\x1c\u3000 x\x85"]
    assert_maps(
        spark,
        text.title_case("value"),
        {value: value.strip().title() for value in texts} | {None: None},
    )


def test_title_case_preserves_non_letters(spark):
    numerals = "\u2163-\u2163 \u2173"
    assert_maps(
        spark, text.title_case("value"), {f"zone{numerals}b": f"Zone{numerals}B"}
    )


def test_normalise_name_ignores_case_order_and_punctuation(spark):
    assert_maps(
        spark,
        text.normalise_name("value"),
        {"Gorfe, \xc9LU  s.": "gorfe s \xe9lu", "a-b\tc": "a-b\tc", " ,.": None},
    )


def test_null_tokens_require_exact_match(spark):
    unchanged = {value: value for value in (" NA ", "none", "Null", " ")}
    assert_maps(
        spark,
        cells.null_if_token(col("value")),
        dict.fromkeys(cells.NULL_TOKENS) | unchanged,
    )


def test_parses_and_validates_integers(spark):
    valid = {
        "3": 3,
        "-1": -1,
        "3.0": 3,
        "007": 7,
        "9" * 18: 10**18 - 1,
        "NA": None,
        None: None,
    }
    invalid = dict.fromkeys(
        ["3.5", "3.00", "+3", " 3", "3\n", "1e2", "9" * 19, "\uff13"]
    ) | {str(2**63 - 1): 2**63 - 1}
    assert_maps(spark, cells.whole_number(col("value")), valid | invalid)
    assert_maps(
        spark,
        cells.is_invalid_number(col("value")),
        {value: value in invalid for value in valid | invalid},
    )


def test_parses_excel_serial_timestamps(spark):
    expected = {
        "45666.29248843": datetime(2025, 1, 9, 7, 1, 11, tzinfo=timezone.utc),
        "0.9999999": datetime(1899, 12, 31, tzinfo=timezone.utc),
        **dict.fromkeys(["1" + "0" * 30, "-700000", "NaN", None]),
    }
    assert_maps(spark, cells.parse_serial_timestamp(col("value")), expected)


def test_date_parsing_is_strict(spark):
    valid = {
        "2024-1-5": datetime(2024, 1, 5),
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime.min,
    }
    invalid = [
        None,
        "2024",
        "2024-02-30",
        "1500-02-29",
        "0000-01-01",
        "15/01/2024",
        "2024-01-15 10:00:00",
        "2024-1-5\n",
    ]
    assert_maps(spark, dates.parse_date("value"), valid | dict.fromkeys(invalid))


def test_parse_date_uses_first_matching_format(spark):
    expected = {"1/2/2025": datetime(2025, 2, 1), "1/13/2025": datetime(2025, 1, 13)}
    expected["9 dEC 2024"] = datetime(2024, 12, 9)
    assert_maps(
        spark,
        dates.parse_date("value", ["day_first", "month_first", "month_name"]),
        expected,
    )


@pytest.mark.parametrize("monday", [date(2025, 9, 22), date(1969, 12, 22)])
def test_day_and_week_boundaries_use_utc(spark, monday):
    start = datetime(monday.year, monday.month, monday.day, 6, tzinfo=timezone.utc)
    microsecond = timedelta(microseconds=1)
    midnight = start - timedelta(hours=6)
    data_type = pa.timestamp("us", "UTC")
    assert_maps(
        spark,
        dates.week_start("value"),
        {start: start, start - microsecond: start - timedelta(weeks=1)},
        data_type,
    )
    assert_maps(
        spark,
        dates.utc_day("value"),
        {midnight: monday, midnight - microsecond: monday - timedelta(days=1)},
        data_type,
    )
    expected_strings = {
        start: f"{monday} 06:00:00",
        start - microsecond: f"{monday} 05:59:59.999999",
    }
    assert_maps(spark, dates.format_utc_timestamp("value"), expected_strings, data_type)


def parse_csv_in_spark(spark, contents):
    records = csv_text.split_records(col("value"))
    parsed = struct(
        transform(records, csv_text.split_fields),
        exists(records, csv_text.has_unclosed_quote),
    )
    return [tuple(result.values()) for result in evaluate(spark, parsed, contents)]


def test_csv_parsing_matches_reference_for_all_short_inputs(spark):
    contents = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('a," \n\r', repeat=length)
    ]
    contents += ["\ufeff" + content for content in contents[:260]] + [
        "a\n\ufeffb",
        "a\u2028b\x85c,\x0b\n\x0c",
    ]
    assert parse_csv_in_spark(spark, contents) == [
        parse_csv_text(content) for content in contents
    ]


def test_get_field_at_matches_split_fields(spark):
    records = ["", "a", "a,", '"a,b","c""d"e', ',"x\ny",z']
    for position in range(-1, 4):
        field = csv_text.get_field_at(col("value"), lit(position))
        assert all(
            evaluate(
                spark,
                field.eqNullSafe(get(csv_text.split_fields(col("value")), position)),
                records,
            )
        )


def test_large_fields_and_records_do_not_cause_stack_overflow(spark):
    contents = ['"' + 'a""\n' * 100_000 + '"', '"x",' * 100_000, " \n" * 100_000 + "a"]
    expected = [[['a"\n' * 100_000]], [["x"] * 100_000 + [""]], [["a"]]]
    assert parse_csv_in_spark(spark, contents) == [
        (records, False) for records in expected
    ]


def test_duplicate_column_names_get_numeric_suffix():
    assert deduplicate_names(["a", "A", "", "State"], taken=["state"]) == [
        "a",
        "A (2)",
        "unnamed",
        "State (2)",
    ]
