"""Tests for cleaning raw order lines. The malformed values are synthetic."""

import datetime
import itertools
import re

import pytest
from pyspark.sql.functions import col, lit

from basketcast.columns import TEXT_FIELDS, MissingColumnsError
from basketcast.functions.parsing import date_string_variants, parse_date
from basketcast.operators import cleaning
from tests.support import make_raw_lines

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"


def clean_column_values(spark, column, values):
    """Map each raw value of a column to its cleaned value, or to None if the line is dropped."""
    cleaned_df = cleaning.clean_lines(
        make_raw_lines(spark, [{column: value} for value in values])
    )
    cleaned_by_seq = dict(cleaned_df.select("line_seq", column).collect())
    return {value: cleaned_by_seq.get(seq) for seq, value in enumerate(values, start=1)}


def test_numbers_are_parsed_as_decimals_ignoring_commas(spark):
    valid = {
        "1,200": 1200,
        "1,5": 15,
        "1.200": 1.2,
        "1e3": 1000,
        "+2": 2,
        ".5": 0.5,
        "3.": 3,
        "-3": -3,
    }
    valid |= {f"\t4{NO_BREAK}": 4, ", 7": 7, "1E-2": 0.01, "1.7e308": 1.7e308}
    invalid = [
        None,
        "",
        "abc",
        "nan",
        "NaN",
        "5d",
        "5f",
        "0x10",
        "0x1p3",
        "inf",
        "Infinity",
        "1e999",
        "-1e999",
    ]
    invalid += [
        "1 200",
        "1.2.3",
        ".",
        "-",
        "e5",
        "1e",
        "1_0",
        "\N{FULLWIDTH DIGIT FIVE}",
        f"5{ZERO_WIDTH}",
        "\x005",
    ]
    expected = valid | dict.fromkeys(invalid, 0)
    assert clean_column_values(spark, "declared_skus", expected) == expected


def test_only_positive_quantities_are_kept(spark):
    expected = {
        "0.25": 0.25,
        "0": None,
        "-3": None,
        "nan": None,
        "inf": None,
        None: None,
    }
    assert clean_column_values(spark, "quantity", expected) == expected


@pytest.mark.parametrize("column", TEXT_FIELDS)
def test_text_is_trimmed_and_missing_values_become_unknown(spark, column):
    expected = dict.fromkeys(
        [None, "", " \t", "nan", " nan ", f"None{WIDE}", "N/A", "NULL"], "UNKNOWN"
    )
    expected |= {f"{NO_BREAK} C 1\n": "C 1", "a\nb ": "a\nb", " N/A": "N/A", "x": "x"}
    expected |= {
        text: text
        for text in ("none", "007", f"{ZERO_WIDTH}C1", "e\N{COMBINING ACUTE ACCENT}")
    }
    assert clean_column_values(spark, column, expected) == expected


def test_order_ids_are_preserved_unless_missing(spark):
    expected = {
        " O1": " O1",
        " ": " ",
        "007": "007",
        "": None,
        "null": None,
        "#N/A N/A": None,
    }
    assert clean_column_values(spark, "order_id", expected) == expected


def test_only_valid_in_range_dates_are_kept(spark):
    expected = dict.fromkeys(
        ["05/03/2025", "5/3/2025", "05/3/2025", "5/03/2025"], datetime.date(2025, 3, 5)
    )
    assert date_string_variants(datetime.date(2025, 3, 5)) == set(expected)
    expected |= {"29/2/2024": datetime.date(2024, 2, 29)}
    expected |= {
        "22/09/1677": datetime.date(1677, 9, 22),
        "11/04/2262": datetime.date(2262, 4, 11),
    }
    invalid = [
        None,
        "",
        "29/2/2025",
        "31/04/2025",
        "0/1/2025",
        "1/13/2025",
        "05/03/25",
        "2025-03-05",
        "2025",
    ]
    invalid += [
        "05/03/2025 10:00",
        " 05/03/2025",
        "05/03/2025\n",
        "005/03/2025",
        "21/09/1677",
        "12/04/2262",
    ]
    expected |= dict.fromkeys(invalid)
    assert clean_column_values(spark, "order_date", expected) == expected


def test_reports_all_missing_columns_and_ignores_extra_columns(spark):
    raw_df = make_raw_lines(spark, [{}])
    assert (
        cleaning.clean_lines(raw_df.withColumn("remark", lit("x"))).columns
        == raw_df.columns
    )
    with pytest.raises(MissingColumnsError, match="province, unit"):
        cleaning.clean_lines(raw_df.drop("unit", "province"))


def test_audit_and_quarantine_account_for_every_line(spark):
    overrides = [
        {},
        {},
        {"order_date": "x", "quantity": "0"},
        {"quantity": "-3", "order_id": ""},
        {"order_id": "NA"},
    ]
    raw_df = make_raw_lines(spark, overrides)
    assert cleaning.cleaning_audit(raw_df).first() == (5, 1, 1, 3, 0.0, 5.0)
    rejected_df = cleaning.find_rejected_lines(raw_df).select(
        "line_seq", "reason", "order_id"
    )
    assert sorted(rejected_df.collect()) == [
        (3, "bad_date", "O1"),
        (4, "bad_quantity", ""),
        (5, "no_order_id", "NA"),
    ]


def test_profiles_are_zero_for_empty_input(spark):
    raw_df = make_raw_lines(spark, [])
    assert cleaning.cleaning_audit(raw_df).first() == (0, 0, 0, 0, 0.0, 0.0)
    assert sorted(cleaning.unknown_value_profile(raw_df).collect()) == [
        (name, 0, 0, 0, 0) for name in sorted(TEXT_FIELDS)
    ]


def test_date_fast_path_skips_regex_and_stays_strict(spark, capsys):
    def parse_strict(text):
        try:
            return datetime.date(
                *map(
                    int,
                    re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4})", text).group(
                        3, 2, 1
                    ),
                )
            )
        except (AttributeError, ValueError):
            return None

    date_strings = {
        "".join(
            dict(zip(positions, replacements)).get(i, char)
            for i, char in enumerate("12/11/2125")
        )
        for positions in itertools.combinations(range(10), 2)
        for replacements in itertools.product("013 \t\0T+-/:é", repeat=2)
    }
    parsed_df = spark.createDataFrame([*zip(date_strings)], "text string").select(
        "text", parse_date(col("text")).alias("day")
    )
    assert dict(parsed_df.collect()) == {
        text: parse_strict(text) for text in date_strings
    }
    parsed_df.explain("formatted")
    assert "ELSE regexp_replace(" in re.sub(
        r"(try_)?cast\(", "", capsys.readouterr().out
    )


def test_integers_of_any_length_are_parsed_as_floats(spark):
    values = ["007", "9" * 15, "9" * 16, "9" * 25]
    assert clean_column_values(spark, "quantity", values) == {
        value: float(value) for value in values
    }
