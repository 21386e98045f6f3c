"""Test repair suggestions for dates, spellings and centres."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from tests.support.made_up import MONDAY
from tests.support.tables import (
    assert_same_rows,
    add_row_numbers,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tidyroll.datasets import FELLOWS
from tidyroll.repairs import queries


def test_date_format_is_inferred_from_first_date_in_each_file(spark, tmp_path):
    files = [
        (
            "month_first",
            {
                "NA": None,
                "1/2/2025": datetime(2025, 1, 2),
                "13/2/2025": None,
                "2025-01-02": None,
            },
        ),
        (
            "day_first",
            {"13/2/2025": datetime(2025, 2, 13), "1/2/2025": datetime(2025, 2, 1)},
        ),
        ("iso", {"2025-1-2": datetime(2025, 1, 2), "2025-01-02 10:00:00": None}),
        (
            None,
            {
                "soon": None,
                "13/2/2025": datetime(2025, 2, 13),
                "3 Mar 2025": datetime(2025, 3, 3),
            },
        ),
        (None, {"NA": None}),
        (None, {}),
    ]
    uploads, expected = [], []
    for file_id, (date_format, dates) in enumerate(files):
        content = "\n".join(
            [",".join(FELLOWS.required), *(f",,,,,{text}" for text in dates)]
        )
        uploads.append(
            {
                "file_id": file_id,
                "dataset": "fellows",
                "received_at": MONDAY,
                "content": content,
            }
        )
        for record_no, (text, parsed) in enumerate(dates.items(), start=1):
            parse_result = {
                "raw_text": None if text == "NA" else text,
                "guessed_layout": date_format,
                "parsed": parsed,
            }
            expected.append(
                {"file_id": file_id, "record_no": record_no, **parse_result}
            )
    assert_same_rows(
        queries.parse_dates_guessed_format(
            spark, write_tables(tmp_path, csv_files=uploads)
        ),
        expected,
    )


def test_each_phone_repair_rule_fixes_its_format_error(spark, tmp_path):
    # All phone numbers are synthetic.
    repairs = {
        "5120000001.0": "decimal_suffix",
        "+234 (0) 512 000 0001": "bracketed_zero",
        "05120000001, 05120000002": "first_of_several",
        "O512000000\uff11": "lookalike_digits",
        "0512/000/0001": "digits_only",
    }
    expected = {
        raw_phone: (repair, "2345120000001", True)
        for raw_phone, repair in repairs.items()
    }
    expected |= {
        "0512/000/0009": ("digits_only", "2345120000009", False),
        "ask me": (None, None, False),
    }
    phones = ["05120000001", None, *expected]
    survey = add_row_numbers(
        {"fellow_id": "A", "week": week, "phone_number": raw_phone}
        for week, raw_phone in enumerate(phones)
    )
    suggestions = queries.phone_repair_suggestions(
        spark, write_tables(tmp_path, survey=survey)
    ).collect()
    assert {row.phone_number: row[-3:] for row in suggestions} == expected


def test_centre_imputation_beats_most_frequent_centre_per_town_baseline(
    spark, sample_dir
):
    fellows = collect_rows(queries.learned_centre_imputation(spark, sample_dir))
    towns = {
        row["row_no"]: row["town"] for row in read_table_rows(sample_dir, "fellows")
    }
    code_counts_by_town = defaultdict(Counter)
    for row in fellows:
        if row["role"] == "train":
            for town_key in {None, towns[row["row_no"]]}:
                code_counts_by_town[town_key][row["alc_code"]] += 1
    mode_by_town = {
        town: min(counts, key=lambda code: (-counts[code], code))
        for town, counts in code_counts_by_town.items()
    }
    held_out = [row for row in fellows if row["role"] == "test"]
    baseline_correct = sum(
        row["alc_code"] == mode_by_town.get(towns[row["row_no"]], mode_by_town[None])
        for row in held_out
    )
    assert (
        sum(row["alc_code"] == row["predicted_code"] for row in held_out)
        > baseline_correct
    )


def test_prediction_is_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, fellows=add_row_numbers([{"fellow_id": "F1"}]))
    assert queries.learned_centre_imputation(spark, data_dir).collect() == [
        (1, "F1", "UNKNOWN", "missing", None, None)
    ]
