"""Edge-case input tables. All names, phone numbers, emails and malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

from tests.support.workbooks import RawCell, build_workbook
from tidyroll.datasets import DATASETS

# Timestamps are offset from this Monday at 06:00 to fall on and around day and week boundaries.
MONDAY = datetime(2025, 9, 22, 6, tzinfo=timezone.utc)
TIMES = [
    MONDAY + timedelta(hours=hours, microseconds=micros)
    for hours in (-500_000, -336, -168, -6, 0, 18, 24, 168, 169, 990)
    for micros in (-1, 0, 0, 1)
]

IDS = [f"FL{number:03}" for number in range(90)]
EDGE_CASE_IDS = [None, "", " ", "fl001", " FL002", "FL003\xa0", "NA", "FL\xe9"]
NON_RESPONDENT_IDS = ["quiet", "QUIET", "\tQuiet\xa0", "quiet ", "qui\xe9t", "QUI\xc9T"]
STATES = [
    None,
    "",
    " \t",
    "Varenu",
    "Varenu",
    "varenu",
    " VARENU\xa0",
    "\x1cvarenu\n",
    "kelu-DARA 4b",
    "n'dovari",
]
STATES += [
    "c.d.t",
    "upper  moshet",
    "\xe9lumb\xe9",
    "e\u0301lumbe\u0301",
    "\U0001f600x",
    "\u200bvarenu",
]
CODES = [
    None,
    "",
    "UNKNOWN",
    "ALC-0",
    "ALC-0",
    "ALC-0",
    "ALC-1",
    "alc-1",
    "ALC-1 ",
    "ALC-2",
    "ALC-3",
]
DATES = [
    None,
    "",
    "2025-01-06",
    "2025-1-6",
    "2024-02-29",
    "2025-02-29",
    "0000-01-01",
    "0001-01-01",
    "1500-02-29",
]
DATES += [
    "1582-10-10",
    "9999-12-31",
    "2025-01-06\n",
    " 2025-01-06",
    "2025-03-09 02:30:00",
    "2025-01-06 24:00:00",
]
DATES += [
    "2025/1/6",
    "01/02/2025",
    "13/1/2025",
    "2/2/2025",
    "6 jAN 2025",
    "31 Feb 2025",
    "\uff12025-01-06",
    "45630",
]
NAMES = [
    None,
    "",
    " ,.",
    "Salu Gorfe",
    "gorfe, SALU",
    "Salu Gorfee",
    "Slu Gorf",
    "S. Gorfe",
]
NAMES += ["Sal\xfa Gorfe", "Al", "B"]
NOTES = [
    None,
    "",
    "NA",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
]
NOTES += ['"', "#1", '\\"', "\U0001f600", '""', "long " * 5_000]
BAD_PHONES = [
    None,
    "",
    " ",
    "ask me",
    "2341234567",
    "+234 (0) 5120000001",
    "5120000001.0",
    "\uff105120000001",
    "N/A",
]
EDGE_CASE_EMAILS = [
    None,
    None,
    "",
    " ",
    "none@example.com",
    "none@example.com",
    "none@example.com",
    "P1@example.com ",
]
CELLS = [
    "",
    "NA",
    " NA ",
    "none",
    "N/A",
    "nan",
    "7",
    "-07",
    "1.5",
    "2e-3",
    "a,b",
    'q"q',
    "x\ny",
    " ",
    "\\",
]

MALFORMED_CSV = [
    None,
    "",
    "\ufeff \t\r\n\n",
    '"alc_code',
    'alc_code\nA\n"never ""closed""\nB,C\n',
    "alc_code\nA,\nB\nC,D,E",
    "week_number,alc_code,state\n1.5,A,x\nNA,A,x\nfive,A,x,y\n 1,A,x\n1234567890123456789,A,x",
    "week_number,state\nbad,x",
    "ALC_CODE,alc_code \nA,B",
    ",".join(DATASETS["fellows"].required) + ",email\nFL1,x,A,one",
    '\ufeff\nalc_code,,alc_code,Notes,notes,file_id,a.b`c\r"A"x"y",1,B\r\n \t\n""\n,\nq"r, "s,t\n',
    "alc_code,week_number,state",
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice([None, *TIMES])

    def make_fellow():
        return {
            "fellow_id": choice(
                IDS + EDGE_CASE_IDS + NON_RESPONDENT_IDS + IDS[:1] * 20
            ),
            "state": choice(STATES),
            "alc_code": choice(CODES),
            "cohort_number": choice([None, 1, 1, 2, -3]),
            "track": choice([None, "Data", "data", "Art, 2D"]),
            "enrollment_date": choice(DATES),
            "completion_status": choice([None, "done", "Done"]),
            "certification_status": choice([None, "", "pending"]),
            "full_name": choice(NAMES),
            "birth_date": choice([None, "", "2000-01-01", "2000-01-01", "1999-07-06"]),
            "town": choice([None, "Fesore", "Gorda", "gorda"]),
        }

    def make_alc_log():
        return {
            "week_number": choice([None, -1, 0, 99, 99, 100, *range(1, 13)]),
            "alc_code": choice(CODES),
            "state": choice(STATES),
            "cohort_number": choice([None, 1, 2]),
            "logged_at": random_timestamp(),
            "attendance": choice([None, -1, 12, 2**62 + 1, 2**62 + 2, -(2**63)]),
            "notes": choice(NOTES),
        }

    def make_response():
        person_id = rng.randrange(5, 95)
        phone = choice(
            [f"512{person_id + choice([0] * 9 + [1]):07}"] * 3 + ["4000000000"]
        )
        return {
            "fellow_id": choice(
                [f"FL{person_id:03}"] * 6
                + IDS[:1] * 3
                + [choice(EDGE_CASE_IDS), f" fl{person_id:03}"]
            ),
            "week": choice([None, -1, 1, 2, 3, 9, 10, 12, 99]),
            "phone_number": choice(
                [
                    phone,
                    f"0{phone}",
                    f"(+234) {phone}\n",
                    f"00234-{phone}",
                    choice(BAD_PHONES),
                ]
            ),
            "email": choice(
                [f"p{person_id - choice([0] * 9 + [1])}@example.com"] * 2
                + [choice(EDGE_CASE_EMAILS)]
            ),
            "submitted_at": random_timestamp(),
            "rating": choice([None, 1, 5]),
            "reflection": choice(NOTES),
        }

    def make_engagement():
        return {
            "alc_code": choice([*CODES, "ALC-9"]),
            "employer_name": choice([None, "", "Made Up Ltd"]),
            "engagement_date": choice(DATES),
            "notes": choice(NOTES[:3]),
        }

    def generate_with_duplicates(row_factory, size):
        rows = [row_factory() for _ in range(size)]
        for row in rng.sample(rows, size // 3):
            overrides = {
                name: choice(pool)
                for name, pool in (("alc_code", CODES[:3]), ("state", STATES[3:6]))
                if name in row
            }
            rows += [row, row, {**row, **overrides}][: rng.randint(1, 3)]
        return rng.sample(rows, len(rows))

    def make_table(row_factory, size):
        rows = generate_with_duplicates(row_factory, size)
        return [
            {**row, "row_no": row_no}
            for row, row_no in zip(rows, rng.sample(range(-50, 5_000), len(rows)))
        ]

    def make_csv_text(dataset):
        row_factory = {"fellows": make_fellow, "alc": make_alc_log}.get(
            dataset, make_engagement
        )
        extra_columns = rng.sample(
            ["stipend", "batch.no", "Checked By"], rng.randint(0, 2)
        )
        rows = generate_with_duplicates(
            lambda: row_factory() | {column: choice(CELLS) for column in extra_columns},
            rng.randint(0, 6),
        )
        for row in rows:
            if "fellow_id" in row and rng.random() < 0.3:
                row["fellow_id"] = f"NEW{rng.randrange(9)}"
        columns = [*row_factory(), *extra_columns]
        buffer = io.StringIO()
        csv_options = {
            "lineterminator": "\r\n",
            "quoting": choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        }
        writer = csv.DictWriter(
            buffer, rng.sample(columns, len(columns)), **csv_options
        )
        writer.writeheader()
        for row in rows:
            float_columns = [
                name
                for name in ("cohort_number", "week_number")
                if row.get(name) and rng.random() < 0.3
            ]
            writer.writerow(row | {name: f"{row[name]}.0" for name in float_columns})
        return buffer.getvalue()

    def make_survey_workbook():
        columns = rng.sample([*DATASETS["survey"].columns, "phone_std", "mood"], 9)
        serial_dates = [
            None,
            45666.29248843,
            45666,
            "soon",
            "45666",
            RawCell('t="e"><v>#REF!</v>'),
        ]
        size = rng.randint(0, 24)
        rows = generate_with_duplicates(
            lambda: make_response()
            | {"submitted_at": choice(serial_dates), "mood": choice(CELLS)},
            size,
        )
        return build_workbook(
            columns,
            [[row.get(name) for name in columns] for row in rows],
            shared_text=rng.random() < 0.5,
        )

    def add_upload_metadata(files):
        file_ids = rng.sample(range(-5, 500), len(files))
        return [
            {
                **file,
                "file_id": file_id,
                "file_name": "upload",
                "received_at": choice(TIMES[12:28]),
            }
            for file, file_id in zip(files, file_ids)
        ]

    required_columns = list(DATASETS["survey"].required)
    malformed_workbooks = [
        None,
        b"",
        make_survey_workbook()[:300],
        build_workbook([], []),
        build_workbook(required_columns[1:3], [[1]]),
    ]
    malformed_workbooks.append(build_workbook(required_columns, [["FL1", 1.5]]))
    csv_files = [
        {
            "delivery_id": delivery_id,
            "dataset": dataset,
            "content": make_csv_text(dataset),
        }
        for delivery_id in [*range(14), 0, 1]
        for dataset in ("fellows", "alc", "employer")
    ]
    csv_files += [
        {"delivery_id": rng.randrange(9, 18), "dataset": dataset, "content": content}
        for content in MALFORMED_CSV
        for dataset in ("fellows", "alc", "employer", "survey", "Other")
    ]
    csv_files.append(
        {"delivery_id": 99, "dataset": "survey", "content": "week\nnot a number"}
    )
    workbooks = [
        {"delivery_id": delivery_id, "content": make_survey_workbook()}
        for delivery_id in [*range(7), 0, 12, 13, 20]
    ]
    workbooks += [
        {"delivery_id": 7 + index, "content": content}
        for index, content in enumerate(malformed_workbooks)
    ]
    pair_reviews = [
        {
            "review_id": review_id,
            "left_fellow_id": choice(IDS),
            "right_fellow_id": choice([*IDS, "nobody"]),
            "reviewed_at": choice(TIMES),
            "same_person": choice([None, True, False]),
        }
        for review_id in range(60)
    ]
    return {
        "fellows": make_table(make_fellow, 240),
        "alc": make_table(make_alc_log, 150),
        "survey": make_table(make_response, 600),
        "employer": make_table(make_engagement, 90),
        "csv_files": add_upload_metadata(csv_files),
        "workbook_files": add_upload_metadata(workbooks),
        "pair_reviews": pair_reviews,
    }
