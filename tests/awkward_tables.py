"""Small input tables made up mostly of edge cases. All names and malformed lines are synthetic test data."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa

from tests.support import read_arrow_table, get_data_dir, write_tables
from tidefit.passengers.tables import MANIFEST_HEADER, SCHEMAS

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
LABELS = [0, 0, 0, 0, 1, 1, 1, None, 9, -1]
ATTRIBUTE_VALUES = {
    "pclass": [1, 2, 3, 3, 3, 3, 0, None],
    "name": [
        *["Roe, Mr. Al", "Roe, Mrs. Bo", "Doe, Miss. Cy", "Doe, Master. Di"] * 3,
        *[
            "Poe, Mlle. Ed",
            "Poe, Dr. Flo",
            "Poe, Rev. Gil",
            "Poe, the Countess. of Hay",
            "Poe, Dona. Ina",
        ],
        *[
            "St. Jo, Mr. Kit",
            "Roe, MR. Lu",
            "Roe, Mr",
            "Roe,Mr.Mo",
            "Mr.",
            "1. Roe, Ms. Ny",
            "Roe, éMr. Oz",
        ],
        *[
            'Doe, Mrs. "Pia" \\"',
            "  Roe , Mr. Q  ",
            "\tRoe, Mr.\nRu",
            "Roe, Mr. A\r\nB\rC",
            ", Mr. Su",
            "#",
            "",
            None,
        ],
    ],
    "sex": [
        *["male", "female"] * 5,
        "Female",
        "female ",
        "",
        None,
        "\uff5e",
        "\U0001f600",
    ],
    "age": [
        0.5,
        4.0,
        21.5,
        22.0,
        30.0,
        30.0,
        47.0,
        64.5,
        -1.0,
        0.0,
        140.0,
        None,
        None,
        *NULL_AND_NON_FINITE,
    ],
    "sibsp": [0, 0, 0, 0, 0, 1, 1, 3, -1, None],
    "parch": [0, 0, 0, 0, 0, 0, 1, 1, 2, None],
    "ticket": [
        *["BLOCK"] * 8,
        *["007", "7", " 7", "a 1", "A 1", "", None, "\uff5e", "\U0001f600"],
        *map(str, range(100, 112)),
    ],
    "fare": [
        0.0,
        -0.0,
        7.25,
        7.25,
        7.25,
        8.05,
        13.0,
        26.55,
        71.2833,
        512.3292,
        1e-7,
        0.1 + 0.2,
    ]
    * 2
    + NULL_AND_NON_FINITE,
    "cabin": [None, None, None, None, None, None, "", "NaN", "C1", " B2  B4 "],
    "embarked": ["S", "S", "C", "C", "C", "C", "Q", "s", " S", "", None],
}
VALID_FIELDS = [
    "7",
    "1",
    "3",
    '"Roe, Mr. Al"',
    "male",
    "22",
    "1",
    "0",
    "A 1",
    "7.25",
    "",
    "S",
]
VARIED_FIELDS = [
    *[
        ["0", "0", "1", "9"],
        ["1", "2", "3"],
        ['"Roe, Mr. Al"', '"Roe, Ms. Bo"', '"Roe, Sgt. Cy"'],
        ["male", "female"],
    ],
    *[
        ["", "9", "41.5", "60"],
        ["0"],
        ["0", "1"],
        ["T"],
        ["0", "7.25", "13", "80"],
        [""],
        ["C", "Q", ""],
    ],
]
EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        '"1"',
        "+1",
        "-0",
        "007",
        "1.",
        ".5",
        "1e3",
        "-2.5E-2",
        "NaN",
        "nan",
        "-NaN",
        "Inf",
        "1d",
        "0x1",
    ],
    *[
        " 1",
        "1 ",
        "one",
        "1_0",
        "1e",
        "+",
        ".",
        "\u0663",
        "2147483647",
        "2147483648",
        "-2147483648",
    ],
    *["9223372036854775807", "9223372036854775808", "0" * 45 + "1", "9" * 45],
    *[
        '"a ""b"" c"',
        '""""',
        '"a"",""b"',
        '" a "',
        'a"b',
        '"a"b',
        ' "a"',
        '"a',
        "a\\",
        '"a\\"',
        "#a",
        "\ta",
        "é",
    ],
]
START_TIME = datetime(2025, 3, 7)


def write_edge_case_tables(folder):
    base_dir = get_data_dir("sf0.001")
    rng = random.Random(7)
    rows = _generate_passenger_tables(rng) | {
        "manifest_lines": _generate_manifest_lines(rng),
        "passenger_feed": _generate_feed(rng),
        "outcomes": _generate_outcomes(rng),
        "submissions": _generate_submissions(rng),
        "score_log": _generate_score_log(rng),
    }
    tables = {
        name: pa.Table.from_pylist(rows[name], read_arrow_table(base_dir, name).schema)
        for name in rows
    }
    return write_tables(folder, base_dir, **tables)


def write_empty_tables(folder):
    """Write a dataset in which every table except ``saved_models`` is empty."""
    base_dir = get_data_dir("sf0.001")
    tables = {
        name: read_arrow_table(base_dir, name).slice(0, 0)
        for name in SCHEMAS
        if name != "saved_models"
    }
    return write_tables(folder, base_dir, **tables)


def _random_attributes(rng):
    return {name: rng.choice(values) for name, values in ATTRIBUTE_VALUES.items()}


def _generate_passenger_tables(rng):
    labelled = [
        {
            "passenger_id": 3 * k - 30,
            "survived": rng.choice(LABELS),
            **_random_attributes(rng),
        }
        for k in range(600)
    ]
    labelled[0].update(name="Roe, Friar. Tu", age=None, ticket="unpriced", fare=None)
    labelled[1].update(
        passenger_id=2**63 - 1, sibsp=2**31 - 1, parch=2**31 - 1, survived=None
    )
    unlabelled = [{"passenger_id": k, **_random_attributes(rng)} for k in range(120)]
    unlabelled[0].update(
        name="Roe, Friar. Vi", age=None, ticket="unpriced", fare=None, embarked="X"
    )
    unlabelled[1].update(
        name="Roe, Abbess. Wu", age=math.nan, ticket="unseen", fare=math.nan, pclass=4
    )
    rng.shuffle(labelled)
    return {"passengers": labelled, "new_passengers": unlabelled}


def _generate_manifest_lines(rng):
    header = ",".join(MANIFEST_HEADER)
    valid = ",".join(VALID_FIELDS)
    files = {
        "header only.csv": [],
        "damaged.csv": [
            "",
            " ",
            header,
            valid + ",",
            valid[:-2],
            valid[:12],
            "," * 11,
            valid,
            valid,
        ],
        "varied.csv": [
            ",".join([str(k % 90), *map(rng.choice, VARIED_FIELDS)]) for k in range(200)
        ],
    }
    for i, field in enumerate(EDGE_CASE_FIELDS):
        lines = [
            ",".join([*VALID_FIELDS[:position], field, *VALID_FIELDS[position + 1 :]])
            for position in range(12)
        ]
        files[f"odd {i}.csv"] = lines
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate([header, *lines], 1)
    ]


def _random_timestamp(rng):
    """Return a random timestamp. Values often tie, or differ by whole days with an optional microsecond offset."""
    return START_TIME + timedelta(
        days=rng.randrange(12), microseconds=rng.choice([0, 0, 1, -1, 9_000_000_000])
    )


def _generate_feed(rng):
    messages = []
    for record_id in range(300):
        recorded_at = _random_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([-2, 0, 1, 1, 24, 24, 150]),
            microseconds=rng.choice([0, 1]),
        )
        message = {
            "record_id": record_id,
            "passenger_id": rng.choice(
                [None, 100, 100, 100, *rng.sample(range(80, 150), 6)]
            ),
            "recorded_at": None if record_id % 17 == 0 else recorded_at,
            "received_at": recorded_at + delay,
        }
        messages += [message | _random_attributes(rng)] * rng.choice([1, 1, 1, 2, 5])
    rng.shuffle(messages)
    return messages


def _generate_outcomes(rng):
    outcomes = [
        {
            "passenger_id": rng.randrange(60, 160),
            "survived": rng.choice(LABELS),
            "confirmed_at": _random_timestamp(rng),
        }
        for _ in range(900)
    ]
    return (
        outcomes
        + outcomes[:50]
        + [{**outcome, "survived": 1} for outcome in outcomes[50:200]]
    )


def _generate_submissions(rng):
    submissions = {
        "all ones": [(k, 1) for k in range(120)],
        "all ones too": [(k, 1) for k in range(120)],
        "nothing usable": [(None, None), (None, 1), (999, 1), (999, 0), (70, 2)],
        "muddled": [
            (rng.choice([None, *range(130)]), rng.choice(LABELS)) for _ in range(250)
        ],
    }
    return [
        {"submission": name, "passenger_id": passenger_id, "survived": prediction}
        for name, predictions in submissions.items()
        for passenger_id, prediction in predictions
    ]


def _generate_score_log(rng):
    samplers = {
        "distinct": rng.random,
        "on boundaries": lambda: rng.choice(
            [-0.0, *(k / 10 for k in range(11)), 0.1 + 0.2, 3 / 128]
        ),
        "beside boundaries": lambda: math.nextafter(
            rng.randrange(11) / 10, rng.choice([0, 1])
        ),
        "packed": lambda: 0.25 + rng.randrange(50) * 2**-54,
        "constant": lambda: 0.5,
        "low": lambda: rng.random() ** 40 / 2,
        "": lambda: rng.choice([0.2, 0.9, 1.25, -0.1, *NULL_AND_NON_FINITE]),
    }
    entries = [
        (name, [None, sample()], rng.choice(LABELS))
        for name, sample in samplers.items()
        for _ in range(150)
    ]
    entries += [("ones only", [0.0, k / 9, 7.0], 1) for k in range(9)]
    entries += [("zeros only", [0.0, k / 9], 0) for k in range(9)]
    entries += [
        ("one row", [0.3, 0.7], 1),
        ("unusable", None, 1),
        ("unusable", [], 0),
        ("unusable", [0.5], 1),
    ]
    columns = ["scorer", "probability", "survived", "passenger_id", "scored_at"]
    rows = [
        dict(zip(columns, (*entry, rng.randrange(90), _random_timestamp(rng))))
        for entry in entries
    ]
    return rows + rows[::9]
