"""Small edge-case tables with nulls, ties, hot keys, extreme IDs and malformed text.

All people, passwords and corrupted records here are synthetic test data.
"""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallymill.schemas import (
    PAYLOAD_SCHEMA,
    TITLE_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)
from tests.support import make_arrow_table

BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\nboth",
    "#hash",
    "NULL",
    "Zoë 🎬",
    "\N{FULLWIDTH TILDE}",
    BOM + "marked",
    "long " * 8000,
)

_TITLE_FIELDS = ", ".join(f"{name} string" for name in TITLE_COLUMNS)
_TITLE_LIST_SCHEMA = f"row_ord bigint, {_TITLE_FIELDS}"
SCHEMAS = {
    "customer_transactions": TRANSACTION_SCHEMA,
    "transaction_csv": "row_ord bigint, file_name string, csv_text string",
    "title_csv": "row_ord bigint, platform string, file_name string, csv_text string",
    "netflix_titles": _TITLE_LIST_SCHEMA,
    "disney_titles": _TITLE_LIST_SCHEMA,
    "hulu_titles": _TITLE_LIST_SCHEMA.replace("country", "rating"),
    "prime_titles": _TITLE_LIST_SCHEMA,
    "title_redelivery": f"row_ord bigint, platform string, {_TITLE_FIELDS}",
    "user_payloads": PAYLOAD_SCHEMA,
    "feed_records": "record_id bigint, produced_at timestamp_ntz, message string",
    "index_requests": (
        "request_id bigint, submitted_at timestamp_ntz, index_name string, doc_type string, "
        "doc string"
    ),
    "archived_reports": (
        "report_id bigint, run_label string, saved_at timestamp_ntz, report_json string"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}
# The second timestamp falls in New York's DST gap; the last two straddle the cutover.
_TIMESTAMPS = (
    datetime(2025, 1, 2, 3, 4, 5, 678901),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 30, 23, 59, 59, 999999),
    datetime(2024, 10, 1),
)
INVALID_JSON = (
    None,
    "",
    " ",
    "<html>",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}]',
    "{'a': 1}",
    "{}, {}",
)
NON_OBJECT_JSON = ("null", "42", '"{}"', "[]", '[{"results": [{}]}]')


def _assign_ids_and_shuffle(
    rng: random.Random, rows: Sequence[Sequence]
) -> list[tuple]:
    """Assign increasing 64-bit IDs with both small and large gaps, then shuffle the rows."""
    row_id, rows_with_ids = -(2**62), []
    for row in rows:
        row_id += rng.choice((1, 1, 1, 5000, 2**50))
        rows_with_ids.append((row_id, *row))
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _make_transaction_rows(rng: random.Random) -> list[tuple]:
    days = [None] + [date(2023, 11, 30) + timedelta(3 * i) for i in range(140)]
    customers = (
        ["guest"] * 20 + [None, "", "c1", "C1", "C1 "] + [f"C{i}" for i in range(2, 36)]
    )
    edge_amounts = (
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        10.12,
        10.13,
        -999.99,
        0.005,
    )
    rows = [
        (
            rng.choice((None, "", "T1", f"T{i}")),
            rng.choice(customers),
            rng.choice(days),
            (
                rng.choice(edge_amounts)
                if i % 4 == 0
                else round(rng.lognormvariate(4, 2), 2)
            ),
            rng.choice(
                ("purchase", "refund", "Purchase", "purchase ", "", "a.b`c", None)
            ),
            (
                None
                if i < 5 or 200 < i < 320
                else rng.choice((None, "shop", *EDGE_CASE_STRINGS[:-1]))
            ),
            rng.choice((None, *_TIMESTAMPS)),
        )
        for i in range(700)
    ]
    duplicates = [
        ("again", *row[1:4], "refund", None, rng.choice(_TIMESTAMPS))
        for row in rows[::7]
    ]
    rounding_cases = [
        ("T", customer, days[i + 1], amount, None, EDGE_CASE_STRINGS[-1], None)
        for customer, amounts in {
            "mean_down": (10.12, 10.13),
            "mean_up": (-10.13, -10.14),
            "std_down": (70.1, 70.1, 70.1, 70.11),
            "std_up": (70.1, 70.1, 70.1, 70.13),
            "no_amounts": (None, math.nan),
        }.items()
        for i, amount in enumerate(amounts)
    ]
    undated = [("T", "undated", None, 5.0, None, None, None)]
    return _assign_ids_and_shuffle(
        rng, rows + duplicates + rounding_cases + undated + [rows[9]] * 300
    )


def _titles(rng: random.Random, count: int) -> list[tuple]:
    padding = ("", "", " ", "\t", "\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}")
    names = ["Untitled"] * 12 + [
        "Été",
        "Éte\N{COMBINING ACUTE ACCENT}",
        "a  b",
        *EDGE_CASE_STRINGS,
    ]
    names += [f"Film {i}" for i in range(90)]
    years = (
        None,
        "",
        "0",
        "-1",
        "2015",
        "2016",
        " 2020 ",
        "2019.7",
        "+2.021e3",
        ".5",
        "2019d",
    )
    years += (
        "2017-2019",
        "NaN",
        "Infinity",
        "0x7p8",
        "2147483648",
        "1e999",
        "2020",
        "2020",
    )
    casts = (
        None,
        "",
        " ",
        "Ann, , Bo,Ann,",
        "," * 60,
        ", ".join(f"Actor {i}" for i in range(9)),
    )
    genres = (
        None,
        "",
        "Action",
        "action",
        "Live Action, Drama",
        "Drama,\tDrama , ,Comedy",
    )

    def generate_title() -> str | None:
        name = rng.choice((str, str, str.upper))(rng.choice(names))
        return rng.choice(
            [rng.choice(padding) + name + rng.choice(padding)] * 20 + [None]
        )

    return [
        (
            rng.choice((None, "", "s1", f"s{i}", f"s{i}")),
            rng.choice(
                ("Movie", "Movie", "TV Show", "TV Show", "movie", " ", "", None)
            ),
            generate_title(),
            rng.choice((None, "", " ", "A, B", "A", "B", f"Director {i}")),
            rng.choice(casts),
            rng.choice((None, "", "Here, There")),
            rng.choice(years),
            rng.choice((None, "", "90 min")),
            rng.choice(genres),
        )
        for i in range(count)
    ]


def _make_transaction_csv_rows() -> list[tuple]:
    header = ",".join(TRANSACTION_COLUMNS)
    records = [
        "T1,C1,2024-02-29,-1.50,refund,Shop,2024-03-10T02:30:00.123456",
        'T2,"C,2",2024-01-01,+3,"","The ""Shop""",2024-01-01T00:00:00',
        'T3, C3 ,NA,"null",n/a,"two\nlines",None',
        "T4,C4",
        "T5,C5,2024-01-01,1,a,b,2024-01-01T00:00:00,",
        'T6,C6,2024-01-01,1,a,"open',
        'T7,C7,2024-01-01,1,a,"closed"early',
        'T8,C8,2024-01-01,1,a,in"side',
        ",,,,,,",
        " ",
        header,
        "T9,C9,2024-01-01,1,a," + '"' + 'x""' * 20_000 + '"',
        *(
            f"T,C,{day},1"
            for day in ("2023-02-29", "2024-1-1", " 2024-01-01", '"2024-01-01\n"')
        ),
        *(
            f"T,C,2024-01-01,{amount}"
            for amount in ("1e3", "1.", ".5", " 1", "inf", '"1,5"', "١")
        ),
        *(
            f"T,C,2024-01-01,1,a,b,2024-01-01{time}"
            for time in (
                "",
                " 00:00:00",
                "T24:00:00",
                "T00:00:00Z",
                "T00:00:00.1234567",
            )
        ),
    ]
    files = {
        "main": [None, "", BOM + header, *records, *records[:1] * 600],
        "reordered": [
            '"transaction_amount",extra,transaction_date,customer_id,transaction_id,customer_id',
            "5,x,2024-01-01,first,T1,second",
        ],
        "wrong_case": [header.upper(), records[0]],
        "header_only": [header, ""],
        "blank": ["", None],
    }
    return [(name, text) for name, texts in files.items() for text in texts]


def _make_title_csv_rows() -> list[tuple]:
    header = "show_id,type,title,director,cast,country,release_year,duration,listed_in"
    records = [
        's1,Movie,"Up\r\nRiver",N/A,"Ann, ""Bo""",, 2019.7 ,90 min,Action',
        "s1,TV Show, up river ,D,,Here,unknown",
        "NA,Movie,null",
        's2,Movie,"broken',
        "s3" + "," * 9,
        header,
    ]
    files = {
        ("prime", "p"): [header, *records],
        ("netflix", "n1"): [
            "",
            BOM + '"release_year",title,title',
            "-1,UP RIVER,x",
            "3e9,Solo",
        ],
        ("netflix", "n2"): ["show_id,title", "s1,No Year"],
        ("hulu", "h"): [header],
        ("Hulu", "x"): [header, records[0]],
    }
    return [(*file, text) for file, texts in files.items() for text in texts]


def make_user(
    username: object = "ann", email: object = "ann@example.com", **overrides: object
) -> dict:
    """Build a user record in the format returned by the API."""
    return {
        "name": {"first": "Ann", "last": "Lee"},
        "location": {"country": "Here"},
        "login": {"username": username, "password": "fake-password"},
        "email": email,
        **overrides,
    }


def make_response(*users: object) -> str:
    """Build a JSON API response body containing the given users."""
    return json.dumps({"results": users, "info": {"page": 1}})


def _make_response_bodies() -> list[str | None]:
    identity_chain = [
        make_response(make_user(f"u{(i + 1) // 2}", f"E{i // 2}@example.com"))
        for i in range(70)
    ]
    return [
        *INVALID_JSON,
        *NON_OBJECT_JSON,
        *(make_response(make_user(text, text)) for text in EDGE_CASE_STRINGS),
        *(
            make_response(make_user(value, value))
            for value in (None, 7, 1.5, True, [1, "a"], {"a": None})
        ),
        *(
            make_response(make_user(name=value))
            for value in (None, "Ann", [], {"First": "Ann", "last": ""})
        ),
        *(
            make_response(first, make_user())
            for first in (None, 5, {}, [make_user()], json.dumps(make_user()))
        ),
        *(
            make_response(make_user("second"), second)
            for second in (5, make_user("ignored"), make_user(name=3))
        ),
        *(
            json.dumps({"results": value})
            for value in (None, [], {}, "[{}]", make_user())
        ),
        json.dumps({"Results": [make_user()]}),
        json.dumps({"results": [make_user("indented", "ANN@example.com")]}, indent=2)
        + "\n",
        make_response(make_user()) + " trailing",
        *[make_response(make_user())] * 40,
        *identity_chain,
    ]


def _make_reports() -> list[str | None]:
    trend = {
        "recent_growth_rate": -0.5,
        "trend_direction": "decreasing",
        "volatility": 2,
    }
    mistyped = {"recent_growth_rate": "1.5", "trend_direction": 1, "volatility": [1]}
    nested = {
        "a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": 1.25, "j": None}}}}}}}}
    }
    documents = [
        {},
        {
            "processing_date": "2024-01-01",
            "cohort_analysis": {"total_cohorts": 3},
            "transaction_insights": {
                "monthly_trends": {"sum": {"2023-04": 1e-7, "2023-05": None}}
            },
            "trend_analysis": {
                "good": trend,
                "mistyped": mistyped,
                "none": None,
                "scalar": 5,
            },
        },
        {"cohort_analysis": None, "transaction_insights": {}, "trend_analysis": []},
        {"cohort_analysis": {"total_cohorts": 2.5}, "trend_analysis": {"": trend}},
        {"cohort_analysis": "none", "Trend_Analysis2": {}, "trend_analysis": {"x": {}}},
        {
            "export_metadata": {"run_id": "old"},
            "deep": nested,
            "tags": ["a", 2, None],
            "ok": True,
        },
        {
            "a.b": {"c`d": "dots", "e/~1": False},
            "report_id": 5,
            "big": 12345678901234567890,
        },
        {"notes": {f"n{i}": text for i, text in enumerate(EDGE_CASE_STRINGS)}},
    ]
    texts = [json.dumps(document, indent=2) for document in documents]
    return [*INVALID_JSON, *NON_OBJECT_JSON, *texts, texts[1]]


def generate_table_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def add_ids_and_timestamps(rows: Sequence[Sequence]) -> list[tuple]:
        return _assign_ids_and_shuffle(
            rng, [(rng.choice(_TIMESTAMPS), *row) for row in rows]
        )

    feed = add_ids_and_timestamps(
        [(text,) for text in (None, *EDGE_CASE_STRINGS * 2, *["heartbeat"] * 20)]
    )
    docs = (*INVALID_JSON, *NON_OBJECT_JSON, "{}", ' {\r\n "a": "x\\ny", "a": 1.0 }\n')
    targets = ((None, "t"), ("", "t"), ("main", None), ("main", ""), ('q"\\/é\n', "t"))
    requests = add_ids_and_timestamps(
        [(*target, doc) for target in targets for doc in docs]
    )
    platforms = ("disney", "hulu", "Netflix", "other")
    return {
        "customer_transactions": _make_transaction_rows(rng),
        "transaction_csv": _assign_ids_and_shuffle(rng, _make_transaction_csv_rows()),
        "title_csv": _assign_ids_and_shuffle(rng, _make_title_csv_rows()),
        "netflix_titles": _assign_ids_and_shuffle(rng, _titles(rng, 200)),
        "disney_titles": _assign_ids_and_shuffle(rng, _titles(rng, 30)),
        "hulu_titles": _assign_ids_and_shuffle(rng, _titles(rng, 60)),
        "prime_titles": _assign_ids_and_shuffle(rng, _titles(rng, 40)),
        "title_redelivery": _assign_ids_and_shuffle(
            rng, [(rng.choice(platforms), *row) for row in _titles(rng, 120)]
        ),
        "user_payloads": add_ids_and_timestamps(
            [
                (body,)
                for body in rng.sample(
                    _make_response_bodies(), len(_make_response_bodies())
                )
            ]
        ),
        "feed_records": feed + feed[:5],
        "index_requests": requests * 2,
        "archived_reports": _assign_ids_and_shuffle(
            rng,
            [
                (rng.choice((None, "", 'r"1')), _TIMESTAMPS[0], text)
                for text in _make_reports()
            ],
        ),
        "orders": [
            (0, 0, 0.1, _TIMESTAMPS[0]),
            (-5, -123456, math.nan, _TIMESTAMPS[1]),
            (-(2**63), 1234567, 1e22, datetime(1900, 1, 1)),
            (2**63 - 1, None, None, None),
        ],
    }


def write(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
