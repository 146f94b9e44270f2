"""Test column expressions against manually computed values and the standard library."""

import csv
import io
import json
import random
import statistics
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.functions import csv_text, dates, json_text, money, text
from tallymill.operators.customers import customer_metrics
from tallymill.session import settings
from tests.odd_tables import INVALID_JSON, NON_OBJECT_JSON
from tests.support import collect_rows, table, transactions


def evaluate(spark, data_type, values, column_fn):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [value for (value,) in collect_rows(df.select(column_fn(F.col("x"))))]


def assert_maps(spark, data_type, column_fn, expected):
    assert evaluate(spark, data_type, expected, column_fn) == list(expected.values())


def test_ratios_round_ties_to_even_and_near_ties_to_nearest(spark):
    cases = {
        (20.25, 2): 10.12,
        (20.27, 2): 10.14,
        (-20.25, 2): -10.12,
        (2.03, 2): 1.02,
        (10_125_000_000_000.01, 10**12): 10.13,
        (1.0, 0): None,
    }
    df = table(spark, "total double, n bigint", cases)
    assert collect_rows(df.select(money.rounded_ratio("total", "n"))) == list(
        zip(cases.values())
    )


def test_stddev_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    amounts_by_customer = {}
    for customer_index in range(300):
        base = rng.randrange(10**9)
        offsets = (
            [0, 0, 0, 2 * customer_index + 1]
            if customer_index % 2
            else rng.sample(range(10**5), 5)
        )
        amounts_by_customer[f"c{customer_index}"] = [
            Decimal(base + offset) / 100 for offset in offsets
        ]
    rows = [
        (customer, f"2024-01-0{i + 1}", float(amount))
        for customer, amounts in amounts_by_customer.items()
        for i, amount in enumerate(amounts)
    ]
    metrics_df = customer_metrics(transactions(spark, rows))
    assert dict(
        collect_rows(metrics_df.select("customer_id", "transaction_amount_std"))
    ) == {
        customer: float(
            statistics.stdev(amounts).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        )
        for customer, amounts in amounts_by_customer.items()
    }


def test_stddev_is_accurate_for_large_amounts(spark):
    df = transactions(spark, [("a", None, 1e15), ("a", None, 3e15), ("a", None, 5e15)])
    assert abs(customer_metrics(df).first().transaction_amount_std / 2e15 - 1) < 1e-12


def test_whole_number_truncates_decimals_and_defaults_to_zero(spark):
    valid_cases = {
        "2019": 2019,
        " 2019.7 ": 2019,
        "-1.9": -1,
        "2e3": 2000,
        "2147483647.5": 2**31 - 1,
    }
    zero_cases = dict.fromkeys(
        (None, "", "2019f", "0x10", "NaN", "1-2", "2147483648", "."), 0
    )
    valid_cases |= {
        "2019.99999999999999999": 2019,
        "0.0020199e6": 2019,
        "20199e-1": 2019,
        "007": 7,
    }
    zero_cases |= dict.fromkeys(("\t2019", "2019\n", "1e99999999999", "0.9", "e3"), 0)
    assert_maps(spark, "string", text.whole_number, valid_cases | zero_cases)


def test_strip_removes_only_unicode_whitespace(spark):
    separators = set(map(chr, range(0x1C, 0x20)))
    whitespace = {
        chr(code) for code in range(0x10000) if chr(code).isspace()
    } - separators
    assert set(text.WHITE_SPACE) == whitespace
    expected = "\N{ZERO WIDTH SPACE}a \tb"
    assert_maps(
        spark,
        "string",
        text.strip,
        {char + expected + char: expected for char in whitespace},
    )


def test_comma_list_trims_items_and_drops_blanks(spark):
    assert_maps(
        spark, "string", text.comma_list, {"": [], "a, ,\tb,a,": ["a", "b", "a"]}
    )


def test_customer_ids_are_zero_padded_without_truncation(spark):
    expected = {
        7: "CUST_000007",
        -7: "CUST_-00007",
        1234567: "CUST_1234567",
        None: None,
    }
    assert_maps(spark, "bigint", text.customer_id, expected)


def test_month_offset_counts_calendar_months(spark):
    expected = {date(2023, 1, 1): 0, date(2023, 2, 1): 1, date(2024, 1, 1): 12}
    start = F.lit(date(2023, 1, 31))
    assert_maps(spark, "date", lambda end: dates.month_offset(start, end), expected)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        expected = {datetime(2024, 3, 10, 2, 30, 0, 5): "2024-03-10T02:30:00"}
        assert_maps(spark, "timestamp_ntz", dates.iso_seconds, expected)


@examples(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\r\né'), min_size=2, max_size=6),
        min_size=20,
        max_size=60,
    )
)
def test_csv_fields_round_trip_with_stdlib_writer(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def parse_fields(record):
        parsed = F.transform(csv_text.split_raw_fields(record), csv_text.unquote)
        return F.when(csv_text.has_valid_quoting(record), parsed)

    assert (
        evaluate(spark, "string", map(to_csv_record, records), parse_fields) == records
    )


def test_json_validation_matches_stdlib_parser(spark):
    # Generate malformed input from every truncation and single-character deletion of a document.
    valid_json = '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\"y\\u00e9"}} '
    candidates = [valid_json[:i] for i in range(len(valid_json))]
    candidates += [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    candidates += [
        *INVALID_JSON[1:],
        *NON_OBJECT_JSON,
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1,}',
        "1,2",
    ]

    def get_parsed_type(candidate):
        try:
            return type(json.loads(candidate))
        except ValueError:
            return None

    types = list(map(get_parsed_type, candidates))
    valid_flags = [t is not None for t in types]
    object_flags = [t is dict for t in types]
    assert evaluate(spark, "string", candidates, json_text.is_valid) == valid_flags
    parsed_flags = evaluate(
        spark,
        "string",
        candidates,
        lambda x: json_text.parse_json(spark, x).isNotNull(),
    )
    assert parsed_flags == valid_flags
    assert evaluate(spark, "string", candidates, json_text.is_object) == object_flags
