"""Test jobs on real files against a character-by-character reference parser.

All malformed input is synthetic.
"""

import json
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tallymill.cli import main
from tallymill.errors import ValidationError
from tallymill.plans import catalog, summary_files, transactions_daily
from tallymill.session import settings
from tallymill.sources.csv_files import scan_records
from tests.odd_tables import BOM
from tests.support import assert_same_rows, collect_rows

NOW = datetime(2025, 3, 1)
HEADER = "transaction_id,customer_id,transaction_date,transaction_amount,merchant\n"


def find_record_end(text, start):
    """Return the end offset of the record at ``start``, or ``None`` if its quoting is malformed."""
    state = "start"
    for offset in range(start, len(text)):
        char = text[offset]
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif char in "\r\n":
            return offset
        elif char == ",":
            state = "start"
        elif char == '"' and state != "plain":
            state = "quoted"
        elif state == "closed":
            return None
        else:
            state = "plain"
    return None if state == "quoted" else len(text)


def split_expected_records(text):
    text, start = text.removeprefix(BOM), 0
    while start < len(text):
        end = find_record_end(text, start)
        if end is None:
            end = start + len(re.match(r"[^\r\n]*", text[start:])[0])
        if end > start:
            yield text[start:end]
        start = end + 1


def write_input_files(directory, files):
    directory.mkdir()
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


@pytest.mark.parametrize("block_lines", [1, 3, 4096])
def test_scan_records_is_independent_of_file_splits(spark, tmp_path, block_lines):
    rng = random.Random(block_lines)
    tokens = ["a", "é", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r"]
    files = {f"f {n}+%.csv": "".join(rng.choices(tokens, k=n * n)) for n in range(40)}
    files |= {
        "chain": '"\n' * 101,
        "long": BOM + 'h\n"' + "line\n\n" * 400 + '"\nnext',
        "open": 'h\n"a\nb\nc',
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual_df = scan_records(
            spark, write_input_files(tmp_path / "in put", files), block_lines
        )
    expected_records = [
        (name, *record)
        for name in sorted(files)
        for record in enumerate(split_expected_records(files[name]))
    ]
    assert_same_rows(
        actual_df,
        [(ordinal, *record) for ordinal, record in enumerate(expected_records)],
    )


def test_every_title_record_is_staged_or_quarantined(spark, tmp_path):
    netflix_files = {
        "a.csv": 'title,release_year\n"Two\r\nlines",2001\n"Open,2002\n5" disc,2003\nWide,2004,x\n',
        "b.csv": "title\nNo year\n",
        "c.csv": '"title"x,release_year\nBad header,2005\n',
    }
    paths = {
        "netflix": write_input_files(tmp_path / "n", netflix_files),
        "hulu": write_input_files(
            tmp_path / "h", {"a.csv": "release_year,title\n2006,Swapped"}
        )
        + "/a.csv",
    }
    loaded_df = catalog.load_files(spark, paths, f"{tmp_path}/out")
    assert_same_rows(
        loaded_df.select(
            "platform", "file_name", "record_number", "outcome", "title", "release_year"
        ),
        [
            ("netflix", "a.csv", 1, "staged", "Two\r\nlines", 2001),
            ("netflix", "a.csv", 2, "broken_quoting", None, None),
            ("netflix", "a.csv", 3, "staged", '5" disc', 2003),
            ("netflix", "a.csv", 4, "extra_fields", None, None),
            ("netflix", "b.csv", 1, "bad_file", None, None),
            ("netflix", "c.csv", 1, "bad_file", None, None),
            ("hulu", "a.csv", 1, "staged", "Swapped", 2006),
        ],
    )
    with pytest.raises(AnalysisException):
        catalog.load_files(spark, {"hulu": f"{tmp_path}/absent.csv"}, f"{tmp_path}/out")


def test_transaction_job_processes_csv_with_custom_deduplication_key(spark, tmp_path):
    files = {
        "b.csv": "transaction_amount,transaction_date,customer_id,transaction_id\n"
        ".5,2024-01-03,C,T3\n",
        "a.csv": f'{HEADER}T1,C,2024-01-01,1.,"Shop\nUnit 4\nTown"\n'
        "T1,D,2024-01-02,2,Kiosk\nT2,C,soon,1\n",
    }
    output_dir = f"{tmp_path}/out"
    options = "--format csv --run-id r --duplicate-key transaction_id"
    assert (
        main(
            [
                "transactions",
                write_input_files(tmp_path / "in", files),
                output_dir,
                *options.split(),
            ]
        )
        == 0
    )

    def read_stage(name, *columns):
        return spark.read.parquet(f"{output_dir}/{name}").select(*columns)

    deduped_df = read_stage(
        "deduped", "file_name", "record_number", "transaction_amount", "merchant"
    )
    assert_same_rows(
        deduped_df,
        [("a.csv", 1, 1.0, "Shop\nUnit 4\nTown"), ("b.csv", 1, 0.5, "Kiosk")],
    )
    assert collect_rows(read_stage("quarantine", "record_number", "reason")) == [
        (3, "bad_transaction_date")
    ]
    assert collect_rows(read_stage("cleaning_counts", "removed", "remaining")) == [
        (1, 2)
    ]


def test_transaction_job_does_not_publish_on_missing_or_empty_input(spark, tmp_path):
    for input_dir in (
        f"{tmp_path}/absent",
        write_input_files(tmp_path / "in", {"a.csv": HEADER}),
    ):
        with pytest.raises(ValidationError):
            transactions_daily.run_on_files(
                spark, input_dir, f"{tmp_path}/out", "r", NOW
            )
    assert not (tmp_path / "out" / "final_summary").exists()
    with pytest.raises(ValueError, match="duplicate_key"):
        transactions_daily.Settings(duplicate_key=("unknown",))


def test_strict_publish_records_status_of_every_file_before_raising(spark, tmp_path):
    valid_summary = {
        "cohort_analysis": {"a": 1, "b": None},
        "transaction_insights": {},
        "trend_analysis": None,
    }
    files = {
        "1.json": json.dumps(valid_summary, indent=2),
        "2.json": '{"trend_analysis": 1, "trend_analysis": 2}',
    }
    input_dir = write_input_files(
        tmp_path / "in",
        files | {"3.json": "", "4.json": "[]", "5.json": b'{"a": "\xff"}'},
    )
    with pytest.raises(ValidationError):
        summary_files.publish(spark, input_dir, f"{tmp_path}/out", NOW, strict=True)
    status_df = summary_files.read_publish_status(spark, f"{tmp_path}/out")
    unreadable_rows = [
        (report_id, "UNREADABLE", ",".join(valid_summary), 0, 0)
        for report_id in (3, 4, 5)
    ]
    failed_row = (2, "FAILED", "cohort_analysis,transaction_insights", 1, 1)
    assert_same_rows(
        status_df.drop("exported_json"),
        [(1, "PASSED", "", 3, 1), failed_row, *unreadable_rows],
    )
    reasons_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select("reason")
    assert_same_rows(reasons_df, zip(["empty", "not_an_object", "not_utf8"]))
