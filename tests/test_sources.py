"""Tests for readers, writers and table storage."""

import csv
import json
import math
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tallymill import scratch
from tallymill.operators.csv_records import map_columns_by_header, validate_files
from tallymill.session import settings
from tallymill.sources import csv_files, feed, files, folders
from tallymill.sources.keyed_table import KeyedTable
from tests.odd_tables import EDGE_CASE_STRINGS, BOM
from tests.support import assert_same_rows, get_file_mtimes, collect_rows, table

CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    schema = "text string, amount double, at timestamp_ntz"
    amounts = (0.1, 1e-300, math.nan, -math.inf, None)
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [
        (text, amount, timestamp)
        for text in (None, chr(0xFFFF), *EDGE_CASE_STRINGS)
        for amount in amounts
    ]
    files.write_csv(table(spark, schema, rows).coalesce(1), str(tmp_path), header)
    assert_same_rows(files.read_csv(spark, str(tmp_path), schema, header), rows)


def test_reading_missing_csv_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        files.read_csv(spark, f"{tmp_path}/absent", "a int")
    with pytest.raises(AnalysisException):
        csv_files.scan_records(spark, f"{tmp_path}/absent")


def test_json_keeps_nulls_and_reads_indented_files(spark, tmp_path):
    files.write_json(table(spark, "a int, b string", [(1, None)]), f"{tmp_path}/lines")
    (line,) = collect_rows(spark.read.text(f"{tmp_path}/lines"))
    assert json.loads(line[0]) == {"a": 1, "b": None}
    (tmp_path / "doc.json").write_text(json.dumps({"a": 2}, indent=2))
    assert collect_rows(
        files.read_json(spark, f"{tmp_path}/doc.json", "a int", indented=True)
    ) == [(2,)]


def test_ensure_table_is_idempotent(spark, tmp_path):
    df = table(spark, "a int", [(1,)])
    path = f"{tmp_path}/table"
    files.ensure_table(df, path)
    assert spark.read.parquet(path).dtypes == df.dtypes
    df.write.parquet(path, mode="append")
    files.ensure_table(df, path)
    assert collect_rows(spark.read.parquet(path)) == [(1,)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_rows_are_numbered_in_file_order_across_splits(spark, tmp_path, multi_line):
    text = 'a "b",\nc' if multi_line else 'a "b", c'
    for name, numbers in {
        "a": range(5),
        "b": range(5, 3000),
        "c": range(3000, 3100),
    }.items():
        with open(
            tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            records = ((n, text, "N/A") for n in numbers)
            csv.writer(file).writerows([("n", "the.text", "gap"), *records])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        records = csv_files.scan_records(spark, str(tmp_path))
    mapped_df = map_columns_by_header(
        records, {"n": "n", "text": "the.text", "gap": "gap"}, ["n"]
    )
    ordered_df = mapped_df.orderBy("row_ord").select("n", "text", "gap")
    assert collect_rows(ordered_df) == [(str(n), text, None) for n in range(3100)]


def test_csv_files_with_different_headers_are_validated_separately(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\r\n1,2\r\n\r\n3,4\r\n")
    (tmp_path / "b.csv").write_text("y\n1\n")
    validation_df = validate_files(
        csv_files.scan_records(spark, str(tmp_path)), required=["x"]
    )
    assert_same_rows(
        validation_df.drop("file_name"),
        [(2, 2, "", "ok"), (1, 1, "x", "missing_columns")],
    )


def test_feed_append_does_not_modify_existing_files(spark, tmp_path):
    def append_messages(*messages):
        messages_df = table(spark, "message string", zip(messages)).coalesce(1)
        feed.append_records(messages_df, str(tmp_path))

    append_messages(BOM + "a", BOM + "b", None)
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "part-" in path.name
    }
    append_messages("", "c\r\nd")
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_same_rows(
        feed.read_lines(spark, str(tmp_path)), zip([BOM + "a", BOM + "b", "", "c  d"])
    )


def test_truncated_or_missing_json_reads_as_none(spark, tmp_path):
    folders.write_json(spark, f"{tmp_path}/whole", {"a": "é"})
    (tmp_path / "cut").write_text('{"a"')
    documents = [
        folders.read_json(spark, f"{tmp_path}/{name}")
        for name in ("whole", "cut", "absent")
    ]
    assert documents == [{"a": "é"}, None, None]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


class TestKeyedTable:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        return KeyedTable(spark, f"{tmp_path}/table", ("k",), compact_after=3)

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: table(spark, "k string, v int", pairs)

    def test_upserts_and_deletes_match_dict_across_compactions(self, spark, stored):
        expected = {}
        for step in range(8):
            changes = [
                (None, step, step == 4),
                (str(step), step, False),
                (str(step - 2), 0, True),
            ]
            stored.upsert(
                table(spark, "k string, v int, gone boolean", changes), deleted="gone"
            )
            expected |= {
                key: None if is_deleted else value for key, value, is_deleted in changes
            }
            assert_same_rows(
                stored.read(), [(k, v) for k, v in expected.items() if v is not None]
            )
        active_files = " ".join(stored.read().inputFiles())
        assert stored.superseded() and not any(
            path in active_files for path in stored.superseded()
        )

    def test_small_upserts_do_not_rewrite_large_table(self, spark, tmp_path):
        stored = KeyedTable(spark, str(tmp_path), ("k",))
        stored.replace(
            spark.range(200_000).selectExpr("string(id) AS k", "hash(id) AS v")
        )
        for step in range(50):
            change_df = table(
                spark,
                "k string, v int, gone boolean",
                [(str(step % 30), step, step == 25)],
            )
            stored.upsert(change_df, deleted="gone")
        assert len(list(tmp_path.glob("*-full"))) == 1
        expected = {str(step % 30): step for step in range(50) if step != 25}
        assert_same_rows(stored.read().filter("int(k) < 30"), expected.items())
        active_files = " ".join(stored.read().inputFiles())
        assert len(stored.superseded()) > 40 and not any(
            path in active_files for path in stored.superseded()
        )

    def test_replayed_version_overwrites_previous_attempt(self, stored, rows):
        for version, pair in (
            (0, ("a", 1)),
            (0, ("b", 1)),
            (1, ("c", 1)),
            (1, ("b", 2)),
        ):
            stored.upsert(rows(pair), version)
        assert collect_rows(stored.read()) == [("b", 2)]
        assert collect_rows(stored.read(before=1)) == [("b", 1)]

    @pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
    def test_failed_write_is_not_visible_to_readers(self, spark, stored, rows, write):
        stored.replace(rows(("a", 1)))
        with pytest.raises(Exception, match="stop"):
            write(
                stored,
                spark.range(1).selectExpr("'a' AS k", "int(raise_error('stop')) AS v"),
            )
        assert collect_rows(stored.read()) == [("a", 1)]
        stored.upsert(rows(("b", 2)))
        assert_same_rows(stored.read(), [("a", 1), ("b", 2)])

    def test_upsert_rejects_stale_version(self, stored, rows):
        stored.upsert(rows(("a", 1)), 0)
        stored.upsert(rows(("a", 2)), 1)
        with pytest.raises(ValueError, match="past version 0"):
            stored.upsert(rows(("a", 3)), 0)

    def test_upsert_works_with_success_markers_disabled(self, spark, stored, rows):
        with settings(
            spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        ):
            stored.upsert(rows(("a", 1)))
            stored.upsert(rows(("b", 2)))
        assert_same_rows(stored.read(), [("a", 1), ("b", 2)])

    def test_reading_missing_table_raises(self, stored):
        with pytest.raises(FileNotFoundError):
            stored.read()
