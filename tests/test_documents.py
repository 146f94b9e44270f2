"""Test summary exports and search index bulk files against the standard JSON parser."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from tallymill.errors import ValidationError
from tallymill.operators import documents
from tallymill.plans import exports
from tallymill.queries.summaries import summary_export_json, summary_export_long
from tallymill.sources import search_index
from tallymill.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, read_stored_rows, table

JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def read_valid_reports(data_dir):
    for row in read_stored_rows(data_dir, "archived_reports"):
        try:
            document = json.loads(row["report_json"] or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            yield row, document


def reports(spark, *json_strings):
    return table(spark, "report_id bigint, report_json string", enumerate(json_strings))


def test_long_export_preserves_all_values(spark, data_dir):
    expected = {}
    for row, document in read_valid_reports(data_dir):
        for name, member in document.items():
            is_object = isinstance(member, dict)
            category, metrics = (
                (name, member) if is_object else ("general", {name: member})
            )
            for metric, value in metrics.items():
                json_type = JSON_TYPE_NAMES.get(type(value), "number")
                expected[row["report_id"], category, metric] = (json_type, value)
    rows = collect_rows(summary_export_long(spark, data_dir))
    assert len(rows) == len(expected)
    assert expected == {
        tuple(key): (
            json_type,
            value if json_type in ("string", "null") else json.loads(value),
        )
        for *key, json_type, value in rows
    }


def test_json_export_only_adds_export_metadata(spark, data_dir):
    rows = summary_export_json(spark, data_dir).collect()
    exports_by_id = {row.report_id: row.asDict() for row in rows}
    for row, document in read_valid_reports(data_dir):
        actual = exports_by_id.pop(row["report_id"])
        metadata = {
            "report_id": row["report_id"],
            "exported_at": "2025-03-01T00:00:00",
            "export_format": "json",
            "job_id": "transactions_daily_etl",
            "run_id": "unknown" if row["run_label"] is None else row["run_label"],
        }
        assert json.loads(actual.pop("exported_json")) == document | {
            "export_metadata": metadata
        }
        assert actual == metadata
    assert not exports_by_id


def test_wide_export_infers_column_types_and_resolves_name_collisions(spark, tmp_path):
    json_strings = (
        '{"a": {"n": 1}, "mixed": 1, "x_y": 1, "x": {"y": 2}}',
        '{"mixed": "b", "X_Y": 3}',
    )
    exports.export_wide(reports(spark, *json_strings, "{}"), str(tmp_path))
    wide_df = spark.read.parquet(str(tmp_path))
    assert wide_df.columns[1:] == ["X_Y", "a_n", "mixed", "x_y~2", "x_y~3"]
    assert_same_rows(
        wide_df,
        [
            (0, None, 1.0, "1", 2.0, 1.0),
            (1, 3.0, None, "b", None, None),
            (2, *[None] * 5),
        ],
    )


def test_duplicate_json_keys_keep_last_value_regardless_of_session_config(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    long_df = documents.long_form(
        reports(spark, '{"a": 1, "a": 2, "x": {"b": 1, "b": [{"c": 1, "c": 3}]}}')
    )
    assert collect_rows(long_df) == [
        (0, "general", "a", "number", "2"),
        (0, "x", "b", "array", '[{"c":3}]'),
    ]


def test_exports_preserve_numeric_precision_and_escape_sequences(spark):
    array_json = (
        rf'[1e400,{"7" * 42},-0.10,"\ud800","\\ud800 \"5\"","\ud83d\ude00\udc00"]'
    )
    input_df = reports(spark, f'{{"a": {array_json}, "b": 1e400}}').selectExpr(
        "*", "'r' AS run_label"
    )
    parse_exact = partial(json.loads, parse_float=Decimal)
    array_row, number_row = collect_rows(
        documents.long_form(input_df).select("value_kind", "value")
    )
    assert parse_exact(array_row[1]) == parse_exact(array_json) and number_row == (
        "number",
        "1e400",
    )
    ((line,),) = collect_rows(documents.stamped(input_df, datetime(2025, 1, 1), "job"))
    assert parse_exact(line)["a"] == parse_exact(array_json)


def test_wide_form_supports_large_column_counts(spark):
    report_json = json.dumps({"by_type": {f"t{i:05d}": i for i in range(21_000)}})
    assert len(documents.wide_form(reports(spark, report_json)).columns) == 21_001


def test_strict_validation_writes_results_before_raising(spark, tmp_path):
    with pytest.raises(ValidationError):
        exports.validate_summaries(reports(spark, "{}"), str(tmp_path), strict=True)
    assert spark.read.parquet(str(tmp_path)).filter("status = 'FAIL'").count() == 3


def read_bulk_pairs(directory):
    pairs = []
    for path in directory.glob("part-*"):
        *lines, tail = path.read_bytes().decode().split("\n")
        assert tail == ""
        pairs += zip(lines[::2], lines[1::2], strict=True)
    return pairs


def test_bulk_files_match_returned_lines_and_are_overwritten_on_rerun(
    spark, odd_dir, tmp_path
):
    requests_df = read_table(spark, odd_dir, "index_requests")
    for _ in range(2):
        pairs_df = exports.export_requests(
            requests_df, f"{tmp_path}/bulk", f"{tmp_path}/bad"
        )
    assert_same_rows(pairs_df.drop("request_id"), read_bulk_pairs(tmp_path / "bulk"))
    assert (
        pairs_df.count() + spark.read.parquet(f"{tmp_path}/bad").count()
        == requests_df.count()
    )


def test_action_document_pairs_are_not_split_across_files(spark, tmp_path):
    pairs = [(f"action {i}", f"doc {i}") for i in range(10)]
    pairs_df = table(spark, "action_line string, doc_line string", pairs).coalesce(1)
    search_index.write_bulk_files(pairs_df, str(tmp_path), pairs_per_file=3)
    assert len(list(tmp_path.glob("part-*"))) == 4
    assert_same_rows(read_bulk_pairs(tmp_path), pairs)


def test_send_index_requests_returns_response_per_document(spark, small_dir, tmp_path):
    # Fake search cluster that rejects all documents for one index.
    def fake_endpoint(entries):
        actions = [json.loads(entry.splitlines()[0])["index"] for entry in entries]
        rejected = {"status": 400, "error": {"type": "closed"}}
        created = {"status": 201, "result": "created"}
        return [
            action | (rejected if action["_index"] == "members" else created)
            for action in actions
        ]

    requests_df = read_table(spark, small_dir, "index_requests")
    responses_df = exports.send_index_requests(
        requests_df, fake_endpoint, f"{tmp_path}/ok", f"{tmp_path}/bad"
    )
    index_by_request_id = dict(
        collect_rows(requests_df.select("request_id", "index_name"))
    )
    for request_id, index, document_id, *outcome in collect_rows(responses_df):
        assert (index, document_id) == (
            index_by_request_id[request_id],
            str(request_id),
        )
        rejected_outcome = [None, 400, '{"type":"closed"}']
        assert outcome == (
            rejected_outcome if index == "members" else ["created", 201, None]
        )
    processed_df = responses_df.select("request_id").union(
        spark.read.parquet(f"{tmp_path}/bad").select("request_id")
    )
    assert Counter(collect_rows(processed_df)) == Counter(
        collect_rows(requests_df.select("request_id"))
    )


class TestBulkEndpoint:
    @pytest.fixture
    def exchange(self, monkeypatch):
        """Send two entries to a mock cluster that responds with HTTP errors or item statuses."""

        def send_entries(*responses):
            request_bodies = []

            def fake_urlopen(request, timeout):
                assert request.full_url == "http://search.invalid/_bulk"
                response = responses[len(request_bodies)]
                request_bodies.append(request.data)
                if isinstance(response, int):
                    raise urllib.error.HTTPError(
                        request.full_url, response, "", {}, None
                    )
                return io.StringIO(
                    json.dumps({"items": [{"index": {"status": s}} for s in response]})
                )

            monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
            endpoint = search_index.BulkEndpoint(
                "http://search.invalid/", waits_in_seconds=(0, 0)
            )
            return [item["status"] for item in endpoint([b"a", b"b"])], request_bodies

        return send_entries

    def test_retries_only_entries_with_transient_errors(self, exchange):
        assert exchange(503, [429, 400], [201]) == ([201, 400], [b"ab", b"ab", b"a"])

    def test_returns_throttled_status_when_retries_are_exhausted(self, exchange):
        assert exchange(429, 429, 429) == ([429, 429], [b"ab"] * 3)

    def test_raises_on_non_retryable_error_or_incomplete_response(self, exchange):
        with pytest.raises(urllib.error.HTTPError):
            exchange(401)
        with pytest.raises(ValueError):
            exchange([201])
