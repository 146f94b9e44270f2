"""Export ``(action_line, doc_line)`` pairs to a search cluster as bulk files or over HTTP."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.files import store_parquet

# Takes bulk entries (an action line plus a document line) and returns one response per entry.
Sender = Callable[[list[bytes]], list[dict]]

_RESPONSE_SCHEMA = (
    "struct<_index: string, _id: string, result: string, status: int, error: string>"
)
_RETRYABLE_STATUS_CODES = (429, 503)


def _pair() -> Column:
    return F.concat("action_line", F.lit("\n"), "doc_line")


def write_bulk_files(
    pairs: DataFrame, path: str, pairs_per_file: int = 100_000
) -> None:
    """Overwrite the bulk export, writing each pair as one record so it never spans two files."""
    writer = pairs.select(_pair()).write.option("maxRecordsPerFile", pairs_per_file)
    writer.mode("overwrite").text(path, lineSep="\n")


@dataclass(frozen=True)
class BulkEndpoint:
    """Client that posts entries to a cluster's ``/_bulk`` endpoint and returns a response for each.

    Entries rejected with HTTP 429 or 503 are retried on the ``waits_in_seconds`` backoff schedule.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    waits_in_seconds: Sequence[float] = (1, 4, 16)

    def __call__(self, entries: list[bytes]) -> list[dict]:
        responses, pending = {}, range(len(entries))
        for delay in (0, *self.waits_in_seconds):
            time.sleep(delay)
            responses.update(
                zip(pending, self._post([entries[i] for i in pending]), strict=True)
            )
            pending = [
                i for i in pending if responses[i]["status"] in _RETRYABLE_STATUS_CODES
            ]
            if not pending:
                break
        return list(responses.values())

    def _post(self, entries: list[bytes]) -> list[dict]:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        bulk_url = f"{self.url.rstrip('/')}/_bulk"
        request = urllib.request.Request(bulk_url, b"".join(entries), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return [item["index"] for item in json.load(response)["items"]]
        except urllib.error.HTTPError as error:
            if error.code not in _RETRYABLE_STATUS_CODES:
                raise
            return [{"status": error.code, "error": error.reason}] * len(entries)


def bulk_index(
    pairs: DataFrame,
    send: Sender,
    responses_path: str,
    connections: int = 16,
    bytes_per_request: int = 5_000_000,
) -> DataFrame:
    """Bulk index the pairs from the executors, then store and return the response for each.

    Other columns of ``pairs`` are passed through. A retried task resends its pairs, which is
    idempotent as long as the action lines include an ``_id``.
    """
    passthrough_df = pairs.drop("action_line", "doc_line")

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = _batch_entries(batch["_pair"].to_pylist(), bytes_per_request)
            responses = [
                json.dumps(response) for entries in chunks for response in send(entries)
            ]
            column = pa.array(responses, pa.string())
            yield batch.drop_columns("_pair").append_column("answer", column)

    responses_df = (
        pairs.select(
            *passthrough_df.columns,
            F.concat(_pair(), F.lit("\n")).cast("binary").alias("_pair"),
        )
        .repartition(connections)
        .mapInArrow(
            send_batches,
            passthrough_df.withColumn("answer", F.lit(None).cast("string")).schema,
        )
        .withColumn("answer", F.from_json("answer", _RESPONSE_SCHEMA))
    )
    return store_parquet(
        responses_df.select(*passthrough_df.columns, "answer.*"), responses_path
    )


def _batch_entries(entries: list[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    """Batch consecutive entries up to ``max_bytes``. An oversized entry gets its own batch."""
    batch, batch_bytes = [], 0
    for entry in entries:
        if batch and batch_bytes + len(entry) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(entry)
        batch_bytes += len(entry)
    if batch:
        yield batch
