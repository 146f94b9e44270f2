"""Read and write a corpus as a single stream of token ids in grammar-compressed shards.

A dataset is a directory with two Parquet tables, so it works on any Spark-supported file system
and failed tasks leave no partial output:

``shards``
    One row per shard of whole documents: its range partition ``part``, its offset ``part_start``
    within that partition, ``n_tokens``, ``doc_ids``, ``doc_lengths``, and its ``Grammar`` arrays as
    little-endian binary. Symbols take ``symbol_bytes`` (2 or 4); other values take four bytes.
``index``
    The stream offset of each ``part``. It is written last and marks the dataset as complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.common.arrays import lengths_to_offsets, pack_binary
from tallymill.llm.common.documents import doc_order
from tallymill.llm.common.tables import compute_partition_offsets
from tallymill.llm.common.texts import text_slices
from tallymill.llm.grammar import Grammar, compress
from tallymill.llm.tokenizing import encoder_for
from tallymill.session import ship_package_to_workers

_SHARD_SCHEMA = (
    "part long, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "symbol_bytes long, terminals binary, lefts binary, rights binary, lengths binary, "
    "sequence binary"
)
# Readers load a whole row group at once, and by default Parquet only checks its size every 100 rows.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_ENCODE_BATCH_SIZE = 1 << 19


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 18,
) -> None:
    """Tokenize the documents in ``doc_id`` order, append ``end_id`` to each, and write the shards.

    ``path`` must be new. A shard is flushed soon after it reaches ``shard_tokens``; documents are
    never split across shards. Null or empty text produces only ``end_id``. Duplicate rows are all
    written, rows with the same id are ordered by text hash, and null ids sort last.
    """
    spark = documents.sparkSession
    ship_package_to_workers(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    sorted_df = (
        documents.select(F.col("doc_id").cast("long"), "text", doc_order())
        .withColumn("version", F.xxhash64("text"))
        .repartitionByRange("doc_order", "version")
        .sortWithinPartitions("doc_order", "version")
    )
    build_shards = partial(_build_shards, definition, end_id, shard_tokens)
    shards_df = sorted_df.select("doc_id", "text").mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    shards_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/shards")
    index_df = compute_partition_offsets(_read_shards(spark, path), "part", "n_tokens")
    index_df.toDF("part", "stream_start").write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, including the end-of-document id.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(_decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one ``(start, ids)`` row per overlapping shard.

    The stored expansion lengths allow random access, so only the requested tokens are decoded.
    """
    overlaps_range = (F.col("start") < stop) & (
        F.col("start") + F.col("n_tokens") > start
    )
    decode = partial(_decode_range, start, stop)
    return (
        _read_shards_with_offsets(spark, path)
        .filter(overlaps_range)
        .mapInArrow(decode, "start long, ids binary")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    ship_package_to_workers(spark)
    index_df = spark.read.schema("part long, stream_start long").parquet(
        f"{path}/index"
    )
    shards_df = _read_shards(spark, path).join(F.broadcast(index_df), "part")
    return shards_df.withColumn("start", F.col("stream_start") + F.col("part_start"))


def _build_shards(
    definition: str, end_id: int, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(definition)
    pending, tokens_written, tokens_read = [], 0, 0
    for batch in batches:
        for rows in text_slices(
            batch["text"], min(_ENCODE_BATCH_SIZE, 2 * shard_tokens)
        ):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, offsets[1:], end_id)
            pending.append(
                (batch["doc_id"][rows].to_pylist(), np.diff(offsets) + 1, ids)
            )
            tokens_read += len(ids)
            if tokens_read - tokens_written >= shard_tokens:
                yield _build_shard_row(pending, tokens_written)
                pending, tokens_written = [], tokens_read
    if pending:
        yield _build_shard_row(pending, tokens_written)


def _build_shard_row(chunks: list[tuple], part_start: int) -> pa.RecordBatch:
    doc_ids, lengths, ids = zip(*chunks)
    ids = np.concatenate(ids)
    grammar = compress(ids)
    symbol_bytes = 2 if len(grammar.terminals) + len(grammar.lefts) <= 1 << 16 else 4
    arrays = {
        name: [getattr(grammar, name).astype(dtype).tobytes()]
        for name, dtype in _array_types(symbol_bytes).items()
    }
    header = {
        "part": [TaskContext.get().partitionId()],
        "part_start": [part_start],
        "n_tokens": [len(ids)],
        "doc_ids": pa.array(
            [[doc_id for chunk in doc_ids for doc_id in chunk]], pa.list_(pa.int64())
        ),
        "doc_lengths": [np.concatenate(lengths)],
        "symbol_bytes": [symbol_bytes],
    }
    return pa.record_batch(header | arrays)


def _array_types(symbol_bytes: int) -> dict[str, str]:
    symbol_dtype = f"<u{symbol_bytes}"
    return dict(
        terminals="<u4",
        lefts=symbol_dtype,
        rights=symbol_dtype,
        lengths="<u4",
        sequence=symbol_dtype,
    )


def _deserialize_grammars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            dtypes = _array_types(shard["symbol_bytes"]).items()
            yield shard, Grammar(
                **{name: np.frombuffer(shard[name], dtype) for name, dtype in dtypes}
            )


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_grammars(batches):
        offsets = lengths_to_offsets(shard["doc_lengths"])
        columns = {
            "doc_id": pa.array(shard["doc_ids"], pa.int64()),
            "start": shard["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack_binary(grammar.expand(), offsets),
        }
        yield pa.record_batch(columns)


def _decode_range(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_grammars(batches):
        overlap_start = max(start, shard["start"])
        ids = grammar.expand(overlap_start - shard["start"], stop - shard["start"])
        yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})
