"""Exact substring deduplication across documents using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so Spark first co-locates equal substrings:

1. Shuffle the anchors of each document block. A substring whose anchor occurs in only one document
   is unique. Assign every other anchor a shard so that a duplicated passage mostly stays in one.
2. Extract the passages around those anchors. For hot (very frequent) anchors, keep only the
   earliest of identical passages, and repartition them by content if too many remain.
3. Build each shard's suffix array by external induced sorting. Suffixes with a long enough common
   prefix are adjacent; flag those that are not in their group's earliest document.
4. Cogroup the flagged spans with their documents and remove them.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.anchors import SECTION_BYTES, AnchoredRuns, find_anchored_runs
from tallymill.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    segment_sums,
    find_runs,
    mix64,
    is_run_start,
    unpack_binary,
)
from tallymill.llm.common.blocks import Blocks, hash_to_bucket, cells
from tallymill.llm.common.documents import doc_id_from_order
from tallymill.llm.common.texts import Texts, text_slices
from tallymill.llm.external_memory import AppendOnlyArray, Workspace
from tallymill.llm.induced_sort import PADDING, build_suffix_array
from tallymill.scratch import stored

# Sentinel shard ids for passages with a hot anchor (_CROWDED) and known duplicates (_COPY).
_CROWDED, _COPY = -1, -2
_SEPARATOR = 257
_NO_DOCUMENT = np.iinfo(np.int64).max
_HALF_WORD_BITS = np.uint64(32)
_SPAN_SCHEMA = "doc_key long, start long, end long"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    memory_bytes: int = 128 << 20,
    crowd: int = 1024,
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs in a document with
    a smaller id. Texts are compared as unnormalized UTF-8, and matches never cross document
    boundaries. ``spans`` are the maximal removed ranges (zero-based, end-exclusive). They may
    split a character, so ``kept`` is binary; use ``make_valid_utf8`` to convert it to text.

    Null text is treated as empty. Rows with the same id, identical or not, are never deduplicated
    against each other, and null ids sort last. The other arguments don't affect the result:
    ``memory_bytes`` is a task's memory budget for a shard of any size before it spills to disk,
    and an anchor is treated as a hot key if it occurs more than ``crowd`` times.
    """
    blocks = Blocks.of(documents, block_bytes)
    destination = F.col("to")
    n_blocks = blocks.count
    message_schema = "to int, sender int, anchors binary"

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _emit_block_anchors(block, n_blocks, min_bytes)

    def assign_shards(bucket: pa.Table) -> pa.Table:
        return _assign_shards(bucket, n_blocks, crowd)

    def extract_passages(block: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_passages(block, assignments, n_blocks, min_bytes)

    def find_duplicates(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_duplicate_spans(shard, min_bytes, Workspace(memory_bytes))

    anchors_df = blocks.documents().applyInArrow(
        emit_anchors, f"{message_schema}, homes binary, uses binary"
    )
    assignments_df = blocks.deal(anchors_df, destination).applyInArrow(
        assign_shards, f"{message_schema}, shards binary"
    )
    docs_with_assignments = blocks.documents().cogroup(
        blocks.deal(assignments_df, destination)
    )
    schema = f"{_SPAN_SCHEMA}, doc_order long, shard long, anchor long, passage binary"
    passages_df = stored(
        docs_with_assignments.applyInArrow(extract_passages, schema), "passages"
    )

    originals_df, duplicates_df = _deduplicate_skewed_passages(
        passages_df.where(F.col("shard") == _CROWDED), min_bytes, crowd
    )
    sharded_df = (
        passages_df.where(F.col("shard") >= 0)
        .select(*originals_df.columns)
        .union(originals_df)
    )
    spans = (
        blocks.deal(sharded_df, F.col("shard"))
        .applyInArrow(find_duplicates, _SPAN_SCHEMA)
        .union(duplicates_df)
        .union(
            passages_df.where(F.col("shard") == _COPY).select(*duplicates_df.columns)
        )
    )
    docs_with_spans = blocks.documents().cogroup(blocks.deal(spans, F.col("doc_key")))
    schema = "doc_order long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return docs_with_spans.applyInArrow(_remove_spans, schema).select(
        doc_id_from_order(F.col("doc_order")).alias("doc_id"),
        "n_bytes",
        "spans",
        "kept",
    )


def _deduplicate_skewed_passages(
    skewed_df: DataFrame, window: int, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return each passage's earliest occurrences with shard ids, and the later duplicate spans."""
    earliest_df = skewed_df.groupBy("passage").agg(F.min("doc_order").alias("earliest"))
    # Spark can split a skewed join only if neither side comes straight from an aggregation.
    joined_df = stored(skewed_df.join(stored(earliest_df), "passage"), "crowded")
    originals_df = joined_df.where("doc_order = earliest")
    # These passages are short, so a shard can hold many more of them than full sections.
    anchor_sizes_df = originals_df.groupBy("anchor").agg(
        F.sum(F.length("passage")).alias("size")
    )
    fits_in_shard = F.col("size") <= crowd * SECTION_BYTES
    passage_length = F.length("passage")
    offset = F.explode(
        F.sequence(
            F.lit(0), F.when(fits_in_shard, 0).otherwise(passage_length - window)
        )
    )
    segment = F.when(fits_in_shard, F.col("passage")).otherwise(
        F.substring("passage", F.col("offset") + 1, window)
    )
    sharded_df = (
        originals_df.join(stored(anchor_sizes_df), "anchor")
        .withColumn("offset", offset)
        .select(
            "doc_key",
            "doc_order",
            (F.col("start") + F.col("offset")).alias("start"),
            F.when(fits_in_shard, F.col("anchor"))
            .otherwise(F.xxhash64(segment))
            .alias("shard"),
            segment.alias("passage"),
        )
    )
    return sharded_df, joined_df.where("doc_order > earliest").select(
        "doc_key", "start", "end"
    )


def _compute_anchor_keys(runs: AnchoredRuns, n_buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket id in the high half and the anchor's low 32 bits below."""
    return hash_to_bucket(
        runs.anchor, n_buckets
    ) << _HALF_WORD_BITS | runs.anchor.astype(np.uint32)


def _emit_block_anchors(block: pa.Table, n_buckets: int, window: int) -> pa.Table:
    """Emit a block's distinct anchors, grouped by destination bucket.

    ``homes`` is the minimum hash of the sections that contain the anchor. ``uses`` is twice its
    occurrence count, plus one if it occurs in multiple documents.
    """
    runs = find_anchored_runs(block["text"], window)
    sections = block["doc_key"].to_numpy()[runs.row] + runs.start // SECTION_BYTES
    section_hashes = mix64(sections.view(np.uint64)).astype(np.uint32)
    anchor_keys = _compute_anchor_keys(runs, n_buckets)
    order = np.argsort(anchor_keys)
    starts, lengths = find_runs(anchor_keys[order])
    distinct_keys = anchor_keys[order[starts]]
    rows = runs.row[order]
    in_multiple_docs = np.minimum.reduceat(rows, starts) < np.maximum.reduceat(
        rows, starts
    )
    return cells(
        block["to"][0].as_py(),
        distinct_keys >> _HALF_WORD_BITS,
        anchors=distinct_keys.astype(np.uint32),
        homes=np.minimum.reduceat(section_hashes[order], starts),
        uses=(2 * lengths + in_multiple_docs).astype(np.uint32),
    )


def _assign_shards(bucket: pa.Table, n_shards: int, crowd: int) -> pa.Table:
    """Assign shards to anchors shared by multiple documents and route them to the source blocks."""
    anchors, offsets = unpack_binary(bucket["anchors"], np.uint32)
    order = np.argsort(anchors)
    section_hashes, packed_counts = (
        unpack_binary(bucket[name], np.uint32)[0][order] for name in ("homes", "uses")
    )
    starts, lengths = find_runs(anchors[order])
    anchor_shards = (np.minimum.reduceat(section_hashes, starts) % n_shards).astype(
        np.int32
    )
    anchor_shards[
        np.add.reduceat(packed_counts >> 1, starts, dtype=np.int64) > crowd
    ] = _CROWDED

    shards = np.empty(len(order), np.int32)
    is_shared = np.empty(len(order), bool)
    shards[order] = np.repeat(anchor_shards, lengths)
    is_shared[order] = np.repeat(lengths > 1, lengths) | (packed_counts & 1 == 1)
    senders = np.repeat(bucket["sender"].to_numpy(), np.diff(offsets))[is_shared]
    return cells(
        bucket["to"][0].as_py(),
        senders,
        anchors=anchors[is_shared],
        shards=shards[is_shared],
    )


def _extract_passages(
    block: pa.Table, assignments: pa.Table, n_buckets: int, window: int
) -> pa.Table:
    """Extract windows with shared anchors, merging adjacent same-shard windows into passages."""
    runs = find_anchored_runs(block["text"], window)
    anchors, offsets = unpack_binary(assignments["anchors"], np.uint32)
    buckets = (
        assignments["sender"]
        .to_numpy()
        .astype(np.uint64)[offsets_to_segment_ids(offsets)]
    )
    assignment_indices = pd.Index(buckets << _HALF_WORD_BITS | anchors).get_indexer(
        _compute_anchor_keys(runs, n_buckets)
    )
    shared_indices = np.flatnonzero(assignment_indices >= 0)
    row, start, stop, anchor = (column[shared_indices] for column in runs)
    shard = unpack_binary(assignments["shards"], np.int32)[0][
        assignment_indices[shared_indices]
    ].astype(np.int64)

    island_ids = shared_indices - np.arange(len(shared_indices))
    is_start = is_run_start(island_ids, row, shard, start // SECTION_BYTES) | (
        shard == _CROWDED
    )
    end = stop[np.roll(is_start, -1)] + window - 1
    row, start, shard, anchor = (
        column[is_start] for column in (row, start, shard, anchor)
    )
    data, text_offsets = unpack_binary(block["text"], np.uint8)
    byte_ranges = zip(
        (text_offsets[row] + start).tolist(), (text_offsets[row] + end).tolist()
    )
    passages = pa.array(
        (data[a:b].tobytes() for a, b in byte_ranges), pa.binary(), size=len(row)
    )

    doc_order = block["doc_order"].to_numpy()[row]
    skewed_indices = np.flatnonzero(shard == _CROWDED)
    content_ids = passages.take(skewed_indices).dictionary_encode().indices.to_numpy()
    min_doc_order = np.full(len(skewed_indices), _NO_DOCUMENT)
    np.minimum.at(min_doc_order, content_ids, doc_order[skewed_indices])
    shard[skewed_indices[doc_order[skewed_indices] > min_doc_order[content_ids]]] = (
        _COPY
    )

    # Known duplicates don't need their bytes, so merge overlapping ones into a single span.
    overlaps_previous = np.zeros(len(row), bool)
    overlaps_previous[1:] = start[1:] <= end[:-1]
    is_start = ~overlaps_previous | is_run_start(row, shard) | (shard != _COPY)
    columns = {
        "doc_key": block["doc_key"].to_numpy()[row[is_start]],
        "start": start[is_start],
        "end": end[np.roll(is_start, -1)],
        "doc_order": doc_order[is_start],
        "shard": shard[is_start],
        "anchor": anchor[is_start].view(np.int64),
        "passage": passages.take(
            pa.array(np.flatnonzero(is_start), mask=shard[is_start] == _COPY)
        ),
    }
    return pa.table(columns)


def _find_duplicate_spans(
    shard: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's windows that also occur in an earlier document's passage."""
    buffers = [
        AppendOnlyArray(workspace, dtype) for dtype in (np.uint16, *[np.int64] * 4)
    ]
    length = 0
    for batch in shard:
        for rows in text_slices(batch["passage"], workspace.batch):
            texts = Texts.of(batch["passage"][rows])
            sub_batch = batch[rows]
            text_ids = offsets_to_segment_ids(texts.offsets)
            ends = texts.offsets[1:] - 1
            symbols = texts.data + np.uint16(1)
            symbols[ends] = _SEPARATOR
            is_full_window = np.arange(len(text_ids)) + window <= ends[text_ids]
            doc_order = np.where(
                is_full_window,
                sub_batch["doc_order"].to_numpy()[text_ids],
                _NO_DOCUMENT,
            )
            shift = sub_batch["start"].to_numpy() - texts.offsets[:-1] - length
            for buffer, values in zip(
                buffers,
                (symbols, doc_order, length + ends, shift, sub_batch["doc_key"]),
            ):
                buffer.append(values)
            length += len(symbols)
    buffers[0].append(np.zeros(PADDING))
    buffers[1].append([_NO_DOCUMENT])
    text, doc_order, ends, shift, doc_key = (buffer.finish() for buffer in buffers)

    is_duplicate = _flag_duplicate_windows(text, doc_order, window, workspace)
    for chunk in workspace.chunks(length):
        positions = chunk.start + np.flatnonzero(is_duplicate[chunk])
        passage_ids = np.searchsorted(ends, positions)
        is_full_window = positions + window <= ends[passage_ids]
        positions = positions[is_full_window]
        passage_ids = passage_ids[is_full_window]
        run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
        start = positions[run_starts] + shift[passage_ids[run_starts]]
        spans = {"start": start, "end": start + run_lengths + window - 1}
        yield pa.record_batch({"doc_key": doc_key[passage_ids[run_starts]]} | spans)


def _flag_duplicate_windows(
    text: np.ndarray, doc_order: np.ndarray, window: int, workspace: Workspace
) -> np.ndarray:
    """Flag each position whose window also occurs at a position with a smaller ``doc_order``."""
    suffixes, lcp = build_suffix_array(text, window, workspace)

    def iter_suffix_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        last_group_id = -1
        for chunk in workspace.chunks(len(suffixes)):
            chunk_group_ids = last_group_id + np.cumsum(lcp[chunk] < window)
            last_group_id = chunk_group_ids[-1]
            yield suffixes[chunk], chunk_group_ids

    min_doc_order = workspace.zeros(len(suffixes), np.int64)
    min_doc_order.fill(_NO_DOCUMENT)
    for positions, group_ids in iter_suffix_groups():
        np.minimum.at(min_doc_order, group_ids, doc_order[positions])
    is_duplicate = workspace.zeros(len(suffixes), bool)
    for positions, group_ids in iter_suffix_groups():
        is_duplicate[positions] = doc_order[positions] > min_doc_order[group_ids]
    return is_duplicate


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge overlapping spans and remove them from each document in a block."""
    texts = Texts.of(block["text"])
    doc_offsets = pd.DataFrame(
        {"doc_key": block["doc_key"].to_numpy(), "offset": texts.offsets[:-1]}
    )
    spans = spans.to_pandas().drop_duplicates().merge(doc_offsets, on="doc_key")
    # Sorting starts and ends independently preserves the union of the intervals.
    starts, ends = (
        np.sort((spans[name] + spans.offset).to_numpy()) for name in ("start", "end")
    )
    is_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]

    boundaries = np.column_stack([starts, ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[texts.offsets[1:] - 1] = False

    span_offsets = np.searchsorted(starts, texts.offsets)
    doc_starts = texts.offsets[offsets_to_segment_ids(span_offsets)]
    n_bytes = np.diff(texts.offsets) - 1
    removed_spans = pa.record_batch(
        {"start": starts - doc_starts, "end": ends - doc_starts}
    ).to_struct_array()
    columns = {
        "doc_order": block["doc_order"],
        "n_bytes": n_bytes,
        "spans": pa.ListArray.from_arrays(span_offsets, removed_spans),
        "kept": pack_binary(
            texts.data[keep_mask],
            lengths_to_offsets(n_bytes - segment_sums(ends - starts, span_offsets)),
        ),
    }
    return pa.table(columns)
