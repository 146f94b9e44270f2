"""Score texts with a byte-level context-tree model and a word-unigram baseline.

Both models are built from exact counts over all training texts, and neither is ever collected in
full. Blocks of documents shuffle their distinct n-grams and words to hash buckets, which aggregate
the counts. The tree is weighted one subtree at a time; only its top two levels (at most 65,535
nodes) are held on the driver. Each block then receives values for only the keys it requested.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.llm import context_tree
from tallymill.llm.common.arrays import (
    offsets_to_segment_ids,
    segment_sums,
    find_runs,
    mix64,
    unpack_binary,
)
from tallymill.llm.common.blocks import Blocks, hash_to_bucket, cells
from tallymill.llm.common.documents import doc_id_from_order
from tallymill.llm.common.texts import Texts, text_slices
from tallymill.llm.context_tree import MAX_DEPTH, SUBTREE_DEPTH, Nodes
from tallymill.scratch import stored, store_with_metrics

# N-gram keys are non-negative, so word hashes set the sign bit to share the same key space.
_WORD_BIT = np.int64(-(2**63))
_SLICE_BYTES = 1 << 20
_SUM_COLUMNS = ("n_words", "n_known_words", "log_counts", "score", "n_bytes")


def score_documents(
    documents: DataFrame,
    is_training: Column,
    depth: int = 4,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    ASCII letters are lowercased first. The output has ``doc_id`` and ``held_out``, followed by:

    ``n_tokens``, ``n_known``, ``train_tokens``
        The text's token count (its words plus one end token), how many of those tokens were seen
        in training, and the total number of training tokens.
    ``base_score``
        The log10 probability of those tokens under a unigram model with add-one smoothing.
    ``score``, ``bits_per_byte``
        The log10 probability of the text's bytes and end marker under the weighted context tree,
        with contexts of up to ``depth`` bytes, and the equivalent code length per byte. The model
        is not updated during scoring.

    A null text is treated as empty and still has an end token. Rows with a null condition are
    held out. Duplicate rows are each counted, and ids do not affect scores. With no training
    rows, every byte costs eight bits.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    training_flag = F.coalesce(is_training, F.lit(False)).alias("trains")
    blocks = Blocks.of(documents, block_bytes, training_flag)
    destination = F.col("to")
    key = F.col("key")
    n_buckets = blocks.count
    cell_schema = "to int, sender int, keys binary"

    requests = blocks.documents().applyInArrow(
        lambda block: _count_block(block, depth, n_buckets),
        f"{cell_schema}, counts binary",
    )
    requests = stored(requests, "keys")
    key_counts, corpus_metrics = store_with_metrics(
        blocks.deal(requests, destination).applyInArrow(
            _aggregate_bucket_counts, "bucket int, key long, count long"
        ),
        "counts",
        words=F.sum(F.when(key < 0, F.col("count"))),
        distinct_words=F.count_if((key < 0) & (F.col("count") > 0)),
        ends=F.sum(
            F.when((key >= 0) & (key % 256 == context_tree.BOUNDARY), F.col("count"))
        ),
    )

    subtree_key = F.shiftright(key, 8 * (depth + 1 - SUBTREE_DEPTH))
    ngram_log_probs = _predict_log_probabilities(
        blocks.deal(key_counts.where(key >= 0), F.xxhash64(subtree_key)), depth
    )
    values = ngram_log_probs.union(key_counts.where(key < 0))
    cogrouped = blocks.deal(requests.drop("counts"), destination).cogroup(
        blocks.deal(values, F.col("bucket"))
    )
    responses = stored(
        cogrouped.applyInArrow(_lookup_requested_keys, f"{cell_schema}, values binary"),
        "values",
    )

    sums_schema = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    scored = blocks.documents().cogroup(blocks.deal(responses, destination))
    scored = scored.applyInArrow(
        lambda block, known: _score_block(block, known, depth),
        f"doc_order long, trains boolean, {sums_schema}",
    )

    n_end_tokens = corpus_metrics["ends"] or 0
    train_tokens = (corpus_metrics["words"] or 0) + n_end_tokens
    vocab_size = corpus_metrics["distinct_words"] + (n_end_tokens > 0)
    n_tokens = (F.col("n_words") + 1).cast("long")
    log_total = F.log10(F.lit(train_tokens + vocab_size + 1))
    return scored.select(
        doc_id_from_order(F.col("doc_order")).alias("doc_id"),
        (~F.col("trains")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (F.col("n_known_words").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + F.log10(F.lit(n_end_tokens + 1))
            - n_tokens * log_total
        ).alias("base_score"),
        "score",
        (-F.col("score") * F.log2(F.lit(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _predict_log_probabilities(subtrees: GroupedData, depth: int) -> DataFrame:
    """Weight the subtrees and the levels above them, then return each n-gram's log10 probability."""
    schema = "parent long, zeros long, ones long, log_weighted double"
    roots = subtrees.applyInArrow(
        lambda ngrams: _build_roots_table(ngrams, depth), schema
    )
    parent_totals = roots.groupBy("parent").sum("zeros", "ones", "log_weighted")
    node_ids, zeros, ones, children_log_weighted = (
        column.to_numpy() for column in parent_totals.toArrow().sort_by("parent")
    )
    first_level = Nodes.weigh(node_ids, np.stack([zeros, ones]), children_log_weighted)
    predict = partial(
        context_tree.log10_probabilities,
        depth=depth,
        crown=[first_level, first_level.parents()],
    )

    def predict_group(ngrams: pa.Table) -> pa.Table:
        log_probs = predict(ngrams["key"].to_numpy(), ngrams["count"].to_numpy())
        return pa.table(
            {"bucket": ngrams["bucket"], "key": ngrams["key"], "value": log_probs}
        )

    return subtrees.applyInArrow(predict_group, "bucket int, key long, value double")


def _build_roots_table(ngrams: pa.Table, depth: int) -> pa.Table:
    roots = context_tree.compute_subtree_roots(
        ngrams["key"].to_numpy(), ngrams["count"].to_numpy(), depth
    )
    column_names = ["parent", "zeros", "ones", "log_weighted"]
    return pa.concat_tables(
        pa.table([nodes.numbers >> 8, *nodes.counts, nodes.log_weighted], column_names)
        for nodes in roots
    )


def _keys(column: pa.ChunkedArray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-gram keys and the word keys, each with per-text offsets."""
    texts = Texts.of(column).lowered()
    words = texts.words()
    return [
        (context_tree.extract_ngrams(texts, depth), texts.offsets),
        (texts.hashes(words).view(np.int64) | _WORD_BIT, words.offsets),
    ]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _count_block(block: pa.Table, depth: int, n_buckets: int) -> pa.Table:
    """Return a block's distinct keys and their counts in its training texts, by hash bucket."""
    partial_counts = []
    for row_slice in text_slices(block["text"], _SLICE_BYTES):
        for is_training in (False, True):
            texts = block["text"][row_slice].filter(
                block["trains"][row_slice].to_numpy() == is_training
            )
            for keys, _ in _keys(texts, depth):
                distinct_keys, counts = np.unique(keys, return_counts=True)
                partial_counts.append((distinct_keys, counts * is_training))
    keys, counts = _sum_by_key(*map(np.concatenate, zip(*partial_counts)))
    buckets = hash_to_bucket(mix64(keys.view(np.uint64)), n_buckets)
    order = np.argsort(buckets, kind="stable")
    arrays = {"keys": keys[order], "counts": counts[order].astype(np.uint32)}
    return cells(block["to"][0].as_py(), buckets[order], **arrays)


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys = unpack_binary(bucket["keys"], np.int64)[0]
    counts = unpack_binary(bucket["counts"], np.uint32)[0]
    keys, counts = _sum_by_key(keys, counts)
    return pa.table(
        {"bucket": pa.repeat(bucket["to"][0], len(keys)), "key": keys, "count": counts}
    )


def _lookup_requested_keys(
    bucket: tuple[pa.Scalar], requests: pa.Table, known: pa.Table
) -> pa.Table:
    keys, offsets = unpack_binary(requests["keys"], np.int64)
    values = known["value"].to_numpy()[
        pd.Index(known["key"].to_numpy()).get_indexer(keys)
    ]
    senders = requests["sender"].to_numpy()[offsets_to_segment_ids(offsets)]
    return cells(bucket[0].as_py(), senders, keys=keys, values=values)


def _score_block(block: pa.Table, responses: pa.Table, depth: int) -> pa.Table:
    key_index = pd.Index(unpack_binary(responses["keys"], np.int64)[0])
    values = unpack_binary(responses["values"], np.float64)[0]
    sums = np.zeros((len(_SUM_COLUMNS), len(block)))
    for row_slice in text_slices(block["text"]):
        (ngrams, ngram_offsets), (words, word_offsets) = _keys(
            block["text"][row_slice], depth
        )
        word_counts = values[key_index.get_indexer(words)]
        sums[:, row_slice] = (
            np.diff(word_offsets),
            segment_sums(word_counts > 0, word_offsets),
            segment_sums(np.log10(word_counts + 1), word_offsets, np.float64),
            segment_sums(
                values[key_index.get_indexer(ngrams)], ngram_offsets, np.float64
            ),
            np.diff(ngram_offsets),
        )
    return pa.table(
        [block["doc_order"], block["trains"], *sums],
        ["doc_order", "trains", *_SUM_COLUMNS],
    )
