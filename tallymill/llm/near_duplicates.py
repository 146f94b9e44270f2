"""Group near-duplicate documents with a multi-index Hamming join on MinHash signatures.

Duplicate groups can be very large, so their pairs are never enumerated:

1. Documents with the same shingle set are deduplicated, keeping the lowest id.
2. The rest are bucketed by signature key (see ``MultiIndex``), and each is compared only with the
   leader (lowest id) of each of its buckets. This connects almost all of a group at linear cost.
3. Buckets that still span several components are searched exhaustively, across components only.
   A pair within the signature distance is therefore skipped only if it is already connected.

Every link is verified against the two full shingle sets.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.common.arrays import pack_binary, segment_sums, mix64, unpack_binary
from tallymill.llm.common.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    deduplicate_documents,
)
from tallymill.llm.common.tables import apply_bloom_filter
from tallymill.llm.common.texts import map_texts, text_slices
from tallymill.llm.common.tiles import Tile, map_tiles, assign_tiles
from tallymill.llm.minhash import MultiIndex, compute_shingle_sets
from tallymill.operators.components import connected_components
from tallymill.operators.lookup import Lookup
from tallymill.scratch import stored
from tallymill.session import get_shuffle_partitions

_PROBE_SCHEMA = "doc_id long, component long"


@dataclass(frozen=True)
class Similarity:
    """Settings for near-duplicate detection.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.
    Tune ``index`` to the threshold: a lower threshold needs more, smaller chunks.
    ``tile_side`` limits how many documents are compared at once and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    index: MultiIndex = MultiIndex()
    tile_side: int = 512


def find_near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the connected component, and that document is marked
    ``kept``. Null texts and texts without words are never linked. Rows with a null id are never
    linked and are always kept. Rows that share an id, whether identical or not, count as one
    document that can be linked through any of their texts.
    """
    return _build_groups(documents, similarity).drop(*IDENTITY_COLUMNS)


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, deduplicated by id and text."""
    duplicate_keys = (
        _build_groups(documents, similarity)
        .filter(~F.col("kept"))
        .select(*IDENTITY_COLUMNS)
    )
    distinct_docs = deduplicate_documents(
        documents.select(F.struct("*").alias("row"), *build_identity_columns())
    )
    return distinct_docs.join(
        duplicate_keys, list(IDENTITY_COLUMNS), "left_anti"
    ).select("row.*")


def _build_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    schema = "n_shingles long, set_hash binary, signature binary"
    sketch = map_texts("text", partial(_compute_sketches, similarity), schema).alias(
        "sketch"
    )
    documents = documents.select(
        F.col("doc_id").cast("long"), "text", *build_identity_columns()
    )
    sketches = documents.select("doc_id", *IDENTITY_COLUMNS, sketch).select(
        "doc_id", *IDENTITY_COLUMNS, "sketch.*"
    )
    sketches = stored(sketches, "sketches")

    representatives, duplicate_links = _deduplicate_shingle_sets(sketches)
    buckets = _find_shared_buckets(representatives, similarity.index)
    candidate_ids = buckets.select("doc_id").distinct()
    texts = apply_bloom_filter(
        documents.select("doc_id", "text"), "doc_id", candidate_ids
    )
    texts = stored(texts.join(candidate_ids, "doc_id", "left_semi"), "suspects")

    leader_probes = buckets.filter("doc_id != leader").selectExpr(
        "doc_id", "leader AS component"
    )
    leaders = buckets.filter("doc_id = leader").selectExpr(
        "doc_id", "leader AS component"
    )
    links = _verify_candidate_links(leader_probes, leaders, texts, similarity)
    roots = _find_component_roots(duplicate_links.union(links))

    bucket_members = stored(_with_component(buckets.drop("leader"), roots), "buckets")
    cross_component_probes = _find_candidate_components(
        bucket_members, representatives, similarity
    )
    links = _verify_candidate_links(
        cross_component_probes,
        bucket_members.select("doc_id", "component"),
        texts,
        similarity,
    )
    cross_component_links = _with_component(
        links.withColumnRenamed("component", "other"), roots
    )
    merged_roots = _find_component_roots(
        cross_component_links.select("component", "other")
    )

    return _with_component(
        _with_component(sketches, roots), merged_roots, node="component"
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
        *IDENTITY_COLUMNS,
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    endpoints = links.columns
    edges = links.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    return stored(connected_components(edges), "roots")


def _with_component(
    rows: DataFrame, roots: DataFrame, node: str = "doc_id"
) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", F.coalesce("root", node)).drop("root")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the signature of each set's lowest-id document, and links to it from its duplicates."""
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    set_groups = linkable.groupBy("set_hash").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    joined = Lookup.of(set_groups.filter("n > 1"), ["set_hash"], "n").attach(
        linkable, "doc_id", "left"
    )
    is_duplicate = F.coalesce(F.col("doc_id") != F.col("first"), F.lit(False))
    joined = stored(joined.select("doc_id", "first", "signature"), "originals")
    links = joined.filter(is_duplicate).select("doc_id", "first")
    return joined.filter(~is_duplicate).select("doc_id", "signature"), links


def _find_shared_buckets(representatives: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``leader`` (lowest id) for buckets with multiple members."""

    @F.arrow_udf("array<long>")
    def compute_bucket_keys(signatures: pa.Array) -> pa.Array:
        keys = index.keys(_unpack_matrix(signatures))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    # Keys are much larger than signatures, so generate them in as many tasks as the texts used.
    repartitioned = representatives.repartition(
        get_shuffle_partitions(representatives.sparkSession), "doc_id"
    )
    doc_keys = repartitioned.select(
        "doc_id", F.explode_outer(compute_bucket_keys("signature")).alias("key")
    )
    bucket_stats = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_keys = stored(bucket_stats.filter("n > 1").drop("n"), "keys")
    return stored(
        apply_bloom_filter(doc_keys, "key", shared_keys).join(shared_keys, "key"),
        "buckets",
    )


def _find_candidate_components(
    bucket_members: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each ``doc_id`` with every other ``component`` that has a signature close to its own.

    At least one document of each close pair is returned. Members of a bucket's largest component
    are not used as probes.
    """
    multi_component_buckets = (
        bucket_members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component")).component.alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    in_largest = F.col("component") == F.col("largest")
    probe_flags = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    # Spark can split a skewed join only if neither side comes straight from an aggregation.
    rows = bucket_members.join(stored(multi_component_buckets, "keys"), "key")
    rows = rows.select(
        *bucket_members.columns, F.explode(probe_flags).alias("is_probe")
    )
    tiles = assign_tiles(stored(rows, "mixed"), "key", similarity.tile_side).join(
        representatives, "doc_id"
    )
    return map_tiles(
        tiles, partial(_find_candidate_pairs, similarity.index), _PROBE_SCHEMA
    )


def _verify_candidate_links(
    probes: DataFrame, members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the probes whose document is similar to a member of their candidate component."""
    rows = probes.withColumn("is_probe", F.lit(True)).union(
        members.select("*", F.lit(False))
    )
    tiles = assign_tiles(
        stored(rows.distinct(), "candidates"), "component", similarity.tile_side
    )
    links = map_tiles(
        tiles.join(texts, "doc_id"),
        partial(_find_similar_pairs, similarity),
        _PROBE_SCHEMA,
    )
    return stored(links, "links")


def _compute_sketches(similarity: Similarity, texts: pa.Array) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    hash_halves = [
        segment_sums(values, offsets, np.uint64)
        for values in (shingles, mix64(shingles))
    ]
    columns = {
        "n_shingles": np.diff(offsets),
        "set_hash": _pack_matrix(np.column_stack(hash_halves)),
        "signature": _pack_matrix(similarity.index.signatures(shingles, offsets)),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_candidate_pairs(
    index: MultiIndex, rows: pa.Table, tiles: list[Tile]
) -> pa.RecordBatch:
    doc_ids, components, keys = (
        rows[name].to_numpy() for name in ("doc_id", "component", "key")
    )
    signatures = _unpack_matrix(rows["signature"])
    pairs = set()
    for members, probes in tiles:
        for probe in range(probes.start, probes.stop):
            neighbors = _find_nearest_members(index, signatures, probe, members)
            neighbors = neighbors[components[neighbors] != components[probe]]
            if len(neighbors):
                first_keys = index.first_shared_key(
                    signatures[neighbors], signatures[probe : probe + 1]
                )
                pairs.update(
                    (doc_ids[probe], component)
                    for component in components[neighbors[first_keys == keys[probe]]]
                )
    return _build_probe_batch(pairs)


def _find_similar_pairs(
    similarity: Similarity, rows: pa.Table, tiles: list[Tile]
) -> pa.RecordBatch:
    doc_ids = rows["doc_id"].to_numpy()
    components = rows["component"].to_numpy()
    shingle_sets, signatures = [], []
    for row_slice in text_slices(rows["text"]):
        shingles, offsets = compute_shingle_sets(
            rows["text"][row_slice], similarity.shingle_words
        )
        shingle_sets += np.split(shingles, offsets[1:-1])
        signatures.append(similarity.index.signatures(shingles, offsets))
    signatures = np.concatenate(signatures)

    def is_similar(left: int, right: int) -> bool:
        overlap = len(
            np.intersect1d(shingle_sets[left], shingle_sets[right], assume_unique=True)
        )
        union_size = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        return overlap > 0 and 100 * overlap >= similarity.percent * union_size

    pairs = set()
    for members, probes in tiles:
        for probe in range(probes.start, probes.stop):
            neighbors = _find_nearest_members(
                similarity.index, signatures, probe, members
            )
            if any(is_similar(probe, member) for member in neighbors):
                pairs.add((doc_ids[probe], components[probe]))
    return _build_probe_batch(pairs)


def _find_nearest_members(
    index: MultiIndex, signatures: np.ndarray, probe: int, members: slice
) -> np.ndarray:
    """Return row indices of members within ``index.max_distance`` of the probe, nearest first."""
    distances = (signatures[members] != signatures[probe]).sum(axis=1, dtype=np.uint16)
    neighbors = np.flatnonzero(distances <= index.max_distance)
    return members.start + neighbors[np.argsort(distances[neighbors], kind="stable")]


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_binary(column, np.uint8)[0].reshape(len(column), -1)


def _build_probe_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    doc_ids, components = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    return pa.record_batch({"doc_id": doc_ids, "component": components})
