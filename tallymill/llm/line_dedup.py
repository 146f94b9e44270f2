"""Remove near-duplicate lines with an exact set-similarity join (based on PPJoin).

Each line is represented as a set of words, sorted by ascending frequency. Similar sets must share
a word in their prefixes, so only the prefixes are joined, with length, positional and bitmap
filters. These filters have no false negatives, and Jaccard similarity is then verified on the
actual words. One earlier match is enough to remove a line, so the pairs in a large cluster of
similar lines are never enumerated. Everything runs in native Spark expressions.
"""

from itertools import pairwise

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import explode_rows, once, named_struct
from tallymill.llm.common.documents import (
    IDENTITY_COLUMNS,
    doc_id_from_order,
    build_identity_columns,
)
from tallymill.llm.common.tables import apply_bloom_filter
from tallymill.operators.duplicates import split_duplicate_candidates
from tallymill.scratch import stored
from tallymill.session import settings

# Word hashes leave the top byte of a long free for the word's frequency level.
_HASH_BITS = 56
# Words are counted in slots keyed by this many hash bits. Any word order gives correct results;
# rarest first is faster.
_RARITY_BITS = 18
# The default capacity of Spark's fast aggregation hash map is smaller than the number of slots.
_AGG_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_RARITY_BITS + 1)
}
# A set is keyed by its hash and two bitmaps: one of all words and one of words with odd hashes.
_BITMAPS = {"bits": "1L", "odd_bits": "{word} & 1"}
_SET_KEY_COLUMNS = ["set_hash", *_BITMAPS]
# Compare lines with the earliest line for each prefix word, then the next few, and only then all.
_SEARCH_DEPTHS = (1, 16, None)
# Spark interprets array lambdas, so a bitmap unrolls this many words into compiled expressions.
_UNROLLED_WORDS = 64
# The leading words are processed faster still in lambda-free steps. Each step generates one method,
# and the JVM does not JIT-compile methods larger than 8,000 bytes.
_STEPPED_WORDS, _WORDS_PER_STEP = 128, 8


def remove_similar_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line.

    Returns ``doc_id``, ``n_lines``, ``n_removed``, ``removed`` and the new ``text`` for each row.

    Texts are split into lines on line feeds and into words on ASCII whitespace, with ASCII letters
    lowercased. A line is removed if its Jaccard similarity to an earlier line (ordered by
    ``doc_id``, then position) is at least ``percent``, even if that line is also removed.
    ``removed`` lists each removed ``line`` (zero-based) with the ``like_doc_id`` and ``like_line``
    of an earlier match.

    Lines without words are always kept, and a null text stays null. Duplicate rows get identical
    results. Rows that share an id are ordered by text hash, and null ids sort last.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    texts = documents.select("doc_id", "text", *build_identity_columns())
    sketches = _materialize_sketches(texts, percent)
    unique_sketches, possible_duplicates = split_duplicate_candidates(
        sketches, ["set_hash"], store_filter=True
    )
    set_groups = possible_duplicates.groupBy(*_SET_KEY_COLUMNS, "size").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("prefix").alias("prefix"),
    )
    set_groups = stored(set_groups, "sets", dictionary=False)
    distinct_sets = unique_sketches.unionByName(set_groups.drop("copies"))
    # Materialize the self-join separately so that its sides are identical and reuse one shuffle.
    candidates = stored(
        _find_candidates(distinct_sets, percent), "suspects", dictionary=False
    )
    locations = (
        apply_bloom_filter(sketches, "set_hash", candidates)
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(F.min("place").alias("place"))
    )
    candidates = stored(
        candidates.join(locations, _SET_KEY_COLUMNS), "suspects", dictionary=False
    )
    matches = _find_earlier_matches(
        candidates, _fetch_candidate_lines(candidates, texts), percent
    )

    first_occurrences = set_groups.filter("copies > 1").select(
        *_SET_KEY_COLUMNS, F.col("place").alias("match")
    )
    duplicates = (
        apply_bloom_filter(sketches, "set_hash", first_occurrences)
        .join(first_occurrences, _SET_KEY_COLUMNS)
        .filter("place != match")
    )
    match_location = F.col("match")
    removal_entry = named_struct(
        line=F.col("place.line"),
        like_doc_id=doc_id_from_order(match_location.doc_order),
        like_line=match_location.line,
    )
    removals = (
        matches.union(duplicates.select("place", "match"))
        .groupBy(*(F.col("place")[name].alias(name) for name in IDENTITY_COLUMNS))
        .agg(F.sort_array(F.collect_set(removal_entry)).alias("removed"))
    )
    return _drop_removed_lines(texts.join(removals, list(IDENTITY_COLUMNS), "left"))


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *IDENTITY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    return lines.select(F.struct(*IDENTITY_COLUMNS, "line").alias("place"), "text")


def _normalize_text() -> Column:
    """Lowercase ASCII letters and convert whitespace within lines to spaces, for comparison only.

    When UTF-8 bytes are decoded as Latin-1, the only uppercase characters are A to Z and some lead
    bytes, and lowercasing those lead bytes causes no collisions. This is several times faster than
    ``translate``. ``replace`` searches much more slowly than a binary ``contains``, so it is only
    given whitespace characters that occur in the text.
    """
    raw_bytes = F.col("text").cast("binary")
    text = F.lower(F.decode(raw_bytes, "ISO-8859-1"))
    for whitespace in "\t\v\f\r":
        search = F.when(
            F.contains(raw_bytes, F.lit(whitespace.encode())), whitespace
        ).otherwise("")
        text = F.replace(text, search, F.lit(" "))
    return text


def _materialize_sketches(texts: DataFrame, percent: int) -> DataFrame:
    """Compute word counts and materialize line sketches, tokenizing and hashing the text once."""
    lines = _explode_lines(
        texts.select(*IDENTITY_COLUMNS, _normalize_text().alias("text"))
    )
    word_hashes = F.transform(F.split("text", " "), _hash)
    hashed_lines = lines.select("place", word_hashes.alias("words")).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        return stored(
            _build_sketches(hashed_lines, _build_rarity_lookup(hashed_lines), percent),
            "lines",
            dictionary=False,
        )
    finally:
        hashed_lines.unpersist(blocking=True)


def _hash(word: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS)


def _hash_to_slot(word: Column) -> Column:
    return F.shiftrightunsigned(word, _HASH_BITS - _RARITY_BITS)


def _count_words_per_slot(hashed_lines: DataFrame) -> DataFrame:
    """Return every ``slot`` with its word ``count`` plus one."""
    words = hashed_lines.select(F.explode("words").alias("word"))
    # Aggregate before the union so that the exploded words are never copied into separate rows.
    counts = words.groupBy(_hash_to_slot(F.col("word")).alias("slot")).count()
    all_slots = hashed_lines.sparkSession.range(1 << _RARITY_BITS).withColumn(
        "count", F.lit(1)
    )
    return counts.union(all_slots).groupBy("slot").agg(F.sum("count").alias("count"))


def _build_rarity_lookup(hashed_lines: DataFrame) -> Column:
    """Build an array of each slot's log-scaled corpus frequency, shifted above the hash bits."""
    entries = F.collect_list(F.col("slot") * 128 + (2 * F.log2("count")).cast("long"))
    levels = F.transform(
        F.sort_array(entries), lambda entry: F.shiftleft(entry % 128, _HASH_BITS)
    )
    with settings(hashed_lines.sparkSession, _AGG_HASH_MAP_CONF):
        return stored(
            _count_words_per_slot(hashed_lines).agg(levels.alias("levels")), "rarity"
        ).scalar()


def _build_sketches(hashed_lines: DataFrame, rarity: Column, percent: int) -> DataFrame:
    """Return the location (``place``), set key, ``size`` and ``prefix`` of each non-blank line."""

    def to_sort_key(word: Column) -> Column:
        # Non-nullable elements let Spark sort the array as primitives.
        return F.coalesce(
            F.col("rarity")[_hash_to_slot(word)].bitwiseOR(word), F.lit(0)
        )

    distinct_words = F.array_distinct(F.array_remove("words", _hash(F.lit(""))))
    size = F.size("words")
    prefix = F.slice(
        "words", 1, F.floor(size.cast("long") * (100 - percent) / 100).cast("int") + 1
    )
    short_hashes = F.transform(
        "prefix", lambda word: word.bitwiseAND(2**31 - 1).cast("int")
    )
    # A lambda's input is also interpreted, unless ``once`` evaluates it in a separate step.
    word_sets = (
        hashed_lines.select("place", once(distinct_words).alias("words"))
        .withColumn("rarity", rarity)
        .select("place", F.sort_array(F.transform("words", to_sort_key)).alias("words"))
        .select("place", once(F.col("words")).alias("words"))
        .filter(size > 0)
        .withColumns({"set_hash": F.xxhash64("words"), "size": size})
        .withColumn("prefix", once(prefix))
    )
    return _with_bitmaps(word_sets).select(
        "place", *_SET_KEY_COLUMNS, "size", short_hashes.alias("prefix")
    )


def _with_bitmaps(word_sets: DataFrame) -> DataFrame:
    """Replace the ``words`` column with the bitmap columns defined in ``_BITMAPS``."""
    bitmaps_df = word_sets.withColumns(dict.fromkeys(_BITMAPS, F.lit(0)))
    for start in range(0, _STEPPED_WORDS, _WORDS_PER_STEP):
        positions = range(start, start + _WORDS_PER_STEP)
        step_columns = {
            name: F.expr(
                f"{name} ^ if(size(words) > {start}, {_unrolled_xor_sql(bit_template, positions)}, 0)"
            )
            for name, bit_template in _BITMAPS.items()
        }
        bitmaps_df = bitmaps_df.select(*word_sets.columns, explode_rows([step_columns]))
    size = F.size("words")
    final_columns = {
        name: F.col(name).bitwiseXOR(
            F.when(size > 0, _bitmap(bit_template)).otherwise(0)
        )
        for name, bit_template in _BITMAPS.items()
    }
    remaining_words = F.slice("words", _STEPPED_WORDS + 1, size)
    return (
        bitmaps_df.withColumn("words", remaining_words)
        .withColumns(final_columns)
        .drop("words")
    )


def _bitmap(bit_template: str) -> Column:
    """Build a bitmap by XORing one bit per element of ``words``, shifted by the word's hash.

    ``bit_template`` is the SQL expression for the bit, and may use a ``{word}`` placeholder.
    """
    unrolled_sql = _unrolled_xor_sql(bit_template, range(_UNROLLED_WORDS))
    tail_sql = f"slice(words, {_UNROLLED_WORDS + 1}, size(words))"
    aggregate_sql = f"aggregate({tail_sql}, 0L, (bits, word) -> bits ^ {_shifted_bit_sql(bit_template, 'word')})"
    return F.expr(
        f"{unrolled_sql} ^ if(size(words) > {_UNROLLED_WORDS}, {aggregate_sql}, 0)"
    )


def _unrolled_xor_sql(bit_template: str, positions: range) -> str:
    return " ^ ".join(
        f"if(size(words) > {n}, {_shifted_bit_sql(bit_template, f'words[{n}]')}, 0)"
        for n in positions
    )


def _shifted_bit_sql(bit_template: str, word: str) -> str:
    return f"shiftleft({bit_template.format(word=word)}, hash({word}))"


def _may_match(percent: int) -> Column:
    """Build the join condition that similar sets ``a`` and ``b`` meet at their first shared word."""
    a_size = F.col("a.size").cast("long")
    b_size = F.col("b.size").cast("long")
    total_size = a_size + b_size
    max_overlap = F.least(a_size - F.col("a.position"), b_size - F.col("b.position"))
    # Each word in the symmetric difference flips one bit in the odd-hash or the even-hash bitmap.
    bits_diff, odd_bits_diff = (
        F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))
        for name in _SET_KEY_COLUMNS[1:]
    )
    min_distance = F.bit_count(odd_bits_diff) + F.bit_count(
        odd_bits_diff.bitwiseXOR(bits_diff)
    )
    return (
        (F.col("a.word") == F.col("b.word"))
        & (min_distance * (100 + percent) <= total_size * (100 - percent))
        & (100 * F.least(a_size, b_size) >= percent * F.greatest(a_size, b_size))
        & (max_overlap * (100 + percent) >= total_size * percent)
    )


def _find_candidates(word_sets: DataFrame, percent: int) -> DataFrame:
    """Return the prefix words on which each set may match another set.

    The semi join stops searching at the first match for each word.
    """
    # Non-nullable columns avoid null checks on every pair.
    non_null_columns = (
        F.coalesce(name, F.lit(0)).alias(name) for name in (*_SET_KEY_COLUMNS, "size")
    )
    prefix_index = word_sets.select(
        *non_null_columns, F.posexplode("prefix").alias("position", "word")
    )
    keys_differ_sql = " OR ".join(f"a.{name} != b.{name}" for name in _SET_KEY_COLUMNS)
    return prefix_index.alias("a").join(
        prefix_index.alias("b"),
        _may_match(percent) & F.expr(keys_differ_sql),
        "left_semi",
    )


def _fetch_candidate_lines(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the location and normalized text of each candidate line.

    A Bloom filter skips most documents without candidates before they are split into lines.
    """
    locations = candidates.select("place").distinct()
    lines = _explode_lines(
        apply_bloom_filter(texts, "doc_key", candidates.select("place.doc_key"))
    )
    candidate_lines = apply_bloom_filter(lines, "place", candidates).join(
        locations, "place", "left_semi"
    )
    return stored(
        candidate_lines.select(
            F.col("place").alias("at"), _normalize_text().alias("spaced")
        ),
        "words",
    )


def _find_earlier_matches(
    candidates: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return ``place`` and ``match`` for each line that is similar to a different, earlier line."""
    word_set_columns = {
        name: F.array_distinct(F.array_remove(F.split(name, " "), ""))
        for name in ("words", "match_words")
    }
    overlap = F.size(F.array_intersect("words", "match_words")).cast("long")
    is_similar = (
        overlap * (100 + percent)
        >= (F.size("words") + F.size("match_words")).cast("long") * percent
    )

    matches = candidates.select("place", F.col("place").alias("match")).limit(0)
    row_number = F.row_number().over(Window.partitionBy("word").orderBy("place"))
    earliest_entries = candidates.withColumn("turn", row_number).filter(
        F.col("turn") <= _SEARCH_DEPTHS[-2] + 2
    )
    earliest_entries = stored(earliest_entries, "heads", dictionary=False)
    for prev_depth, depth in pairwise((0, *_SEARCH_DEPTHS)):
        # A word has unchecked pairs only if at least two of its lines follow those already searched.
        pending_words = earliest_entries.filter(F.col("turn") == prev_depth + 2)
        entries = (
            apply_bloom_filter(candidates, "word", pending_words)
            if prev_depth
            else candidates
        )
        probes = entries.join(matches, "place", "left_anti").alias("a")
        prefix_index = (
            earliest_entries.filter(F.col("turn").between(prev_depth + 1, depth))
            if depth
            else entries
        )
        pairs = probes.join(
            prefix_index.alias("b"), _may_match(percent) & F.expr("b.place < a.place")
        )
        verified_pairs = (
            pairs.selectExpr("a.place", "b.place AS match")
            .distinct()
            .join(texts.toDF("place", "words"), "place")
            .join(texts.toDF("match", "match_words"), "match")
            .withColumns(word_set_columns)
            .withColumn("similar", once(is_similar))
            .filter("similar")
        )
        new_matches = verified_pairs.groupBy("place").agg(F.min("match").alias("match"))
        matches = matches.union(stored(new_matches, "matches"))
    return matches


def _drop_removed_lines(texts: DataFrame) -> DataFrame:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    removed = F.coalesce("removed", F.array())
    return texts.withColumn("lines", once(F.split("text", "\n"))).select(
        "doc_id",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
    )
