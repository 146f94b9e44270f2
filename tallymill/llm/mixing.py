"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget. Its documents are ordered by a seeded hash, and the mix takes as
many full epochs as fit, then takes documents in that order until the budget is reached.
Offsets come from a distributed prefix sum, so no source is ever sorted in a single task, and
neither documents nor sources are collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.common.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    deduplicate_documents,
)
from tallymill.llm.common.tables import with_prefix_sum
from tallymill.llm.common.texts import NOT_SPACE, SPACE
from tallymill.operators.lookup import Lookup
from tallymill.scratch import stored

# Integer weights by source name, or a sequence that is cycled over the sources in code point order.
Weights = Mapping[str | None, int] | Sequence[int]

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    percent: int = 100,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each row.

    ``size`` is the word count, splitting on ASCII whitespace. The total budget is ``percent`` of
    all words, allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight. ``taken`` is the
    number of words sampled from the document, including repeats, and sums to the source's target
    rounded to an integer.

    A null text has size 0. A null source is a separate source that sorts last, and a source
    missing from a weight mapping has weight 0. Duplicate rows and rows with a null id are counted
    like any other. The result depends on the rows and the seed, but not on partitioning.
    """
    plan = _build_plan(documents, weights, percent, max_epochs, seed)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    percent: int = 100,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, with one copy per epoch.

    If a source's budget ends within a document, that document's last copy is truncated, and
    ``n_chars`` is updated if the column exists. Rows with the same id, text and source are
    treated as interchangeable.
    """
    allocations = (
        _build_plan(documents, weights, percent, max_epochs, seed)
        .filter(F.col("taken") > 0)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    )
    distinct_docs = deduplicate_documents(
        documents.select(F.struct("*").alias("row"), *build_identity_columns("source"))
    )
    words_left = F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias(
        "words_left"
    )
    copies = distinct_docs.join(
        allocations.hint("merge"), list(IDENTITY_COLUMNS)
    ).select("row", "size", words_left)

    word_segments = F.split("row.text", f"(?<={NOT_SPACE})(?={SPACE})")
    truncated_text = F.array_join(
        F.slice(word_segments, 1, F.col("words_left").cast("int")), ""
    )
    truncated_row = F.col("row").withField("text", truncated_text)
    if length_type := dict(documents.dtypes).get("n_chars"):
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(length_type)
        )
    row = F.when(F.col("words_left") < F.col("size"), truncated_row).otherwise(
        F.col("row")
    )
    return copies.select(F.inline(F.array(row)))


def _build_plan(
    documents: DataFrame, weights: Weights, percent: int, max_epochs: int, seed: int
) -> DataFrame:
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"{NOT_SPACE}+")), F.lit(0)
    ).cast("long")
    # Use a non-null grouping key that sorts the null source last.
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    doc_sizes = documents.select(
        "doc_id",
        "source",
        source_key.alias("group"),
        word_count.alias("size"),
        *build_identity_columns("source"),
    )
    doc_sizes = stored(
        doc_sizes.withColumn("lot", F.xxhash64("doc_key", F.lit(seed))), "sizes"
    )
    sources = doc_sizes.groupBy("group", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = with_prefix_sum(
        _with_weights(sources, weights), ["group"], "source_size", "source_start"
    )
    targets = _with_targets(stored(sources, "sources"), percent, max_epochs).drop(
        "source"
    )

    doc_offsets = with_prefix_sum(
        doc_sizes, ["group", "lot", "doc_order"], "size", "start"
    )
    doc_offsets = Lookup.of(targets, ["group"], "documents").attach(
        doc_offsets, spread_by="lot"
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_budget = budget % epoch_size - (F.col("start") - F.col("source_start"))
    partial_epoch_words = F.greatest(F.least(remaining_budget, "size"), F.lit(0))
    return doc_offsets.withColumn(
        "taken",
        F.call_function("div", budget, epoch_size) * F.col("size")
        + partial_epoch_words,
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        isinstance(weight, int) and weight >= 0 for weight in values
    ):
        raise ValueError("Weights must be whole numbers, none of them negative")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0)))
    ranked = with_prefix_sum(
        sources.withColumn("one", F.lit(1)), ["group"], "one", "rank"
    )
    weight = F.lit(values)[F.col("rank") % len(values)]
    return ranked.withColumn("weight", weight).drop("one", "rank")


def _with_targets(sources: DataFrame, percent: int, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing until no source exceeds its cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    is_capped, prev_n_capped = F.lit(False), None
    while True:
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        # Each unit of uncapped weight gets ``numerator / denominator`` words.
        numerator = F.lit(
            str((total_words or 0) * percent - 100 * (capped_words or 0))
        ).cast(_INTEGER_DECIMAL_TYPE)
        denominator = F.lit(100 * (uncapped_weight or 1)).cast(_INTEGER_DECIMAL_TYPE)
        if n_capped == prev_n_capped:
            allocation = (numerator * weight).cast("double") / denominator.cast(
                "double"
            )
            return sources.withColumn(
                "target", F.when(is_capped, cap.cast("double")).otherwise(allocation)
            )
        is_capped = is_capped | (numerator * weight > denominator * cap)
        prev_n_capped = n_capped
