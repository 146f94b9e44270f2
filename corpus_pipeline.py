"""Corpus pipeline from raw documents to token shards: filter, dedupe, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark``
tables. Each stage's output is written to Parquet and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import quality
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.mixing import mix_documents
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.queries import SOURCE_WEIGHTS, export_tokens
from tallymill.scratch import stored
from tallymill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the minimum thresholds or match a rule learned from the labels."""
    return quality.drop_low_quality(
        docs, quality.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each document's position in them."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
