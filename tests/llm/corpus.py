"""Small synthetic corpora with edge cases for operator tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "doc_order",
    "words",
    "size",
    "kept",
    "counts",
    "to",
    "score",
    "a.b",
)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, line_words: int = 12) -> str:
    """Generate lines of random words, a few of which occur frequently."""
    syllables = "ka lo mi nu pé ra si tö vu we Za Äb".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows of prose, exact and near duplicates, and null, empty, repetitive and long text."""
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(25)]
    base = generate_text(rng, 120)
    passage = generate_text(rng, 30)
    texts += [
        base,
        base,
        base.replace("ka", "KA"),
        base.replace(" ", " \t"),
        base[:400],
    ]
    texts += [
        replace_random_words(rng, base, edits)
        for edits in (*range(1, 12), *range(1, 12))
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage}\n{generate_text(rng, 9)}" for _ in range(8)
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "\n\n",
        "one",
        "ONE",
        "Ünï",
        "ünï",
        "\0",
        "a\xa0b \x1fc",
    ]
    texts += [
        "é" * 40,
        "xé" + "é" * 40,
        "ha " * 3000,
        "ha " * 30,
        "a" * 9000,
        "😀" * 20,
        "😁" * 20,
    ]
    texts += [
        generate_text(rng, 60_000) + "\n" + base,
        "a line\r\na line\r\n\n\na line\n a line",
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    dup_text = generate_text(rng, 60)
    return [
        *rows,
        (2**40, dup_text),
        (2**40, dup_text),
        (2**41, texts[0]),
        (None, base),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return table(spark, schema, rows).repartition(3).select("*", *extra_columns)


def order_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
