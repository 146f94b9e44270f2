"""Parse external CSV files into numbered records in parallel across input splits.

Quoted fields can contain line breaks, so whether a line starts a record depends on earlier lines,
and whether its quote is closed depends on later ones. Each line is therefore encoded as a
one-letter token describing its effect both inside and outside a quoted field. These tokens give
each block's exit state for both possible entry states. A window pass over the per-block
transitions then resolves the actual entry state of every block.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions import csv_text
from tallymill.functions.columns import once
from tallymill.functions.windows import running_total
from tallymill.schemas import ROW_ORDER
from tallymill.scratch import stored
from tallymill.sources import folders

_BLOCK_KEYS = ["file_name", "split", "block"]
_LINES_PER_BLOCK = 4096

# Inside a quoted field, a line continues the field (a, or e if empty), closes the record (c) or
# makes it malformed (b). Uppercase means it would leave a quote open as a record's first line.
_RECORD_PATTERN = "[ABC][aAe]*+[cC]|."
_OPENER, _BREAKER, _EMPTY = "B", "b", "e"


def scan_records(
    spark: SparkSession, path: str, block_lines: int = _LINES_PER_BLOCK
) -> DataFrame:
    """Read a file or directory as ``row_ord``, ``file_name``, ``record_number``, ``csv_text``.

    Records end at LF, CRLF or CR outside quoted fields, and empty records are skipped. Each file's
    header is record 0, and ``row_ord`` is a global index across files in name order. If a quoted
    field is unterminated or has trailing text, only the record's first line is emitted and parsing
    resumes on the next, so every line belongs to exactly one record. A missing path is an error.
    """
    blocks = stored(_read_line_blocks(spark, path, block_lines), "lines")
    fragments = _pieces(
        blocks.join(stored(_compute_block_contexts(blocks), "blocks"), _BLOCK_KEYS)
    )
    record_keys = [ROW_ORDER, "file_name", "record_number"]
    parts = F.sort_array(F.collect_list(F.struct("split", "block", "text")))
    reassembled = (
        fragments.filter("is_part")
        .groupBy(*record_keys)
        .agg(F.array_join(parts.text, ""))
    )
    records = (
        fragments.filter("NOT is_part").select(*record_keys, "text").union(reassembled)
    )
    return records.select(
        *record_keys, F.rtrim("text", F.lit("\r\n")).alias("csv_text")
    )


def _read_line_blocks(spark: SparkSession, path: str, block_lines: int) -> DataFrame:
    """Read blocks of consecutive ``lines``, including terminators, with tokens in ``kinds``."""
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    line = F.col("line")
    terminated = F.concat("value", F.lit("\n"))
    split_on_cr = F.when(
        terminated.contains("\r"), F.split(terminated, "(?<=\r)(?!\n)")
    )
    lines = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.explode(F.coalesce(split_on_cr, F.array(terminated))).alias("line"),
    ).withColumn("counter", F.monotonically_increasing_id())

    stripped_line = F.rtrim(line, F.lit("\r\n"))
    continuation = F.concat(F.lit('"'), stripped_line)
    in_quotes_token = (
        F.when(csv_text.has_valid_quoting(continuation), "c")
        .when(csv_text.is_incomplete_record(continuation), "a")
        .otherwise(_BREAKER)
    )
    token = (
        F.when(
            ~line.contains('"'),
            F.when(line.isin("\n", "\r", "\r\n"), _EMPTY).otherwise("a"),
        )
        .when(csv_text.is_incomplete_record(stripped_line), F.upper(in_quotes_token))
        .otherwise(in_quotes_token)
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("counter", "line", token.alias("kind")))
    )
    block_id = F.call_function("div", F.col("counter"), F.lit(block_lines)).alias(
        "block"
    )
    return (
        lines.groupBy("file", "split", block_id)
        .agg(
            sorted_lines.line.alias("lines"),
            F.array_join(sorted_lines.kind, "").alias("kinds"),
        )
        .withColumn("file_name", folders.get_relative_path(spark, path, F.col("file")))
        .drop("file")
    )


def _split_block_records(in_quotes: Column) -> Column:
    """Split a block's tokens into records, adding an entry-state prefix and a lookahead token."""
    prefix = F.when(in_quotes, _OPENER).otherwise(_EMPTY)
    return F.regexp_extract_all(
        F.concat(prefix, "kinds", "ahead"), F.lit(_RECORD_PATTERN), 0
    )


def _compute_block_contexts(blocks: DataFrame) -> DataFrame:
    """Compute the context needed to parse each block independently.

    This is the next token that closes or invalidates a record (``ahead``), whether the block starts
    mid-record (``inside``), and the counts of preceding records in its file and in earlier files.
    """
    file_window = Window.partitionBy("file_name")
    forward = file_window.orderBy("split", "block")
    backward = file_window.orderBy(F.desc("split"), F.desc("block"))

    def last_non_null(value: Column, window: WindowSpec) -> Column:
        return F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def ends_in_quotes(in_quotes: Column) -> Column:
        return (F.length(F.element_at(_split_block_records(in_quotes), -1)) > 1).cast(
            "int"
        )

    terminator = F.regexp_substr("kinds", F.lit("[bcBC]"))
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flips = F.col("flips")
    # A block's exit state is either constant, equal to its entry state, or the inverse of it.
    base_state = last_non_null(
        F.when(from_outside == from_inside, from_outside + flips), forward
    )
    # The first match includes the prefix token, and the last may be just the lookahead token.
    num_matches = F.size(F.array_remove(_split_block_records(F.col("inside")), _EMPTY))
    num_starts = (
        num_matches - F.col("inside").cast("int") - 1 + ends_in_quotes(F.col("inside"))
    )
    contexts = (
        blocks.withColumn(
            "ahead", F.coalesce(last_non_null(terminator, backward), F.lit(_BREAKER))
        )
        .withColumn("from_outside", ends_in_quotes(F.lit(False)))
        .withColumn("from_inside", ends_in_quotes(F.lit(True)))
        .withColumn(
            "flips",
            running_total((from_outside > from_inside).cast("int"), forward, lag=1),
        )
        .withColumn("inside", (F.coalesce(base_state, F.lit(0)) + flips) % 2 == 1)
        .withColumn("begun", num_starts)
        .withColumn("in_file", running_total("begun", forward, lag=1))
    )
    record_counts = contexts.groupBy("file_name").agg(F.sum("begun").alias("begun"))
    offset = running_total("begun", Window.orderBy("file_name"), lag=1).alias(
        "in_earlier_files"
    )
    block_positions = contexts.select(*_BLOCK_KEYS, "ahead", "inside", "in_file")
    return block_positions.join(record_counts.select("file_name", offset), "file_name")


def _pieces(blocks: DataFrame) -> DataFrame:
    """Explode blocks into record fragments, setting ``is_part`` if a record may span blocks."""

    def mask_continuations(record: Column) -> Column:
        return F.rpad(F.substring(record, 1, 1), F.length(record), "-")

    roles = F.col("roles")
    num_lines = F.size("lines")
    start = F.col("start")
    line_numbers = F.sequence(F.lit(1), num_lines)
    starts = F.filter(
        line_numbers, lambda n: (roles[n] != _EMPTY) & ((n == 1) | (roles[n] != "-"))
    )
    ends = F.filter(
        line_numbers,
        lambda n: (roles[n] != _EMPTY) & ((n == num_lines) | (roles[n + 1] != "-")),
    )
    tokens = F.array_join(
        F.transform(_split_block_records(F.col("inside")), mask_continuations), ""
    )
    record_number = F.col("in_file") + F.col("turn") - F.col("inside").cast("int")
    return (
        blocks.withColumn("roles", once(F.split(tokens, "")))
        .withColumn(
            "spans", once(F.arrays_zip(starts.alias("start"), ends.alias("end")))
        )
        .select("*", F.posexplode("spans").alias("turn", "span"))
        .select("*", "span.*")
        .select(
            *_BLOCK_KEYS,
            (F.col("in_earlier_files") + record_number).alias(ROW_ORDER),
            record_number.alias("record_number"),
            F.array_join(F.slice("lines", start, F.col("end") - start + 1), "").alias(
                "text"
            ),
            (((start == 1) & F.col("inside")) | (F.col("end") == num_lines)).alias(
                "is_part"
            ),
        )
    )
