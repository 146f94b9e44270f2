"""Validate and flatten summary documents stored as ``(report_id, report_json)`` rows.

Fields vary between documents, so they are parsed as variants. Each document is processed within
its own row; only inferring the wide-format columns requires a shuffle. Text that isn't a JSON
object fails validation and produces no rows in the other operations.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallymill.functions import json_text
from tallymill.functions.columns import once, quoted, named_struct
from tallymill.operators.quality import FAIL, PASS
from tallymill.schemas import SUMMARY_SECTIONS
from tallymill.scratch import materialize_with_metrics

# Values are declared as variants so that a value of the wrong JSON type isn't silently cast.
_TREND_SCHEMA = """struct<
    processing_date: variant,
    cohort_analysis: struct<total_cohorts: variant>,
    trend_analysis: map<
        string, struct<recent_growth_rate: variant, trend_direction: variant, volatility: variant>
    >
>"""
_METADATA_FIELD = "export_metadata"
_METADATA_SCHEMA = f"""{_METADATA_FIELD} struct<
    report_id: bigint, exported_at: string, export_format: string, job_id: string, run_id: string
>"""
_LEVELS_PER_PASS = 4

UNKNOWN_RUN = "unknown"
LONG_SCHEMA = (
    "report_id bigint, category string, metric string, value_kind string, value string"
)
# ID column of the wide format. The underscore avoids a collision with a field named report_id.
WIDE_ID_COLUMN = "_report_id"


def _parse_report_json(reports: DataFrame) -> Column:
    return json_text.parse_json(reports.sparkSession, "report_json")


def _with_members(reports: DataFrame) -> DataFrame:
    members = json_text.members(_parse_report_json(reports))
    return reports.withColumn("members", once(members)).filter(
        F.col("members").isNotNull()
    )


def extract_trend_history(reports: DataFrame) -> DataFrame:
    """Return one typed row per report and trend metric. Values of the wrong JSON type are null."""
    typed_doc = F.try_variant_get(_parse_report_json(reports), "$", _TREND_SCHEMA)
    metrics_df = reports.withColumn("doc", once(typed_doc)).select(
        "report_id",
        F.explode("doc.trend_analysis").alias("metric", "trend"),
        json_text.as_string(F.col("doc.processing_date")).alias("processing_date"),
        json_text.as_integer(F.col("doc.cohort_analysis.total_cohorts")).alias(
            "total_cohorts"
        ),
    )
    return metrics_df.withColumns(
        {
            "metric": json_text.strip_markers(F.col("metric")),
            "recent_growth_rate": json_text.as_number(
                F.col("trend.recent_growth_rate")
            ),
            "trend_direction": json_text.as_string(F.col("trend.trend_direction")),
            "volatility": json_text.as_number(F.col("trend.volatility")),
        }
    ).drop("trend")


def find_missing_sections(
    json_col: Column, sections: Sequence[str] = SUMMARY_SECTIONS
) -> Column:
    """Return the sections missing from the top-level keys, or all if not a JSON object."""
    top_level_keys = F.when(json_text.is_object(json_col), F.json_object_keys(json_col))
    return F.array_except(F.lit(list(sections)), F.coalesce(top_level_keys, F.array()))


def check_sections(
    reports: DataFrame, sections: Sequence[str] = SUMMARY_SECTIONS
) -> DataFrame:
    """Return one existence check per report and section. Null or empty sections still pass."""
    is_missing = F.array_contains("absent", F.col("section"))
    message_suffix = F.when(is_missing, " data missing").otherwise(" data found")
    return (
        reports.withColumn(
            "absent", find_missing_sections(F.col("report_json"), sections)
        )
        .withColumn("section", F.explode(F.lit(list(sections))))
        .select(
            "report_id",
            F.concat("section", F.lit("_exists")).alias("check_name"),
            F.when(is_missing, FAIL).otherwise(PASS).alias("status"),
            F.concat("section", message_suffix).alias("message"),
            (F.size("absent") == 0).alias("validation_passed"),
        )
    )


def long_form(reports: DataFrame) -> DataFrame:
    """Flatten one level into ``(category, metric, value_kind, value)``.

    Top-level fields that aren't objects get the category ``general``. Values other than strings
    and nulls are serialized as JSON.
    """
    nested_members = F.col("inner")
    entries_df = (
        _with_members(reports)
        .select("report_id", F.explode("members").alias("name", "member"))
        .withColumn("inner", json_text.members("member"))
        .select(
            "report_id",
            F.when(nested_members.isNull(), "general")
            .otherwise(F.col("name"))
            .alias("category"),
            F.explode(F.coalesce(nested_members, F.create_map("name", "member"))).alias(
                "metric", "value"
            ),
        )
    )
    return entries_df.select(
        "report_id",
        *(
            json_text.strip_markers(F.col(name)).alias(name)
            for name in ("category", "metric")
        ),
        json_text.kind("value").alias("value_kind"),
        json_text.as_text("value").alias("value"),
    )


def _flatten_one_level(nodes: Column) -> Column:
    """Replace each object-valued ``(path, value)`` node with its children. Paths are JSON Pointers."""

    def build_child_node(parent: Column, member: Column) -> Column:
        key = json_text.strip_markers(member["key"])
        escaped_key = F.replace(
            F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )
        return named_struct(
            path=F.concat(parent["path"], F.lit("/"), escaped_key),
            value=member["value"],
        )

    def expand_node(node: Column) -> Column:
        members = F.map_entries(json_text.members(node["value"]))
        return F.coalesce(
            F.transform(members, lambda member: build_child_node(node, member)),
            F.array(node),
        )

    return F.flatten(F.transform(nodes, expand_node))


def _extract_leaf_nodes(reports: DataFrame) -> DataFrame:
    """Return each report's non-object values, at any depth, as a ``nodes`` array."""
    nodes_df = (
        reports.withColumn("doc", once(_parse_report_json(reports)))
        .filter(json_text.members("doc").isNotNull())
        .select(
            "report_id",
            F.array(named_struct(path="", value=F.col("doc"))).alias("nodes"),
        )
    )
    flattened_nodes = F.col("nodes")
    for _ in range(_LEVELS_PER_PASS):
        flattened_nodes = _flatten_one_level(flattened_nodes)
    has_objects = F.exists(
        "nodes", lambda node: json_text.members(node["value"]).isNotNull()
    )
    while True:
        nodes_df, metrics = materialize_with_metrics(
            nodes_df.withColumn("nodes", flattened_nodes),
            unfinished=F.count_if(has_objects),
        )
        if not metrics["unfinished"]:
            return nodes_df


def _generate_column_names(paths: Iterable[str]) -> Iterator[str]:
    """Yield a column name for each path by joining its segments with ``_``.

    Case-insensitive collisions get the suffix ``~2``, ``~3`` and so on.
    """
    used_names = {WIDE_ID_COLUMN}
    for path in paths:
        base_name = path[1:].replace("/", "_").replace("~1", "/").replace("~0", "~")
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}~{suffix}"
        used_names.add(name.lower())
        yield name


def wide_form(reports: DataFrame) -> DataFrame:
    """Flatten to one row per report and one column per leaf path found in any report.

    Column names are the path segments joined with ``_``; colliding names get a numeric suffix so
    no value is lost. Columns whose non-null values are all numeric are doubles, and the rest are
    strings. Only the paths and types that define the schema are collected to the driver.
    """
    leaves_df = _extract_leaf_nodes(reports)
    is_numeric = json_text.is_number(F.col("value")) | F.is_variant_null("value")
    path_types_df = (
        leaves_df.select(F.inline("nodes")).groupBy("path").agg(F.bool_and(is_numeric))
    )
    is_numeric_by_path = dict(sorted(path_types_df.collect()))

    types = (
        DoubleType() if all_numeric else StringType()
        for all_numeric in is_numeric_by_path.values()
    )
    output_schema = StructType(
        list(map(StructField, _generate_column_names(is_numeric_by_path), types))
    )
    string_schema = StructType(
        [StructField(path, StringType()) for path in is_numeric_by_path]
    )
    leaf_map = F.transform_values(
        F.map_from_entries("nodes"), lambda _, leaf: json_text.as_text(leaf)
    )
    # Parsing a flat JSON object resolves columns by hash; each map lookup would be a linear scan.
    row = F.from_json(F.to_json(leaf_map), string_schema).cast(output_schema)
    return leaves_df.select(
        F.col("report_id").alias(WIDE_ID_COLUMN), F.inline(F.array(row))
    )


def wide_cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot the non-null cells of the wide format into ``number_value`` or ``text_value``."""

    def unpivot_by_type(data_type: str, value_col: str) -> DataFrame:
        names = [name for name, dtype in wide_df.dtypes[1:] if dtype == data_type]
        values = F.array(*map(quoted, names)).cast(f"array<{data_type}>")
        cells_df = wide_df.select(
            WIDE_ID_COLUMN, F.posexplode(values).alias("place", value_col)
        )
        return cells_df.filter(F.col(value_col).isNotNull()).select(
            F.col(WIDE_ID_COLUMN).alias("report_id"),
            F.get(F.lit(names).cast("array<string>"), "place").alias("column_name"),
            value_col,
        )

    numeric_df = unpivot_by_type("double", "number_value")
    string_df = unpivot_by_type("string", "text_value")
    return numeric_df.unionByName(string_df, allowMissingColumns=True)


def stamped(reports: DataFrame, exported_at: datetime, job_id: str) -> DataFrame:
    """Serialize each report as a single-line JSON ``document`` with new ``export_metadata``.

    The run ID is the report's ``run_label``, or ``unknown`` if that is null.
    """
    metadata = named_struct(
        report_id=F.col("report_id"),
        exported_at=exported_at.isoformat(),
        export_format="json",
        job_id=job_id,
        run_id=F.coalesce("run_label", F.lit(UNKNOWN_RUN)),
    )
    members = F.map_concat(
        F.map_filter("members", lambda name, _: name != _METADATA_FIELD),
        F.create_map(F.lit(_METADATA_FIELD), F.to_variant_object(metadata)),
    )
    document = json_text.as_json(F.to_variant_object(members))
    return _with_members(reports).select(document.alias("document"))


def parse_export_metadata(lines_df: DataFrame) -> DataFrame:
    """Parse the metadata of each exported line (``value``), keeping the line as ``exported_json``."""
    metadata = F.from_json("value", _METADATA_SCHEMA)[_METADATA_FIELD]
    return lines_df.select(
        F.inline(F.array(metadata)), F.col("value").alias("exported_json")
    )
