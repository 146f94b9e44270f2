"""Build ``action_line`` and ``doc_line`` pairs for a search engine's bulk API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_text
from tallymill.functions.columns import once, named_struct
from tallymill.functions.platforms import platforms_list
from tallymill.functions.text import replace_line_breaks


def _bulk_action_line(**metadata: object) -> Column:
    return F.to_json(
        named_struct(index=named_struct(**metadata)), {"ignoreNullFields": "true"}
    )


def validate_requests(
    requests: DataFrame, document_id: Column | None = None
) -> DataFrame:
    """Add bulk lines, and a ``reason`` if the index is missing or ``doc`` isn't a JSON object."""
    index_name = F.col("index_name")
    reason = F.when(index_name.isNull() | (index_name == ""), "missing_index").when(
        ~json_text.is_object("doc"), "not_a_json_object"
    )
    return requests.withColumn("reason", once(reason)).withColumns(
        {
            "action_line": _bulk_action_line(
                _index=index_name, _type=F.col("doc_type"), _id=document_id
            ),
            "doc_line": replace_line_breaks("doc"),
        }
    )


def build_catalog_documents(
    catalog: DataFrame, index_name: str = "titles"
) -> DataFrame:
    """Build the bulk action and document lines for each merged title."""
    document = F.struct(
        "title_key",
        "show_id",
        "show_type",
        "title",
        "release_year",
        platforms_list().alias("platforms"),
    )
    return catalog.select(
        "title_key",
        _bulk_action_line(_index=index_name).alias("action_line"),
        F.to_json(document).alias("doc_line"),
    )
