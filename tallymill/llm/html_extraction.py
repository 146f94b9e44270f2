"""Extract the main text of web pages using per-host template voting.

Pages on a site share templates. Each page votes for the normalised tag-and-class path of its
highest-scoring container, and Spark aggregates the votes per host. A second pass extracts the text
under the host's top-ranked path. This finds a short article even next to a longer teaser or thread.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import once
from tallymill.llm.html_outline import Element, Outline, parse_outline
from tallymill.operators.lookup import Lookup
from tallymill.session import ship_package_to_workers

# Applied once per enclosing boilerplate element, so boilerplate text is only a last resort.
_BOILERPLATE_WEIGHT = 0.01
# Fraction of a nested container's score that propagates to its parent.
_NESTED_WEIGHT = 0.7
_ARTICLE_BONUS = 3.0


def extract_main_text(
    pages: DataFrame, templates_per_host: int = 4, min_votes: int = 2
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and extraction ``path``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line. Text is never truncated.

    Each page uses its host's highest-ranked path (see ``rank_host_paths``) that yields text. It
    falls back to its own best container if none does, or if its URL is null or has no host.
    Null or empty HTML yields empty text. Duplicate rows each vote and each produce an output row.
    """
    host_paths_df = rank_host_paths(pages, templates_per_host, min_votes)
    keyed_pages_df = pages.select(
        "page_id", "url", "html", _extract_host().alias("host")
    )
    joined_df = Lookup.of(host_paths_df, ["host"], "pages").attach(
        keyed_pages_df, spread_by="html", how="left"
    )
    extract_udf = F.arrow_udf(_extract_batch, "text string, path string")
    return joined_df.select(
        "page_id", "url", extract_udf("html", "paths").alias("main")
    ).select(
        "page_id",
        "url",
        "main.text",
        F.length("main.text").cast("long").alias("n_chars"),
        "main.path",
    )


def rank_host_paths(
    pages: DataFrame, templates_per_host: int = 4, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with its number of ``pages`` and its top ``paths`` (hashes), best first.

    At most ``templates_per_host`` paths are kept per host, each with at least ``min_votes`` votes.
    Ties are broken by ascending hash.
    """
    ship_package_to_workers(pages.sparkSession)
    best_path = once(F.arrow_udf(_vote_for_paths, "long")("html"))
    votes_df = pages.filter(_extract_host().isNotNull()).select(
        _extract_host().alias("host"), best_path.alias("path")
    )
    vote_counts_df = votes_df.groupBy("host", "path").agg(F.count("*").alias("votes"))
    valid_votes = F.when(F.col("path").isNotNull(), F.col("votes")).otherwise(0)
    path_rank = F.row_number().over(
        Window.partitionBy("host").orderBy(valid_votes.desc(), "path")
    )
    top_paths_df = (
        vote_counts_df.withColumn("place", path_rank)
        .filter(F.col("place") <= templates_per_host)
        .filter(valid_votes >= min_votes)
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path"))).path.alias("paths")
        )
    )
    return (
        vote_counts_df.groupBy("host")
        .agg(F.sum("votes").alias("pages"))
        .join(top_paths_df, "host", "left")
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
    return F.nullif(F.lower(F.regexp_extract("url", host_pattern, 1)), F.lit(""))


def _vote_for_paths(pages: pa.Array) -> pa.Array:
    best_containers = (
        _find_best_container(parse_outline(page.as_py())) for page in pages
    )
    return pa.array(
        [container and container.path for container in best_containers], pa.int64()
    )


def _extract_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    results = [
        _extract_page_text(page.as_py(), paths.as_py() or ())
        for page, paths in zip(pages, winners)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))


def _extract_page_text(
    html: str | None, winners: Sequence[int]
) -> tuple[str, str | None]:
    outline = parse_outline(html)
    page_best = _find_best_container(outline)
    for path in [*winners, page_best and page_best.path]:
        matches = [
            container for container in outline.containers if container.path == path
        ]
        # A top path from another template may only match a layout wrapper around this article.
        if (
            page_best
            and page_best.suggests_article
            and any(_is_layout_wrapper(outer, page_best) for outer in matches)
        ):
            continue
        # Unless the matches look like parts of an article, keep only the one with the most prose.
        if matches and not matches[0].suggests_article:
            matches = [max(matches, key=partial(_count_prose_chars, outline))]
        if texts := [
            text
            for container in matches
            for text in _extract_block_texts(outline, container)
        ]:
            return "\n\n".join(texts), matches[0].readable_path()
    return "", None


def _is_layout_wrapper(outer: Element, inner: Element) -> bool:
    encloses = (
        outer.first_block <= inner.first_block and inner.end_block <= outer.end_block
    )
    return encloses and not outer.suggests_article


def _count_prose_chars(outline: Outline, container: Element) -> int:
    blocks = outline.blocks[container.first_block : container.end_block]
    return sum(
        len(block.text) - block.link_chars for block in blocks if not block.clutter
    )


def _extract_block_texts(outline: Outline, container: Element) -> list[str]:
    """Return the container's block texts, skipping boilerplate and link-heavy nested containers."""
    blocks = outline.blocks[container.first_block : container.end_block]
    blocks = [block for block in blocks if block.clutter <= container.clutter]
    net_prose_chars = Counter()
    for block in blocks:
        net_prose_chars[block.container] += len(block.text) - 2 * block.link_chars
    return [
        block.text
        for block in blocks
        if block.container is container or net_prose_chars[block.container] >= 0
    ]


def _find_best_container(outline: Outline) -> Element | None:
    """Return the container with the most non-link, non-boilerplate text, discounted by depth."""
    scores = Counter()
    for block in outline.blocks:
        prose_chars = len(block.text) - block.link_chars
        scores[block.container] += (
            prose_chars + 0.01
        ) * _BOILERPLATE_WEIGHT**block.clutter
    content_containers = {
        block.container for block in outline.blocks if not block.clutter
    }
    for child in reversed(outline.containers[1:]):
        scores[child.container] += _NESTED_WEIGHT * scores[child]
        if child in content_containers:
            content_containers.add(child.container)

    def score_container(container: Element) -> float:
        # A container inside boilerplate is only eligible if its markup suggests an article.
        if container in content_containers or (
            container.clutter and container.suggests_article
        ):
            return scores[container] * (
                _ARTICLE_BONUS if container.suggests_article else 1
            )
        return 0

    best = max(outline.containers, key=score_container)
    return _expand_to_headline(outline, best) if score_container(best) else None


def _expand_to_headline(outline: Outline, body: Element) -> Element:
    """Expand ``body`` to its enclosing article, if any, to include the headline and lead."""
    heading_containers = {
        block.container
        for block in outline.blocks[: body.first_block]
        if block.is_heading
    }
    ancestor = body
    while ancestor and ancestor.clutter == body.clutter:
        if ancestor.tag == "article" or (
            ancestor.suggests_article and ancestor in heading_containers
        ):
            return ancestor
        ancestor = ancestor.container
    return body
