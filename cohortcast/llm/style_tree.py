"""Main text extraction from web pages using a site style tree.

A host's pages are merged into one tree, in which elements at the same position share a node. Anything a
site repeats is template and anything that varies is content, so each node gets two scores from 0 to 1:

* *presentation*: the entropy of its children's layouts;
* *content*: one minus the mean entropy, across pages, of its text blocks, links and images.

A node's *importance* is high if either score is. That alone would keep a slot that rotates through many ads,
so the *composite* importance also accounts for how much unique text a node contributes: a node with a twentieth
of the site's maximum has its importance raised to the twentieth power. A lead paragraph that never repeats is
not penalized, while a slot that occasionally repeats scores close to zero.

A container is removed from a page when none of its nodes is close to the page's highest composite importance,
and low-importance text is removed from the remaining containers. The tree is applied to the whole page first,
regardless of markup. Entropy cannot detect boilerplate that differs on every page, such as reader comments, and
is unreliable on hosts with few pages, so the remaining text is then filtered using the page's own markup.

Each page is parsed once into a materialized table of ``outlines``. Merging groups their hashes by node, with
partial aggregation before the shuffle, so a large host does not cause skew.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortcast.llm.columns import unique_column_name
from cohortcast.llm.outlines import (
    CONTENT,
    ROOT_STYLE,
    PageText,
    TextNode,
    outline,
    iter_page_texts,
)
from cohortcast.llm.texts import to_valid_utf8
from cohortcast.operators.skew import join_salted, prepare_for_skew_join
from cohortcast.sources.scratch import materialize, materialize_with_metrics

# Maximum number of repeated nodes to send to each task, at 24 bytes each. Larger trees use a join instead.
MAX_BROADCAST_NODES = 500_000
# Minimum number of distinct pages needed to treat repetition as evidence of a template.
MIN_PAGES = 4

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "removed": pa.int64()})


class _NodeScore(NamedTuple):
    """A node's scores in the style tree. The defaults apply to missing nodes, which have never repeated."""

    importance: float = 1.0
    composite: float = 1.0


def _parse_page_outlines(
    pages: DataFrame, url: str, html: str, **passthrough: Column
) -> DataFrame:
    """Return the ``passthrough`` columns, followed by each page's ``host`` and outline fields."""
    host = F.regexp_extract(F.lower(to_valid_utf8(url)), _HOST_PATTERN, 1)
    columns = passthrough | {
        "host": host,
        "outline": outline(host, to_valid_utf8(html)),
    }
    return pages.select(
        *(column.alias(name) for name, column in columns.items())
    ).select(*passthrough, "host", "outline.*")


def build_site_style_trees(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``pages``, ``presentation``, ``content``, ``importance`` and ``composite`` per ``host`` and ``node``.

    Duplicate and near-duplicate pages count once. A host needs ``MIN_PAGES`` distinct pages to get a tree,
    and pages without a host are excluded. Entropies are normalized by the entropy of the host's pages.
    """
    return _merge_outlines(_parse_page_outlines(pages, url, html))


def _merge_outlines(outlines_df: DataFrame) -> DataFrame:
    deduped_df = (
        outlines_df.where("host != ''")
        .groupBy("host", "signature")
        .agg(F.min("traits").alias("traits"))
    )
    is_content = F.col("role") == CONTENT
    frequency = F.col("count")
    nodes_df = materialize(
        deduped_df.select("host", F.inline("traits"))
        .groupBy("host", "node", "role", "value")
        .agg(F.count("*").alias("count"), F.max("characters").alias("characters"))
        .groupBy("host", "node")
        .agg(
            F.bool_or(F.col("role") == ROOT_STYLE).alias("root"),
            F.sum(F.when(~is_content, frequency)).alias("pages"),
            F.sum(F.when(~is_content, frequency * F.ln(frequency))).alias("sameness"),
            # An item that appears once on each of n pages has entropy ln n.
            F.avg(F.when(is_content, F.ln(frequency))).alias("spread"),
            F.sum("characters").alias("new_text"),
        )
    )
    page_count = F.max(F.when(F.col("root"), F.col("pages")))
    sites_df = nodes_df.groupBy("host").agg(
        F.ln(page_count).alias("scale"),
        (F.max("new_text") / page_count).alias("richest"),
    )
    presentation = (F.ln("pages") - F.col("sameness") / F.col("pages")) / F.col("scale")
    content = 1 - F.coalesce(F.col("spread") / F.col("scale"), F.lit(1))
    importance = F.round(1 - (1 - presentation) * (1 - content), 6)
    size_penalty = F.greatest(
        F.col("richest") * F.col("pages") / F.greatest("new_text", F.lit(1)), F.lit(1)
    )
    composite = F.pow(importance, size_penalty)
    scores = {
        "presentation": presentation,
        "content": content,
        "importance": importance,
        "composite": composite,
    }
    rounded_scores = (F.round(score, 6).alias(name) for name, score in scores.items())
    eligible_sites_df = prepare_for_skew_join(
        sites_df.where(f"round(exp(scale)) >= {MIN_PAGES}")
    )
    return nodes_df.join(eligible_sites_df, "host").select(
        "host", "node", "pages", *rounded_scores
    )


def _non_link_weight(node: TextNode) -> float:
    """Return a weight that penalizes link density: link-heavy text is navigation, however much it varies."""
    return min(1, 2 - 2 * node.linked / node.characters)


def _select_important_nodes(
    importance: Mapping[TextNode, float], min_ratio: float
) -> set[TextNode]:
    weighted_scores = {
        node: score * _non_link_weight(node) for node, score in importance.items()
    }
    threshold = min_ratio * max(weighted_scores.values(), default=0)
    return {node for node, score in weighted_scores.items() if score >= threshold}


def _find_template_nodes(
    page: PageText, tree: Mapping[int, _NodeScore], min_ratio: float
) -> set[TextNode]:
    """Return the repeated nodes that have low importance or belong to a low-importance container."""
    scores = {node: tree.get(node.key, _NodeScore()) for node in page.nodes}
    important_nodes = _select_important_nodes(
        {node: score.importance for node, score in scores.items()}, min_ratio
    )
    important_boxes = {
        node.box
        for node in _select_important_nodes(
            {node: scores[node].composite for node in important_nodes}, min_ratio
        )
    }
    # Headlines are naturally short, so they are exempt from the composite importance check.
    headlines = {block.node for block in page.blocks if block.headline}
    content_nodes = {
        node
        for node in important_nodes
        if node in headlines or node.box in important_boxes
    }
    return {node for node in scores if node.key in tree and node not in content_nodes}


def _extract_page_text(
    page: PageText, tree: Mapping[int, _NodeScore], min_ratio: float, trust_markup: bool
) -> tuple[str, int]:
    """Return the joined text of the retained blocks and the number of characters removed as template."""
    template_nodes = _find_template_nodes(page, tree, min_ratio)
    main_nodes = (node for node in page.nodes if node.main and not node.furniture)
    article_nodes = dict.fromkeys(main_nodes if trust_markup else ())
    if article_nodes:
        # Sites may republish stories, so never treat an article's headline or longest node as template.
        template_nodes -= {
            block.node
            for block in page.blocks
            if block.headline and block.node in article_nodes
        }
        template_nodes.discard(max(article_nodes, key=lambda node: node.characters))
    candidates = [
        node for node in article_nodes or page.nodes if node not in template_nodes
    ]
    content_nodes = _select_important_nodes(
        {node: 1 for node in candidates if not (trust_markup and node.furniture)},
        min_ratio,
    )
    text = "\n\n".join(
        text
        for node, text, headline in page.blocks
        if node in content_nodes or headline and node in article_nodes
    )
    return text, sum(node.characters for node in template_nodes)


def _index_node_scores(nodes: Iterable[Mapping]) -> dict[int, _NodeScore]:
    return {
        node["node"]: _NodeScore(node["importance"], node["composite"])
        for node in nodes
    }


def _with_node_scores(
    outlines_df: DataFrame, repeated_nodes_df: DataFrame
) -> DataFrame:
    """Add the scores of each page's nodes as ``ratings``. Pages with the same nodes share one lookup."""
    with_layout_df = outlines_df.withColumn("layout", F.xxhash64("nodes.key"))
    layout_nodes_df = materialize(
        with_layout_df.select("layout", F.explode("nodes.key").alias("node")).distinct()
    )
    scores = F.collect_list(F.struct("node", *_NodeScore._fields)).alias("ratings")
    layout_scores_df = (
        join_salted(layout_nodes_df, repeated_nodes_df, "node", "layout")
        .groupBy("layout")
        .agg(scores)
    )
    return join_salted(with_layout_df, layout_scores_df, "layout", "number", "left")


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    output: str = "text",
    *,
    removed: str | None = None,
    trees: DataFrame | None = None,
    min_ratio: float = 0.5,
    trust_markup: bool = True,
    keep_html: bool = True,
    shipped_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add the main text of every page as ``output``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by
    a blank line. Text is kept if it scores at least ``min_ratio`` times the page's highest importance. ``trees``
    are built from the pages unless provided, e.g. from an earlier crawl. If ``trust_markup`` is false, hints such
    as ``article``, ``nav`` or ``<div class="ad">`` are ignored and only importance is used. ``removed`` optionally
    names an extra column for the number of characters that the tree classified as template. If ``keep_html``
    is false, the HTML column is dropped, and markup is neither materialized nor shuffled.

    Pages are parsed in full, however long, deeply nested or malformed. Null or empty HTML gives an empty string,
    a page without a host is scored on its own, text exactly at the threshold is kept, and duplicate rows are preserved.
    """
    row = F.struct("*") if keep_html else F.struct("*").dropFields(html)
    outlines_df = materialize(
        _parse_page_outlines(pages, url, html, row=row).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    trees = _merge_outlines(outlines_df) if trees is None else trees
    repeated_nodes_df = trees.where("importance < 1").select(
        "node", *_NodeScore._fields
    )
    repeated_nodes_df, metrics = materialize_with_metrics(
        repeated_nodes_df, nodes=F.count("*")
    )

    def extract_batch(
        nodes: pa.Array,
        blocks: pa.Array,
        page_scores: Iterable[Mapping[int, _NodeScore]],
    ) -> pa.Array:
        pairs = zip(iter_page_texts(nodes, blocks), page_scores)
        return pa.array(
            (_extract_page_text(*pair, min_ratio, trust_markup) for pair in pairs),
            _EXTRACTION_TYPE,
        )

    def extract_with_joined_scores(
        nodes: pa.Array, blocks: pa.Array, page_scores: pa.Array
    ) -> pa.Array:
        return extract_batch(
            nodes,
            blocks,
            (_index_node_scores(scores.as_py() or ()) for scores in page_scores),
        )

    result_col = unique_column_name(pages, f"{output.lower()}_tree")
    return_type = from_arrow_type(_EXTRACTION_TYPE)
    if metrics["nodes"] <= shipped_nodes:
        score_lookup = _index_node_scores(
            node
            for batch in repeated_nodes_df.toArrow().to_batches()
            for node in batch.to_pylist()
        )
        extract_udf = F.arrow_udf(
            lambda nodes, blocks: extract_batch(
                nodes, blocks, [score_lookup] * len(nodes)
            ),
            return_type,
        )
        extracted = extract_udf.asNondeterministic()("nodes", "blocks")
    else:
        outlines_df = _with_node_scores(outlines_df, repeated_nodes_df)
        extracted = F.arrow_udf(
            extract_with_joined_scores, return_type
        ).asNondeterministic()("nodes", "blocks", "ratings")
    output_cols = {
        column: F.col(result_col)[field]
        for column, field in zip((output, removed), _EXTRACTION_TYPE.names)
        if column
    }
    return (
        outlines_df.select("row.*", extracted.alias(result_col))
        .withColumns(output_cols)
        .drop(result_col)
    )
