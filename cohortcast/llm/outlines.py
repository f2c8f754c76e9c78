"""Store parsed pages as table rows, so HTML is parsed once and reused by downstream steps.

An outline holds a page's hashed features for the site style tree, plus its visible text and the nodes that
contain it. Tags, attributes, scripts and styles, which make up most of a crawled page, are dropped.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortcast.llm.html_blocks import Page, PageParser, signed_hash

ROOT_STYLE, STYLE, CONTENT = range(3)

# Pages that differ only in blocks below this word count, such as datelines and counters, count as duplicates.
_MIN_SIGNATURE_WORDS = 8

_FEATURE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "role": pa.int8(),
        "value": pa.int64(),
        "characters": pa.int32(),
    }
)
_TEXT_NODE_TYPE = pa.struct(
    {
        "number": pa.int32(),
        "key": pa.int64(),
        "box": pa.int32(),
        "furniture": pa.bool_(),
        "main": pa.bool_(),
        "characters": pa.int32(),
        "linked": pa.int32(),
    }
)
_BLOCK = pa.struct({"node": pa.int32(), "text": pa.string(), "headline": pa.bool_()})
_OUTLINE_TYPE = pa.struct(
    {
        "signature": pa.int64(),
        "traits": pa.list_(_FEATURE_TYPE),
        "nodes": pa.list_(_TEXT_NODE_TYPE),
        "blocks": pa.list_(_BLOCK),
    }
)


class TextNode(NamedTuple):
    """A node that directly contains text. ``box`` is the page-local ``number`` of its container, which may be itself."""

    number: int
    key: int
    box: int
    furniture: bool
    main: bool
    characters: int
    linked: int


class TextBlock(NamedTuple):
    node: TextNode
    text: str
    headline: bool


class PageText(NamedTuple):
    """A page's text nodes and blocks, both in document order."""

    nodes: list[TextNode]
    blocks: list[TextBlock]


def _compute_signature(page: Page) -> int:
    content_texts = [block.text for block in page.blocks if not block.node.furniture]
    long_texts = [
        text for text in content_texts if text.count(" ") + 1 >= _MIN_SIGNATURE_WORDS
    ]
    return signed_hash("\n".join(long_texts or content_texts), page.nodes[0].key)


def _extract_features(page: Page) -> list[tuple[int, int, int, int]]:
    text_lengths = {block.text: len(block.text) for block in page.blocks}
    content_items = ((node.key, item) for node in page.nodes for item in node.content)
    features = {
        (key, CONTENT, signed_hash(item), text_lengths.get(item, 0))
        for key, item in content_items
    }
    for node in {node.key: node for node in page.nodes}.values():
        features.add(
            (
                node.key,
                STYLE if node.parent else ROOT_STYLE,
                signed_hash("|".join(node.style)),
                0,
            )
        )
    return sorted(features)


def _build_outline(page: Page) -> tuple:
    container_indices, text_nodes = {}, {}
    for node_idx, node in enumerate(page.nodes):
        container_idx = container_indices[node] = (
            container_indices[node.parent] if node.paragraph else node_idx
        )
        if node.characters:
            text_nodes[node] = TextNode(
                node_idx,
                node.key,
                container_idx,
                node.furniture,
                node.main,
                node.characters,
                node.linked,
            )
    blocks = [
        (text_nodes[node].number, text, is_headline)
        for node, text, is_headline in page.blocks
    ]
    return (
        _compute_signature(page),
        _extract_features(page),
        list(text_nodes.values()),
        blocks,
    )


def _build_outlines(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
    parser = PageParser()
    pages = (
        parser.read(host.as_py(), html.as_py()) for host, html in zip(hosts, htmls)
    )
    return pa.array(map(_build_outline, pages), _OUTLINE_TYPE)


def outline(host: Column, html: Column) -> Column:
    """Parse a page from ``host`` into an outline struct. Neither argument may be null.

    ``traits`` holds the nodes' style and content features. Duplicates and near-duplicates share a ``signature``.
    ``nodes`` and ``blocks`` are the inputs to ``iter_page_texts``.
    """
    return F.arrow_udf(
        _build_outlines, from_arrow_type(_OUTLINE_TYPE)
    ).asNondeterministic()(host, html)


def _structs_to_tuples(struct_lists: pa.Array) -> Iterator[list[tuple]]:
    """Convert lists of structs to lists of tuples. Converting by field is many times faster than by struct."""
    records = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in struct_lists.flatten().flatten()
        )
    )
    return (
        list(islice(records, size)) for size in struct_lists.value_lengths().to_pylist()
    )


def iter_page_texts(nodes: pa.Array, blocks: pa.Array) -> Iterator[PageText]:
    """Yield a ``PageText`` per page from the ``nodes`` and ``blocks`` fields of a batch of outlines."""
    for page_nodes, page_blocks in zip(
        _structs_to_tuples(nodes), _structs_to_tuples(blocks)
    ):
        nodes_by_number = {
            node.number: node for node in map(TextNode._make, page_nodes)
        }
        yield PageText(
            list(nodes_by_number.values()),
            [TextBlock(nodes_by_number[node], *rest) for node, *rest in page_blocks],
        )
