"""Parse an HTML page into layout nodes and text blocks, tolerating malformed markup as a browser does."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Block-level tags either define the page layout or only split its text into blocks.
_LAYOUT_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
_LIST_TAGS = set("dl ol table td ul".split())
_TEXT_TAGS = set(
    """address blockquote caption dd details dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li p pre summary
    th tr""".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _LIST_TAGS | _TEXT_TAGS
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class name keywords that indicate non-article content.
_CONTROL_TAGS = set("audio button canvas iframe label object select svg video".split())
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# The only other words allowed in a boilerplate class name or ID: ``ad-slot`` matches, ``social-impact`` does not.
_CONTAINER_WORDS = set(
    """area articles bar block bottom box button buttons col column container global inner item items left links list
    main page panel posts primary right secondary section site slot thread top unit wrap wrapper""".split()
)
# IDs inside an article are usually generated from headings, so only these indicate boilerplate there.
_COMMENT_IDS = {"comments", "disqus_thread"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Element(NamedTuple):
    """Page-independent properties parsed from a start tag."""

    label: str
    named: bool
    unseen: bool
    furniture: bool
    suspect: bool
    suspect_in_article: bool
    heading: bool
    main: bool
    target: str


@dataclass(eq=False, slots=True)
class Node:
    """A layout tree node. Nodes with the same path share a ``key`` across the pages of a site.

    ``style`` lists the labels of its child elements in order. ``content`` holds its own text blocks and link and
    image URLs. ``furniture`` flags boilerplate, and ``suspect`` flags possible boilerplate. ``paragraph`` flags a
    text element that is a node only because it has a class, ID or role; all other nodes are containers.
    """

    key: int
    parent: "Node | None" = None
    furniture: bool = False
    suspect: bool = False
    main: bool = False
    paragraph: bool = False
    style: list[str] = field(default_factory=list)
    content: set[str] = field(default_factory=set)
    siblings: dict[str, int] = field(default_factory=dict)
    characters: int = 0
    linked: int = 0


class Block(NamedTuple):
    node: Node
    text: str
    headline: bool


class Page(NamedTuple):
    """A parsed page: its nodes (parents before children) and its text blocks in document order."""

    nodes: list[Node]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. ``block`` is the stack index of the innermost enclosing block."""

    tag: str
    node: Node
    block: int
    unseen: bool
    leads_away: bool


def signed_hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _matches_keywords(names: list[str], keywords: set[str]) -> bool:
    """Return whether any class name or ID consists only of one or more ``keywords``, ignoring container words."""
    for name in names:
        words = {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        } - _CONTAINER_WORDS
        if words and words <= keywords:
            return True
    return False


def _parse_start_tag(tag: str, raw_attributes: str) -> _Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    classes = attributes.get("class", "").split()
    ids = attributes.get("id", "").split()
    names = classes + ids
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    maybe_boilerplate = (
        tag == "form"
        or _matches_keywords(classes, _BOILERPLATE_WORDS)
        or not _COMMENT_IDS.isdisjoint(ids)
    )
    return _Element(
        label=" ".join([tag, *sorted({re.sub("[0-9]+", "", name) for name in names})]),
        named=bool(names or role),
        unseen=tag in _CONTROL_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
        furniture=tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        suspect=maybe_boilerplate
        or tag not in _TEXT_TAGS
        and _matches_keywords(ids, _BOILERPLATE_WORDS),
        suspect_in_article=maybe_boilerplate,
        heading=tag == "header" or _matches_keywords(names, {"header"}),
        main=tag in ("article", "main") or role == "main",
        target=attributes.get("href") or attributes.get("src") or "",
    )


class _PageBuilder:
    """Builds the nodes and text blocks of one page from its tags and text."""

    def __init__(self, site: str):
        root = Node(signed_hash(site))
        self.page = Page([root], [])
        self._stack = [_OpenElement("", root, 0, False, False)]
        self._open = Counter()
        self._parts = []

    def text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if not top.unseen:
            self._parts.append(text := unescape(raw_text))
            if top.leads_away:
                top.node.linked += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                node = self._stack[-1].node
                node.content.add(text)
                node.characters += len(text)
                self.page.blocks.append(Block(node, text, self._open["h1"] > 0))
            self._parts.clear()

    def start(self, tag: str, element: _Element, is_self_closing: bool) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[self._stack[-1].block].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        elif tag == "br":
            self.text(" ")
        _, node, block_index, is_hidden, in_link = self._stack[-1]
        if element.target:
            node.content.add(element.target)
        if is_self_closing:
            return
        if tag in _BLOCK_TAGS:
            node.style.append(element.label)
            block_index = len(self._stack)
            # Inside an article, paragraphs, lists and tables count as its text unless they look like boilerplate.
            maybe_boilerplate = element.furniture or element.suspect_in_article
            if tag in _LAYOUT_TAGS or (
                maybe_boilerplate if node.main else element.named or tag in _LIST_TAGS
            ):
                node = self._child(node, tag, element)
        in_link = in_link or tag == "a" and element.target[:1] not in ("", "#")
        self._stack.append(
            _OpenElement(tag, node, block_index, is_hidden or element.unseen, in_link)
        )
        self._open[tag] += 1

    def _child(self, parent: Node, tag: str, element: _Element) -> Node:
        # Sibling text elements with the same label share a key; containers are distinguished by their position.
        index = parent.siblings[element.label] = (
            0 if tag in _TEXT_TAGS else parent.siblings.get(element.label, 0) + 1
        )
        is_boilerplate = element.furniture or element.heading and not parent.main
        key = signed_hash(element.label, parent.key + index)
        maybe_boilerplate = (
            element.suspect_in_article if parent.main else element.suspect
        )
        self.page.nodes.append(
            Node(
                key,
                parent,
                is_boilerplate,
                maybe_boilerplate,
                parent.main or element.main,
                tag in _TEXT_TAGS,
            )
        )
        return self.page.nodes[-1]

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1


def _propagate_boilerplate(page: Page) -> None:
    """Propagate the boilerplate flag (``furniture``) from parents to children.

    ``suspect`` nodes are also flagged, unless they wrap the headline and more than half of the page's text.
    """
    subtree_chars = {node: node.characters for node in page.nodes}
    headline_containers = {block.node for block in page.blocks if block.headline}
    for node in reversed(page.nodes[1:]):
        if not node.furniture:
            subtree_chars[node.parent] += subtree_chars[node]
            if node in headline_containers:
                headline_containers.add(node.parent)
    for node in page.nodes[1:]:
        wraps_article = (
            node in headline_containers
            and 2 * subtree_chars[node] > subtree_chars[page.nodes[0]]
        )
        node.furniture = (
            node.furniture
            or node.parent.furniture
            or node.suspect
            and not wraps_article
        )


class PageParser:
    """An HTML parser that caches parsed start tags. Use one instance per batch of pages."""

    def __init__(self):
        self._elements: dict[tuple[str, str], _Element] = {}

    def read(self, site: str, html: str) -> Page:
        builder = _PageBuilder(site)
        # Truncate numeric character references to avoid Python's int digit limit; eight digits already exceed Unicode.
        tokens = iter(
            _MARKUP_PATTERN.split(
                re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.removeprefix("\ufeff"))
            )
        )
        builder.text(next(tokens))
        for _, closing_slash, tag, attributes, text in zip(*[tokens] * 5):
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if closing_slash:
                    builder.end(tag)
                else:
                    if (tag, attributes) not in self._elements:
                        self._elements[tag, attributes] = _parse_start_tag(
                            tag, attributes
                        )
                    is_self_closing = (
                        tag in _VOID_TAGS
                        or tag in _CONTROL_TAGS
                        and attributes.endswith("/")
                    )
                    builder.start(tag, self._elements[tag, attributes], is_self_closing)
            if text:
                builder.text(text)
        builder.end_block()
        _propagate_boilerplate(builder.page)
        return builder.page
