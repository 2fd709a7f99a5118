"""Parse HTML into a tree of block elements with text blocks as leaves, and extract features for each node."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# In labelled pages, this attribute marks whether an element and its descendants are main content: "1" or "0".
LABEL_ATTRIBUTE = "data-main"

# HTML tag categories. As in a browser, unlisted tags are treated as inline.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header legend main menu nav section".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption summary".split()
)
_LIST_TAGS = frozenset("ul ol dl table thead tbody tfoot tr figure hgroup".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS | _LIST_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title template noscript svg canvas iframe object audio video select datalist textarea button".split()
)
_FORM_CONTROL_TAGS = frozenset("input select textarea button".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Common keywords in classes, ids and roles, grouped by the page section they suggest.
HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination tags toc toolbar",
    "header": "brand hdr header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad ads adsense adv advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "sharing": "byline meta share sharing social",
    "comment": "cmt comment comments discussion disqus replies reply respond responses thread",
}
_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``tag`` is empty. Counts include all descendants."""

    tag: str
    parent: int
    depth: int
    is_main: bool
    marks: frozenset[str] = frozenset()
    style: str = ""
    text: str = ""
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    controls: int = 0

    @property
    def kind(self) -> str:
        is_layout_cell = self.tag == "td" and self.blocks > 1
        if self.tag in _PARAGRAPH_TAGS and not is_layout_cell:
            return "paragraph"
        return "list" if self.tag in _LIST_TAGS else "container" if self.tag else "text"


class _OpenElement(NamedTuple):
    """An unclosed element and the state its text inherits. ``node`` indexes its own or enclosing block node."""

    tag: str
    node: int
    marks: frozenset[str]
    is_prose: bool
    is_main: bool


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, parents first. Malformed markup is repaired much as in a browser."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections (comments to a browser) and oversized numeric character references.
    html = _OVERSIZED_CHARREF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
    )
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    builder.end_block()
    for node in reversed(builder.nodes[1:]):
        parent = builder.nodes[node.parent]
        parent.blocks += node.blocks
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.controls += node.controls
    return builder.nodes


def extract_node_features(nodes: list[Node]) -> list[tuple]:
    """Return each node's features, using only markup and text lengths. The first feature is the node's kind.

    Container positions are relative to two reference nodes: the page's headline and the main container (the
    ``fullest`` feature), which has the most text excluding links and nested containers.
    """
    kinds = [node.kind for node in nodes]
    container_indices = list(range(len(nodes)))
    non_link_chars = Counter()
    for idx, node in enumerate(nodes):
        if kinds[idx] != "container":
            container_indices[idx] = container_indices[node.parent]
        if node.text:
            non_link_chars[container_indices[idx]] += node.chars - node.link_chars
    main_idx = max(non_link_chars, key=non_link_chars.get, default=0)
    # Use the longest <h1> as the headline; any others are assumed to be the site name.
    h1_indices = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag == "h1" and node.link_chars < node.chars
    ]
    headline_idx = max(h1_indices, key=lambda idx: nodes[idx].chars, default=0)
    headline_path = _get_ancestor_relations(nodes, headline_idx)
    main_path = _get_ancestor_relations(nodes, main_idx)
    first_children = {
        node.parent: (node.tag, node.link_chars > 0) for node in reversed(nodes)
    }
    signatures = [
        (node.parent, node.tag, node.style, first_children.get(idx))
        for idx, node in enumerate(nodes)
    ]
    signature_counts = Counter(signatures)
    total_non_link_chars = max(nodes[0].chars - nodes[0].link_chars, 1)

    node_features = []
    for idx, (node, kind) in enumerate(zip(nodes, kinds, strict=True)):
        features = (
            kind,
            node.tag,
            ("links", 4 * node.link_chars // (node.chars + 1)),
            *sorted(node.marks),
        )
        if kind == "text":
            features += (("in", kinds[node.parent]),)
        elif idx == headline_idx > 0:
            parent = nodes[node.parent]
            features += (
                (
                    "headline in a header",
                    parent.tag == "header" or "named header" in parent.marks,
                ),
            )
        elif kind == "container":
            headline_relation = headline_idx and headline_path.get(
                idx, "after" if idx > headline_idx else "before"
            )
            main_relation = main_path.get(idx, "after" if idx > main_idx else "before")
            features += (
                (
                    "share",
                    min(5 * (node.chars - node.link_chars) // total_non_link_chars, 4),
                ),
                ("whole page", node.chars == nodes[0].chars),
                ("blocks", min(node.blocks.bit_length(), 3)),
                (
                    "block length",
                    min((node.chars // (20 * node.blocks + 1)).bit_length(), 4),
                ),
                ("controls", node.controls > 0),
                (
                    "look-alikes",
                    min(signature_counts[signatures[idx]], 3),
                    node.blocks > 1,
                ),
                ("opens with", first_children.get(idx)),
                ("beside", main_path.get(node.parent), node.blocks > 1),
                ("headline", headline_relation),
                ("fullest", main_relation),
                ("headline and fullest", headline_relation, main_relation),
            )
        node_features.append(features)
    return node_features


def _get_ancestor_relations(nodes: list[Node], idx: int) -> dict[int, str]:
    """Map the indices of a node and its ancestors to their relationship to that node."""
    labels = iter(("itself", "parent", "grandparent"))
    relations = {}
    while idx >= 0:
        relations[idx], idx = next(labels, "ancestor"), nodes[idx].parent
    return relations


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1, 0, False)]
        self._stack = [_OpenElement("body", 0, frozenset(), True, False)]
        self._places = defaultdict(list)
        self._runs = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._stack[-1].node].controls += 1
        if tag in ("br", "hr") and self._stack[-1].is_prose:
            self.end_block()
        if tag == "body" and (LABEL_ATTRIBUTE, "1") in attrs:
            self.nodes[0].is_main, self._stack[0] = True, self._stack[0]._replace(
                is_main=True
            )
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)

        parent = self._stack[-1]
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        is_main = (
            attr_map[LABEL_ATTRIBUTE] == "1"
            if LABEL_ATTRIBUTE in attr_map
            else parent.is_main
        )
        idx = parent.node
        hints = _extract_hints(tag, attr_map)
        if tag in _BLOCK_TAGS and parent.is_prose:
            self.end_block()
            self.nodes.append(
                Node(
                    tag,
                    idx,
                    self.nodes[idx].depth + 1,
                    is_main,
                    hints,
                    attr_map.get("class", ""),
                )
            )
            idx, hints = len(self.nodes) - 1, parent.marks
        else:
            hints |= parent.marks
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, idx, hints, parent.is_prose and not is_hidden, is_main)
        )

    def handle_endtag(self, tag: str) -> None:
        stack_indices = self._places.get(tag)
        if stack_indices and (
            tag in _BLOCK_TAGS
            or self._stack[stack_indices[-1]].node == self._stack[-1].node
        ):
            self._close(stack_indices[-1])
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self._stack[-1].is_prose:
            self._runs.append((data, self._stack[-1]))

    def end_block(self) -> None:
        """Flush text buffered since the last block boundary into a leaf, keeping the hints shared by all of it."""
        runs, self._runs = self._runs, []
        if text := runs and " ".join("".join(data for data, _ in runs).split()):
            visible = [(len(data), element) for data, element in runs if data.strip()]
            hints = frozenset.intersection(*(element.marks for _, element in visible))
            link_chars = min(
                sum(length for length, element in visible if "link" in element.marks),
                len(text),
            )
            first = visible[0][1]
            depth = self.nodes[first.node].depth + 1
            self.nodes.append(
                Node(
                    "",
                    first.node,
                    depth,
                    first.is_main,
                    hints,
                    "",
                    text,
                    1,
                    len(text),
                    link_chars,
                )
            )

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := self.nodes[self._stack[-1].node].tag
        ) == "p" or current_tag in tags_to_close:
            stack_idx = self._places[current_tag][-1]
            if self._stack[stack_idx].is_prose and not self._stack[-1].is_prose:
                return
            self._close(stack_idx)

    def _close(self, stack_idx: int) -> None:
        if self._stack[stack_idx - 1].node != self._stack[-1].node:
            self.end_block()
        while len(self._stack) > stack_idx:
            self._places[self._stack.pop().tag].pop()


def _extract_hints(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    words = _ATTRIBUTE_WORD_PATTERN.findall(
        " ".join(attributes.get(name, "") for name in _HINT_ATTRIBUTES)
    )
    hints = {
        f"named {hint}" for word in words if (hint := _HINT_BY_WORD.get(word.lower()))
    }
    return frozenset(hints | {"link"} if tag == "a" and "href" in attributes else hints)
