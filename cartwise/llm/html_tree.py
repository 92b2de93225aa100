"""Parse HTML pages into trees of block elements, and align those trees."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

from xxhash import xxh64_intdigest

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up the body text of an article.
TEXT_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure "
    "figcaption".split()
)
BLOCK_TAGS = TEXT_TAGS | set(
    "address article aside center details dialog div fieldset footer form header hgroup main menu "
    "nav section summary".split()
)
INLINE_TAGS = frozenset("a ins span".split())
# Elements whose content is not rendered as page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# A header belongs to the article if it or an ancestor is labelled with one of these words.
ARTICLE_WORDS = frozenset("article entry main post story".split())
# Maps a start tag to (tags it implicitly closes, boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Deeper elements are flattened into siblings. Their text is preserved.
MAX_DEPTH = 100

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, which describe an element's state or topic rather than its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|is|no|with|category|tag)-\S*")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An element with block children, or a leaf with one block of ``text``."""

    tag: str
    style: str = ""
    furniture: bool = False
    text: str = ""
    link_chars: int = 0
    slot: int = 0
    children: list["Node"] = field(default_factory=list)

    @property
    def digest(self) -> int:
        """Hash of the node's text, seeded with its slot."""
        return xxh64_intdigest(self.text.encode(), self.slot) >> 1

    @property
    def own_chars(self) -> int:
        return len(self.text) - self.link_chars

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def blocks(self) -> list["Node"]:
        return [node for node in self.walk() if node.text]

    def to_json(self) -> str:
        def encode_node(node: Node) -> list:
            return [getattr(node, name) for name in Node.__slots__]

        return json.dumps(
            self, default=encode_node, ensure_ascii=False, separators=(",", ":")
        )

    @staticmethod
    def from_json(tree_json: str) -> "Node":
        def decode_node(values: list) -> Node:
            return Node(*values[:-1], [decode_node(child) for child in values[-1]])

        return decode_node(json.loads(tree_json))


class _TreeBuilder(HTMLParser):
    """Block tree parser that tolerates missing and unmatched end tags and strips inline markup."""

    def __init__(self):
        super().__init__()
        self.open = [Node("body")]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        self._skipped: list[str] = []

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        return self.parse_bogus_comment(position, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped and self._skips_start(tag):
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or _HIDDEN.search(
            attributes.get("style", "")
        )
        labels = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = [word.lower() for word in _WORDS.findall(_QUALIFIER.sub("", labels))]
        is_boilerplate = bool(is_hidden) or not BOILERPLATE_WORDS.isdisjoint(words)
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self._open(tag, words, is_boilerplate)
        elif (
            tag in IGNORED_TAGS
            or is_boilerplate
            and tag in INLINE_TAGS
            and self.open[-1].tag != "pre"
        ):
            self._skipped = [tag]
        elif tag == "a":
            self._in_link = "href" in attributes

    def _skips_start(self, tag: str) -> bool:
        """Return whether to skip this tag. An unclosed ignored element ends with its enclosing block."""
        if tag in BLOCK_TAGS and self._skipped[0] in (*INLINE_TAGS, "select", "title"):
            self._skipped = []
        elif tag in BLOCK_TAGS or tag == self._skipped[0]:
            self._skipped[MAX_DEPTH:] = [tag]
        return bool(self._skipped)

    def _skips_end(self, tag: str) -> bool:
        if tag in self._skipped:
            while self._skipped.pop() != tag:
                pass
            return True
        if tag in BLOCK_TAGS:
            self._skipped = []
        return bool(self._skipped)

    def _open(self, tag: str, words: list[str], is_boilerplate: bool) -> None:
        self.end_block()
        self._close({"p", *HEADINGS}, BLOCK_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag == "header" or "header" in words:
            ancestor_labels = (
                label for node in self.open for label in (node.tag, node.style)
            )
            is_boilerplate |= ARTICLE_WORDS.isdisjoint([*words, *ancestor_labels])
        else:
            is_boilerplate |= tag in BOILERPLATE_TAGS
        del self.open[MAX_DEPTH:]
        self.open[-1].children.append(Node(tag, "".join(words[:1]), is_boilerplate))
        self.open.append(self.open[-1].children[-1])

    def _close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                self._in_link = False
                return
            if self.open[depth].tag in boundary_tags:
                return

    def handle_endtag(self, tag: str) -> None:
        if self._skipped and self._skips_end(tag):
            return
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            self._close(HEADINGS if tag in HEADINGS else {tag})

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += self._in_link * len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.open[-1].children.append(Node("p", text=text, link_chars=link_chars))
        self._pieces, self._link_chars = [], 0


def parse(html: str) -> Node:
    """Parse HTML into a block tree. Boilerplate nodes are kept as empty leaves to aid alignment."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_block()
    root = builder.open[0]
    page_chars = _count_chars(root)
    for node in root.walk():
        if node.furniture and not _wraps_article(node, page_chars):
            node.children = []
        elif len(node.children) == 1 and node.children[0].text:
            child = node.children.pop()
            node.text, node.link_chars = child.text, child.link_chars
    return root


def _count_chars(node: Node) -> int:
    return sum(len(block.text) for block in node.blocks())


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether the node contains the article, e.g. a page-wide form or ``sidebar-left`` layout."""
    tags = {descendant.tag for descendant in node.walk()}
    return (
        "main" in tags
        or "h1" in tags
        and ("article" in tags or 2 * _count_chars(node) > page_chars)
    )


def count_chars_by_path(page: Node) -> Counter[int]:
    """Count the non-link characters in each container with text, keyed by a hash of its path.

    Paragraphs and lists count towards their enclosing container. A table is its own container.
    """
    chars_by_path, queue = Counter(), [(page, 0)]
    for node, path in queue:
        if node.tag == "table" or node.tag not in TEXT_TAGS:
            path = xxh64_intdigest(f"{node.tag}.{node.style}".encode(), path) >> 1
        if node.text:
            chars_by_path[path] += node.own_chars
        queue += [(child, path) for child in node.children]
    return chars_by_path


def group_sibling_runs(node: Node) -> list[list[Node]]:
    """Split children into runs, grouping adjacent leaves by tag and style because their count varies."""
    runs = groupby(node.children, lambda n: n if n.children else (n.tag, n.style))
    return [list(run) for _, run in runs]


def match_trees(pattern: Node, page: Node) -> list[tuple[Node, Node]]:
    """Return the largest set of node pairs that preserves labels, parents and sibling order.

    Implements simple tree matching (Yang, 1991).
    """
    if (pattern.tag, pattern.style) != (page.tag, page.style):
        return []
    page_children = [run[0] for run in group_sibling_runs(page)]
    # Each DP cell holds the size of the best matching so far, and its pairs as a linked list.
    prev_row = [(0, None)] * (len(page_children) + 1)
    for pattern_child in pattern.children:
        row = [(0, None)]
        for column, page_child in enumerate(page_children):
            best = max(prev_row[column + 1], row[column], key=lambda cell: cell[0])
            pairs, (size, prev_link) = (
                match_trees(pattern_child, page_child),
                prev_row[column],
            )
            size += len(pairs)
            row.append((size, (pairs, prev_link)) if size > best[0] else best)
        prev_row = row
    matches, link = [(pattern, page)], prev_row[-1][1]
    while link:
        pairs, link = link
        matches += pairs
    return matches
