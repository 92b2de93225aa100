"""Extract article text from an aligned page using its layout's slot statistics."""

import json
from collections import Counter
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

from cartwise.llm.html_tree import HEADINGS, TEXT_TAGS, Node

# Minimum number of distinct pages that must share a text for it to count as template when it makes
# up most of the article, or appears in it as an ordinary paragraph, respectively.
MIN_TEMPLATE_PAGES = 3
MIN_TEMPLATE_PARAGRAPH_PAGES = 5
# Elements that only an article has as direct children. Lists and tables are also used for layout.
PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote"}


class Wrapper(NamedTuple):
    """A layout's mean content length per slot, page count per constant text, and rotating slots."""

    content: dict[int, float]
    constants: dict[int, int]
    rotating: set[int]


@lru_cache(maxsize=256)
def _wrapper_from_json(written: str) -> Wrapper:
    slots = json.loads(written)
    return Wrapper(
        {slot["slot"]: slot["content"] for slot in slots},
        dict(constant for slot in slots for constant in slot.get("constants", [])),
        {slot["slot"] for slot in slots if slot.get("rotates")},
    )


def extract_article_text(aligned_page: Node, wrapper_json: str | None) -> str:
    """Return the article's non-template text blocks, separated by blank lines."""
    page = _WeightedPage(aligned_page, _wrapper_from_json(wrapper_json or "[]"))
    return "\n\n".join(block.text for block in page.content())


class _WeightedPage:
    """A page with nodes weighted by their slot's mean content length, so short articles are found."""

    def __init__(self, root: Node, wrapper: Wrapper):
        self.root, self.wrapper = root, wrapper
        self.shared_by = {
            block: wrapper.constants.get(block.digest, 0) for block in root.blocks()
        }
        chars_by_slot = Counter()
        for block, n_pages in self.shared_by.items():
            chars_by_slot[block.slot] += 0 if n_pages else block.own_chars

        self.mass: dict[Node, float] = {}
        self.titles: dict[Node, list[Node]] = {}
        for node in reversed(list(root.walk())):
            is_content = node.text and not self.shared_by[node]
            self.mass[node] = sum(self.mass[child] for child in node.children)
            self.titles[node] = [
                title for child in node.children for title in self.titles[child]
            ]
            if is_content and node.own_chars:
                slot_chars = chars_by_slot[node.slot]
                self.mass[node] = (
                    node.own_chars
                    * wrapper.content.get(node.slot, slot_chars)
                    / slot_chars
                )
                self.titles[node] = [node] * (node.tag == "h1")

    def content(self) -> list[Node]:
        article, titles = self.root, []
        while article.tag != "article" and (container := self._holder_in(article)):
            preceding_siblings = article.children[: article.children.index(container)]
            titles += [
                title for node in preceding_siblings for title in self.titles[node]
            ]
            article = container

        trailing_children = [child for child in article.children if self.mass[child]][
            :0:-1
        ]
        appendices = takewhile(
            lambda child: self._is_appendix(child, article), trailing_children
        )
        appendix_blocks = {
            block for appendix in appendices for block in appendix.blocks()
        }
        blocks = [block for block in article.blocks() if block not in appendix_blocks]
        return ([] if self.titles[article] else titles[-1:]) + self._varying(
            blocks, article
        )

    def _holder_in(self, node: Node) -> Node | None:
        """Return the child that contains the whole article, except possibly its title, or None."""
        candidates = sorted(
            filter(self.mass.get, node.children), key=self.mass.get, reverse=True
        )
        if not candidates:
            return None
        top_child, *others = candidates
        semantic_nodes = [
            child for child in candidates if child.tag in ("article", "main")
        ]
        if len(semantic_nodes) == 1 and (
            self.titles[semantic_nodes[0]] or semantic_nodes[0] is top_child
        ):
            return semantic_nodes[0]
        if any(child.tag in PARAGRAPHS - {"h1"} for child in candidates):
            return None

        titled_nodes = [child for child in candidates if self.titles[child]]
        if (
            len(titled_nodes) == 1
            and self._paragraph_mass(titled_nodes[0]) >= self.mass[top_child] / 4
        ):
            return titled_nodes[0]
        is_section = (
            top_child.tag not in ("div", "td", "tr")
            or top_child.style
            or top_child.text
        )
        if is_section and any(_is_similar_node(other, top_child) for other in others):
            return None
        sibling_weight = sum(
            self.mass[other] for other in others if not self.titles[other]
        )
        return top_child if self.mass[top_child] > 1.5 * sibling_weight else None

    def _paragraph_mass(self, node: Node) -> float:
        return sum(
            self.mass[block] for block in node.blocks() if block.tag not in HEADINGS
        )

    def _is_appendix(self, node: Node, article: Node) -> bool:
        """Return whether a trailing node is a separate section with a constant heading, e.g. comments."""
        siblings = [
            child
            for child in article.children
            if child is not node and self.mass[child]
        ]
        is_standalone = (
            node.tag == "div"
            or node.tag == "section"
            and not _is_similar_node(siblings[-1], node)
        )
        has_text = any(child.tag == "p" and self.mass[child] for child in node.children)
        follows_text = not has_text and any(sibling.tag == "p" for sibling in siblings)
        is_minor = 2 * self.mass[node] < self.mass[article]
        has_constant_heading = self.shared_by[node.blocks()[0]] >= MIN_TEMPLATE_PAGES
        return is_standalone and has_constant_heading and (is_minor or follows_text)

    def _varying(self, blocks: list[Node], article: Node) -> list[Node]:
        def is_under_half_of_text(subset: list[Node]) -> bool:
            return 2 * sum(len(b.text) for b in subset) < sum(
                len(b.text) for b in blocks
            )

        has_few_constants = is_under_half_of_text(
            [block for block in blocks if self.shared_by[block]]
        )
        has_few_rotating = is_under_half_of_text(
            [block for block in blocks if block.slot in self.wrapper.rotating]
        )

        def is_template(block: Node) -> bool:
            is_body_text = block.tag in TEXT_TAGS and not block.style
            if is_body_text and article.tag == "article":
                return (
                    has_few_constants
                    and self.shared_by[block] >= MIN_TEMPLATE_PARAGRAPH_PAGES
                )
            is_rotating = (
                has_few_rotating
                and block.slot in self.wrapper.rotating
                and not is_body_text
            )
            is_link = 4 * block.own_chars < len(block.text) and block.tag in (
                "li",
                "div",
                "td",
            )
            is_constant = self.shared_by[block] >= (
                2 if has_few_constants else MIN_TEMPLATE_PAGES
            )
            return is_constant or is_rotating or is_link

        return [block for block in blocks if not is_template(block)]


def _is_similar_node(left: Node, right: Node) -> bool:
    return (left.tag, left.style, bool(left.text)) == (
        right.tag,
        right.style,
        bool(right.text),
    )
