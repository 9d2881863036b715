"""Main content extraction from web pages by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalised by the proportion of link text. The node with
the largest sum of child densities is the core of the article. The minimum density on the path from
the core to the body is the threshold for additional content blocks.

Density cannot distinguish an article from other prose, such as a notice or a user comment. Elements
marked up as boilerplate therefore contribute to the counts, but are excluded from density sums and
from the output. If the page has a headline with enough text around it, the search for the core is
restricted to that subtree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from offerloom.llm.texts import map_texts

# Fraction of the page's largest density sum that a headline's subtree needs to be the content root.
_MIN_CONTENT_RATIO = 0.25
# Minimum density sum and density of an additional content block, as fractions of the core's.
_SMALLEST_PART, _THINNEST_PART = 0.1, 0.3
# Minimum link count and link text ratio for a container to be classified as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.8
_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "section",
    "table",
    "ul",
}


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the main content extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null, empty or boilerplate-only pages give an empty string.
    Malformed, truncated or deeply nested markup is parsed on a best-effort basis. An existing
    ``text`` column is replaced and duplicate rows are preserved. Requires no shuffle.
    """
    return pages.withColumn("text", map_texts("html", pa.string(), main_text))


def main_text(html: str) -> str:
    """Extract the main content of a single page as plain text."""
    blocks = parse_blocks(html)
    for block in reversed(blocks[1:]):
        _add_counts_to_parent(block)
    nodes = _remove_boilerplate(blocks)
    content_nodes = _Page(nodes).article()
    return "\n\n".join(
        node.text for node in nodes if node.text and node in content_nodes
    )


def composite_density(node: Block, body: Block) -> float:
    """Compute characters per tag, adjusted for links. Zero denominators are replaced with 1."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    n_links = max(node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    node_link_term = node.chars / max(node.plain_chars, 1) * link_chars
    page_link_term = body.link_chars / body.chars * node.chars
    log_base = math.log(node_link_term + page_link_term + math.e)
    return (
        node.chars
        / n_tags
        * math.log(node.chars / link_chars * n_tags / n_links, log_base)
    )


class _Page:
    """The nodes of a page, body first, with their densities."""

    def __init__(self, nodes: list[Block]) -> None:
        self._nodes, self._body = nodes, nodes[0]
        self._density = {node: composite_density(node, self._body) for node in nodes}
        # Treat a paragraph as a leaf: its single text node does not count towards a density sum.
        self._sum = {
            node: 0.0 if _is_leaf(node) else sum(map(self._density.get, node.children))
            for node in nodes
        }
        self._peak: dict[Block, Block] = {}
        for node in reversed(nodes):
            self._peak[node] = max(
                [*map(self._peak.get, node.children), node], key=self._sum.get
            )

    def article(self) -> set[Block]:
        """Return all nodes that belong to the main content."""
        content_root = self._story()
        core = self._peak[content_root]
        path = [core]
        while path[-1].parent:
            path.append(path[-1].parent)
        selected, article_by_node = {
            core,
            *self._further_parts(content_root, path),
        }, self._outermost_articles()
        # Expand to the enclosing <article> elements so their low-scoring blocks are included too.
        if article := article_by_node.get(core):
            selected |= {
                article,
                *self._entries_beside(article),
                *self._headline_of(article),
            }
            selected |= {
                article_by_node[node] for node in selected if node in article_by_node
            }
            selected |= {node for node in path if node.tag == "article"}
        else:
            selected.update(self._beside(core))
        for node in self._nodes:
            if node.parent in selected and not self._is_intruder(node, core):
                selected.add(node)
        return selected

    def _story(self) -> Block:
        """Find the content root: the innermost headline container that excludes no better text.

        Falls back to the body.
        """

        def is_candidate(node: Block) -> bool:
            best = self._peak[node]
            parent_best = self._peak[node.parent]
            has_enough_text = self._sum[best] >= _MIN_CONTENT_RATIO * self._weight(
                self._body
            )
            return (
                has_enough_text
                and len(best.children) > 1
                and self._density[best] >= self._density[parent_best]
            )

        root = self._body
        while candidates := [
            node for node in root.children if node.headlined and is_candidate(node)
        ]:
            root = max(candidates, key=self._weight)
        return root

    def _further_parts(self, root: Block, path: list[Block]) -> Iterator[Block]:
        """Yield additional content blocks, pruning subtrees below the path's minimum density."""
        core = path[0]
        threshold = min(map(self._density.get, path))
        stack = [root]
        while stack:
            node = stack.pop()
            has_enough_text = self._weight(node) >= _SMALLEST_PART * self._sum[core]
            if has_enough_text and self._resembles(self._peak[node], core):
                yield self._peak[node]
            stack += [
                child for child in node.children if self._density[child] >= threshold
            ]

    def _beside(self, core: Block) -> Iterator[Block]:
        """Yield the core's headline and prose siblings, regardless of their density."""
        include_prose = core.parent is not self._body or core.tag in _PROSE_TAGS
        for node in core.parent.children if core.parent else ():
            is_headline = node.headlined and not core.headlined
            if (is_headline or (include_prose and _is_prose(node))) and not _is_menu(
                node
            ):
                yield node

    def _outermost_articles(self) -> dict[Block, Block]:
        """Map each ``article`` element and its descendants to their outermost ``article``."""
        article_by_node = {}
        for node in self._nodes:
            if node.tag == "article" or node.parent in article_by_node:
                article_by_node[node] = article_by_node.get(node.parent, node)
        return article_by_node

    def _entries_beside(self, article: Block) -> Iterator[Block]:
        """Yield sibling articles of any density, except teasers and those with a headline."""
        for node in article.parent.children:
            if node.tag == "article" and not (_is_teaser(node) or node.headlined):
                yield node

    def _headline_of(self, article: Block) -> Iterator[Block]:
        """Yield the nearest preceding ``h1`` and its intro text if the article has no headline."""
        preceding = (
            [] if article.headlined else self._nodes[: self._nodes.index(article)]
        )
        if headline := next(
            (node for node in reversed(preceding) if node.tag == "h1"), None
        ):
            ancestors, node = set(), article
            while node := node.parent:
                ancestors.add(node)
            for node in preceding[preceding.index(headline) :]:
                is_intro = node.parent is headline.parent and node not in ancestors
                if (
                    is_intro
                    and node.tag in _PROSE_TAGS
                    and node.plain_chars
                    and not _is_menu(node)
                ):
                    yield node

    def _weight(self, node: Block) -> float:
        return self._sum[self._peak[node]]

    def _resembles(self, node: Block, core: Block) -> bool:
        return self._density[node] >= _THINNEST_PART * self._density[core]

    def _is_intruder(self, node: Block, core: Block) -> bool:
        """Check whether a node in the article is a menu or a low-density div with several links."""
        is_link_div = (
            node.tag == "div"
            and node.link_tags > 1
            and not (node.headlined or _is_leaf(node))
        )
        return _is_menu(node) or (is_link_div and not self._resembles(node, core))


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop boilerplate subtrees and append each remaining block to its parent's children.

    An article's own header is kept if it contains the headline. So is a wrapper around the
    headline and most of the page's text, even if it is marked as boilerplate.
    """

    def should_keep(block: Block) -> bool:
        if block.tag == "header":
            return (
                block.headlined
                and block.parent.tag != "body"
                and block.link_tags < _MENU_LINKS
            )
        wraps_page = block.headlined and 2 * block.plain_chars > blocks[0].plain_chars
        return wraps_page or not block.furniture

    content_blocks = {blocks[0]: None}
    for block in blocks[1:]:
        if block.parent in content_blocks and should_keep(block):
            content_blocks[block] = None
            block.parent.children.append(block)
    return list(content_blocks)


def _add_counts_to_parent(node: Block) -> None:
    node.parent.headlined |= node.headlined
    node.parent.chars += node.chars
    node.parent.link_chars += node.link_chars
    node.parent.tags += node.tags + (node.tag != "#text")
    node.parent.link_tags += node.link_tags


def _is_leaf(node: Block) -> bool:
    return len(node.children) < 2 and all(
        child.tag == "#text" for child in node.children
    )


def _is_prose(node: Block) -> bool:
    return node.tag in _PROSE_TAGS or {
        child.tag for child in node.children
    } - HEADING_TAGS == {"p"}


def _is_teaser(node: Block) -> bool:
    has_linked_title = any(
        child.tag in HEADING_TAGS and child.link_tags for child in node.children
    )
    return has_linked_title or node.link_chars > node.plain_chars


def _is_menu(node: Block) -> bool:
    is_link_heavy = (
        node.link_tags >= _MENU_LINKS and node.link_chars >= _MENU_SHARE * node.chars
    )
    return is_link_heavy and node.tag in ("div", "ol", "section", "table", "td", "ul")
