"""A lenient HTML parser that builds a tree of blocks for text extraction.

The standard library's parser takes quadratic time on unclosed markup and returns it as text. This
parser follows browsers: unclosed markup extends to the end of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags, grouped by how text extraction treats them.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
INVISIBLE_TAGS = _name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav search")
BLOCK_TAGS = (
    HEADING_TAGS
    | BOILERPLATE_TAGS
    | _name_set(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
        "hgroup legend li main ol p pre section summary table tbody td tfoot th thead tr ul"
    )
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)

# ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sharing sidebar social sponsor "
    "sponsored subscribe widget"
)

# Start tag -> (tags it implicitly closes, scope tags). An element is not closed while a scope tag
# is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
_MARKUP_PATTERN = re.compile(
    r"""
      <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (?P<end> /? ) (?P<tag> [a-zA-Z] [^\s/>]*+ )
      (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )?+ )*+ ) >?
    | < [!?/] [^>]*+ >?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Raw text elements: nothing inside is parsed as markup until the matching end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Keep at most eight digits: that already exceeds any code point, and Python rejects very long
# integer strings.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "tag-social" or "has-sidebar" describe an article and do not mark boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_INVISIBLE_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block-level element, or a ``#text`` node holding a run of text and inline elements.

    ``furniture`` flags boilerplate. The counts and ``headlined`` include descendants only after
    they have been aggregated up the tree.
    """

    tag: str
    parent: Block | None = None
    furniture: bool = False
    headlined: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    children: list[Block] = field(default_factory=list)

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars


def parse_blocks(html: str) -> list[Block]:
    """Parse a page into its visible blocks in document order, starting with the body."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, _parse_attributes(markup["attributes"]))
            if markup["attributes"][-2:] in ("/", " /", '"/', "'/"):
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.finish()


@dataclass(frozen=True)
class _OpenElement:
    tag: str
    block: Block
    unseen: bool = False
    embedded: bool = False
    linked: bool = False


class _TreeBuilder:
    """Builds the tree, closing elements as browsers do, in constant time per tag at any depth."""

    def __init__(self) -> None:
        self._blocks = [Block("body")]
        self._open = [_OpenElement("body", self._blocks[0])]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._run, self._parts, self._after_break = Block("#text"), [], False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in VOID_TAGS:
            self._void(tag)
        elif tag not in ("html", "head", "body"):
            self._close_implied(tag)
            self._enter(tag, attributes)

    def end(self, tag: str) -> None:
        depth = self._innermost(*(HEADING_TAGS if tag in HEADING_TAGS else (tag,)))
        inside_other_block = self._open[depth].block is not self._open[-1].block
        # A misnested formatting end tag must not close the blocks opened inside that element.
        if tag in BLOCK_TAGS or tag == "a" or not inside_other_block:
            self._close_from(depth)

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            text = unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw_text))
            self._parts.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._open[-1].linked:
                self._run.link_chars += len(" ".join(text.split()))

    def finish(self) -> list[Block]:
        self._end_run()
        return self._blocks

    def _void(self, tag: str) -> None:
        if self._open[-1].unseen:
            return
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        self._run.tags += 1

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        role = attributes.get("role", "").lower()
        keywords = _extract_name_words(attributes)
        block_tag = "header" if tag == "div" and "header" in keywords else tag
        block_tag = role if role in ("article", "main") else block_tag
        is_boilerplate = role in BOILERPLATE_ROLES or not keywords.isdisjoint(
            BOILERPLATE_KEYWORDS
        )
        is_hidden = "hidden" in attributes or _INVISIBLE_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_embedded = parent.embedded or tag in INVISIBLE_TAGS
        is_invisible = bool(parent.unseen or is_embedded or is_hidden)
        is_link = tag == "a" and "href" in attributes
        block = parent.block
        if tag in BLOCK_TAGS and not is_invisible:
            self._end_run()
            block = Block(
                block_tag,
                block,
                is_boilerplate or tag in BOILERPLATE_TAGS,
                block_tag in ("h1", "main"),
            )
            self._blocks.append(block)
        elif not is_invisible:
            self._run.tags += 1
            self._run.link_tags += is_link
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, block, is_invisible, is_embedded, parent.linked or is_link
            )
        )

    def _close_implied(self, tag: str) -> None:
        if self._open[-1].embedded:
            return
        if tag in BLOCK_TAGS:
            self._close_from(self._innermost("p"))
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and self._innermost(*tags_to_close) > self._innermost(
            *scope_tags
        ):
            self._close_from(self._innermost(*tags_to_close))

    def _innermost(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none."""
        return max([self._depths[tag][-1] for tag in tags], default=0)

    def _close_from(self, depth: int) -> None:
        if depth and self._open[depth - 1].block is not self._open[-1].block:
            self._end_run()
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()

    def _end_run(self) -> None:
        run = self._run
        run.parent, run.text = self._open[-1].block, " ".join(
            "".join(self._parts).split()
        )
        run.chars = len(run.text)
        if run.chars or run.link_tags:
            self._blocks.append(run)
        self._run, self._parts, self._after_break = Block("#text"), [], False


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
