"""Lenient HTML parser that builds a layout tree of containers and text blocks."""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout role. All other tags are treated as inline.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header main "
    "menu nav ol section table td th tr ul".split()
)
_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
_BREAK_TAGS = frozenset("body br hr html".split())
_SKIPPED_TAGS = (
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
_SKIPPED_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\s*>", re.I) for name in _SKIPPED_TAGS.split()
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.S,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none", re.I)


class Container(NamedTuple):
    """A layout element. ``names`` holds the tokens from its class, id and role attributes."""

    tag: str
    names: tuple[str, ...]
    parent: int
    ordinal: int
    child_labels: list[str]

    @property
    def label(self) -> str:
        """Selector-like label used to match this element across a site's pages."""
        return ".".join((self.tag, *self.names))


class Block(NamedTuple):
    """A paragraph, heading or other text block. ``linked`` counts the characters inside links."""

    container: int
    tag: str
    text: str
    linked: int


class PageTree(NamedTuple):
    """A page's containers, in pre-order with the root at index 0, and its text blocks."""

    containers: list[Container]
    blocks: list[Block]

    def pack(self) -> bytes:
        """Serialise and compress the tree so it is much cheaper to shuffle than the HTML."""
        return zlib.compress(pickle.dumps([list(zip(*rows)) for rows in self]))


def unpack_page(packed: bytes) -> PageTree:
    """Deserialise the output of :meth:`PageTree.pack`."""
    containers, blocks = (
        zip(*columns) for columns in pickle.loads(zlib.decompress(packed))
    )
    return PageTree(
        list(map(Container._make, containers)), list(map(Block._make, blocks))
    )


def parse_page(html: str) -> PageTree:
    """Parse HTML of any depth without recursion, tolerating missing and unmatched end tags."""
    parser = _PageParser()
    parser.read(html)
    return PageTree(parser.containers, parser.blocks)


class _PageParser:
    def __init__(self) -> None:
        self.containers = [Container("html", (), -1, 0, [])]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces: list[str] = []
        self._block_tag = ""
        self._in_link = False
        self._linked = 0

    def read(self, html: str) -> None:
        pos, unclosed_tags = 0, set()
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
                self._end_block()
                self._block_tag = "" if closing else tag
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            elif tag in _BREAK_TAGS:
                self._end_block()
            elif (
                tag in _SKIPPED_END_TAG_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                if tag not in unclosed_tags and (
                    end_tag := _SKIPPED_END_TAG_PATTERNS[tag].search(html, pos)
                ):
                    pos = end_tag.end()
                elif tag in ("script", "style"):
                    pos = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(unescape(raw_text))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = b" ".join("".join(self._pieces).encode().split()).decode()
            if text.strip():
                self.blocks.append(
                    Block(self._open[-1], self._block_tag, text, self._linked)
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        """Handle a start tag. Blocks with name tokens become containers, to be scored separately."""
        implied_end_tags = (
            "p",
            *_IMPLIED_END_TAGS.get(tag, (tag,) if tag in ("li", "dd", "dt") else ()),
        )
        while (innermost := self.containers[self._open[-1]].tag) in implied_end_tags:
            self._close(innermost)
        parent = self._open[-1]
        names = _parse_name_tokens(attributes) if attributes else ()
        label = ".".join((tag, *names))
        labels = self.containers[parent].child_labels
        if not labels or labels[-1] != label:
            labels.append(label)
        if names or tag in _CONTAINER_TAGS:
            self._open.append(len(self.containers))
            self._open_tags[tag] += 1
            self.containers.append(
                Container(tag, names, parent, self._siblings[parent, label], [])
            )
            self._siblings[parent, label] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags.get(tag):
            closed_tag = self.containers[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            self._in_link = False
            if closed_tag == tag:
                return


def _parse_name_tokens(attributes: str) -> tuple[str, ...]:
    tokens = _NAME_TOKEN_PATTERN.findall(
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    hidden = (
        ["undisplayed"]
        if _HIDDEN_PATTERN.search(_NAME_ATTRIBUTE_PATTERN.sub("", attributes))
        else []
    )
    return tuple(sorted({token.lower() for token in tokens + hidden}))
