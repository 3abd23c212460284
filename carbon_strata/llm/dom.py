"""A lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

TEXT = "#text"
# Elements nested deeper than this become siblings, as in browsers. No text is lost.
MAX_DEPTH = 200

# HTML tags grouped by layout and closing rules.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_NON_CONTAINER_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords for each element role, matched against tag names, classes, ids and role attributes. The first match wins.
_ROLE_WORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promoted sponsor sponsored",
    "comment": "comment commentlist comments discussion disqus replies reply respond responses",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar social trending widget",
    "header": "banner header masthead topbar",
    "content": "article content entry main post prose story",
}
_ROLES = {role: set(words.split()) for role, words in _ROLE_WORDS.items()}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Class names such as has-sidebar or tag-social do not indicate the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric references: int() rejects thousands of digits, and eight digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a text node if the tag is ``TEXT``. ``chars`` and ``link_chars`` are totals for its subtree."""

    tag: str
    parent: int
    depth: int
    role: str = ""
    classes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, root first. Hidden text, scripts and controls are omitted."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


@lru_cache(1 << 14)
def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's role, its classes and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role_hints = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        tag,
        *map(
            str.lower,
            re.findall(
                "[A-Z]?[a-z]+|[A-Z]+", _IGNORED_CLASS_PATTERN.sub("", role_hints)
            ),
        ),
    }
    role = next((role for role, keywords in _ROLES.items() if keywords & words), "")
    hidden = (
        tag in _SKIPPED_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return role, attrs.get("class", ""), hidden


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node("body", 0, 0)]
        # Stack of open elements: (tag, index of the node that receives its text, whether that text is hidden).
        self._open = [("", 0, False)]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._run.append(unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
            self._run_link_chars += len(self._run[-1]) if self._open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _NON_CONTAINER_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        while tag in _BLOCK_TAGS and (
            current := self._nodes[self._open[-1][1]].tag
        ) in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self.close(current)
        role, classes, hidden = _classify_element(tag, attributes)
        _, node_index, parent_hidden = self._open[-1]
        if tag in _BLOCK_TAGS or role == "advert":
            self._end_run()
            node_index = self._add(tag, role=role, classes=classes)
        self._open.append((tag, node_index, hidden or parent_hidden))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        remaining_open = self._open_tags[tag] - 1
        self.add_text(" " if remaining_open < 0 and tag in ("p", "br") else "")
        while self._open_tags[tag] > remaining_open >= 0:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_run()
            self._open_tags[self._open.pop()[0]] -= 1

    def finish(self) -> list[Node]:
        self._end_run()
        for node in self._nodes[:0:-1]:
            self._nodes[node.parent].chars += node.chars
            self._nodes[node.parent].link_chars += node.link_chars
        return self._nodes

    def _add(self, tag: str, **fields) -> int:
        parent = self._open[-1][1]
        if tag != TEXT and self._nodes[parent].depth >= MAX_DEPTH:
            parent = self._nodes[parent].parent
        self._nodes.append(Node(tag, parent, self._nodes[parent].depth + 1, **fields))
        return len(self._nodes) - 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._add(
                TEXT,
                text=text,
                chars=len(text),
                link_chars=min(self._run_link_chars, len(text)),
            )
        self._run, self._run_link_chars = [], 0
