"""Extract DOM node features from markup, text and position relative to the page's most text-dense element."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import xxhash

from carbon_strata.llm.dom import TEXT, Node

N_FEATURES = 9
_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_PLAIN_ROLES = ("", "content")


def node_features(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return ``N_FEATURES`` hashed features for each node of a page.

    Each node inherits three values from its parent: *place* (position relative to the densest element),
    *zone* (the nearest enclosing role, such as menu or advert) and *scope* (whether it is inside the
    element marked as the article).
    """
    _fix_wrapper_roles(nodes)
    core, prose_tag = _find_densest_element(nodes)
    core_path = list(_ancestry(nodes, core))
    landmarks = _find_landmarks(nodes, core_path)
    articles = [i for i in core_path if nodes[i].tag == "article"] + [
        i for i in core_path if nodes[i].role == "content"
    ]
    article = articles[0] if articles else core
    contexts, features = [], []
    for i, node in enumerate(nodes):
        place, zone, scope = (
            contexts[node.parent]
            if i
            else ("", "", "outside" if articles else "unnamed")
        )
        if i in landmarks or place in ("spine", "above_headline"):
            place = landmarks.get(i, "before" if i < core else "after")
        on_core_path = place == "spine" or i == core
        zone = "" if on_core_path else zone if node.role in _PLAIN_ROLES else node.role
        scope = "inside" if i == article else scope
        contexts.append((place, zone, scope))

        is_text = node.tag == TEXT
        tag = nodes[node.parent].tag if is_text else node.tag
        link_bin = -(-3 * node.link_chars // max(node.chars, 1))
        stats = (
            min(node.chars.bit_length(), 10) // 2,
            link_bin,
            node.text.endswith((".", "!", "?")),
            tag == prose_tag,
        )
        features.append(
            _hash_features(
                is_text, tag, "spine" if on_core_path else place, zone, scope, *stats
            )
        )
    return features


@lru_cache(1 << 16)
def _hash_features(
    is_text: bool,
    tag: str,
    place: str,
    zone: str,
    scope: str,
    size: int,
    links: int,
    finished: bool,
    usual: bool,
) -> tuple[int, ...]:
    """Hash the feature templates, crossed with node type and zone membership so each case gets its own weights."""
    templates = [
        (tag,),
        (zone,),
        (scope,),
        (place,),
        (place, scope),
        (place, tag in _PROSE_TAGS, usual),
        (place, links),
        (links, usual),
        (size, finished, place == "core"),
    ]
    return tuple(
        xxhash.xxh3_64_intdigest(repr((is_text, not zone, *item)).encode())
        for item in enumerate(templates)
    )


def _ancestry(nodes: list[Node], index: int) -> Iterator[int]:
    while index:
        yield index
        index = nodes[index].parent
    yield 0


def _fix_wrapper_roles(nodes: list[Node]) -> None:
    """Correct, in place, the roles of wrappers whose names describe the page layout rather than their content.

    Examples include an ``article`` with a headline and the class ``comments-open``, a form wrapping the
    content, and a ``sidebar-layout`` wrapping either the headline or the content and over half the page's text.
    """
    has_headline = [False] * len(nodes)
    has_content = [False] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))):
        if has_headline[i] and node.tag in ("article", "main"):
            node.role = "content"
        elif node.tag in ("div", "form") and node.role not in ("content", "comment"):
            wraps_headline = has_headline[i] and (
                has_content[i] or node.role in ("form", "aside")
            )
            if (
                wraps_headline
                or has_content[i]
                and (node.tag == "form" or 2 * node.chars > nodes[0].chars)
            ):
                node.role = ""
        has_headline[node.parent] |= has_headline[i] or node.tag == "h1"
        has_content[node.parent] |= (
            node.role == "content" or has_content[i] and not node.role
        )


def _find_densest_element(nodes: list[Node]) -> tuple[int, str]:
    """Return the index of the element whose own paragraphs have the most non-link text, and their dominant tag.

    Text is down-weighted under roles such as menu or comment, and up-weighted under a content role or
    next to a headline.
    """
    child_counts = Counter(node.parent for node in nodes if node.chars)
    headline_parents = {
        node.parent
        for node in nodes
        if node.tag == "h1" and node.link_chars < node.chars
    }
    weights, scores = [1.0], defaultdict(Counter)
    for node in nodes[1:]:
        factor = (
            0.001
            if node.role not in _PLAIN_ROLES
            else 20 if node.tag == "article" else 5 if node.role else 1
        )
        weights.append(min(weights[node.parent] * factor, 1e3))
        if node.tag == TEXT:
            container = node.parent
            if child_counts[container] == 1 and not nodes[container].role:
                container = nodes[container].parent
            while nodes[container].tag in _PROSE_TAGS:
                container = nodes[container].parent
            boost = 5 if container and container in headline_parents else 1
            scores[container][nodes[node.parent].tag] += (
                boost * weights[-1] * (node.chars - node.link_chars)
            )
    core = max(scores, key=lambda container: scores[container].total(), default=0)
    if not scores or scores[core].total() < 1:
        return 0, ""
    return core, scores[core].most_common(1)[0][0]


def _find_landmarks(nodes: list[Node], core_path: list[int]) -> dict[int, str]:
    """Label the core (densest) element, its ancestors, similarly styled elements and the main headline."""
    core = core_path[0]
    landmarks = {}
    for reference in core_path[:2]:
        signature = (
            nodes[reference].parent,
            nodes[reference].tag,
            nodes[reference].classes,
        )
        if nodes[reference].classes or nodes[reference].tag == "section":
            landmarks |= {
                i: "twin"
                for i, node in enumerate(nodes)
                if (node.parent, node.tag, node.classes) == signature
            }
    headings = [i for i, node in enumerate(nodes) if node.tag == "h1" and node.chars]
    core_headings = [i for i in headings if core in _ancestry(nodes, i)]
    for headline in core_headings[:1] or [i for i in headings if i < core][-1:]:
        headline_path = [i for i in _ancestry(nodes, headline) if i not in core_path]
        roles = {nodes[i].role for i in headline_path} - set(_PLAIN_ROLES)
        in_content = headline_path and any(
            nodes[i].role == "content" for i in _ancestry(nodes, headline_path[-1])
        )
        if not roles or roles == {"header"} and in_content:
            landmarks |= (
                dict.fromkeys(headline_path, "above_headline")
                if roles or not core_headings
                else {}
            )
            landmarks[headline] = "headline"
    return landmarks | dict.fromkeys(core_path, "spine") | {core: "core"}
