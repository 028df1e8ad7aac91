"""Parse a web page into a tree of block elements and text blocks. Malformed HTML is parsed on a best-effort basis."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Element roles inferred from the markup alone. FURNITURE marks boilerplate.
UNMARKED = "unmarked"
ARTICLE = "article"
FURNITURE = "furniture"

# Deeper elements are merged into their ancestor at this depth, unless they are boilerplate. Their text is preserved.
MAX_DEPTH = 64

# HTML tags by category. Any other element is treated as inline and does not end a text block.
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_CONTAINER_TAGS = frozenset(
    "article center details div dl fieldset figure main ol section table tr ul".split()
)
_BLOCK_TAGS = _TEXT_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = (
    "audio|canvas|iframe|noscript|script|style|svg|template|textarea|title|video"
)
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup u".split())
_LANDMARK_TAGS = ("article", "h1", "main")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate. Ads and comments vary between pages, so entropy-based
# detection misses them; their keywords are listed in English, German, French and Spanish.
_ADVERT_WORDS = """ad ads advert advertisement adverts promo sponsor sponsored
    anzeige werbung publicite publicidad""".split()
_COMMENT_WORDS = """comment commentlist comments replies reply
    kommentar kommentare commentaire commentaires comentario comentarios""".split()
_TEMPLATE_WORDS = """banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header
    masthead menu nav navbar navigation newsletter notice popup related share sidebar social""".split()
_BOILERPLATE_WORDS = frozenset([*_ADVERT_WORDS, *_COMMENT_WORDS, *_TEMPLATE_WORDS])
_FRAME, _HIDDEN = "#frame", "#hidden"
# Some templates wrap the whole page in a form, a "content-sidebar-wrap" or a hidden element that a script reveals.
_WRAPPER_HINTS = frozenset(["form", "sidebar", _HIDDEN])
# Inline class names are mostly styling (e.g. "comment" in highlighted code), so only these hints drop the element.
_INLINE_HINTS = frozenset([*_ADVERT_WORDS, _HIDDEN])
_INLINE_NOISE_PATTERN = re.compile("|".join([*_ADVERT_WORDS, "display", "hidden"]))

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>{_IGNORED_TAGS})(?![^\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=unseen)\s*>|\Z))
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Matches the word boundary in names like "siteFooter". Generated names with random casing rarely match.
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_STATE_CLASS_NAME = re.compile(
    r"\b(?:(?:has|no|with|without|tag|category)-\S+|[a-z]++-(?:open|closed|enabled|disabled)\b)"
)
_DISPLAY_NONE = re.compile(r"\bdisplay\s*+:\s*+none")
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a hash that is deterministic across processes and fits a signed 64-bit column."""
    return xxh3_64_intdigest(text, seed) >> 1


@dataclass
class Element:
    """A tree node representing all elements of a page with the same label path. `path` ends with the node's own id."""

    label: str
    path: tuple[int, ...]
    role: str
    # Presentation style: the child labels in document order.
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """The text between block tags, with its leaf node id and the number of characters inside links."""

    node: int
    text: str
    link_chars: int


def _unescape_html(source: str) -> str:
    """Decode HTML character references, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
    """
    if "&" not in source:
        return source
    return unescape(
        _LONG_CHAR_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", source
        )
    )


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and the words in its class, id and role attributes.

    Digits are dropped because they identify individual pages rather than positions in the template.
    """
    if not attributes:
        return tag
    normalised = (
        attributes
        if attributes.islower()
        else _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    )
    values = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(normalised)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = set(re.findall("[a-z]+", _STATE_CLASS_NAME.sub("", identifiers)))
    if values.get("hidden") not in (None, "until-found") or _DISPLAY_NONE.search(
        values.get("style", "")
    ):
        names.add(_HIDDEN)
    return ".".join(["main" if values.get("role") == "main" else tag, *sorted(names)])


def _tag_from_label(label: str) -> str:
    return label.partition(".")[0]


def _boilerplate_hints(label: str) -> set[str]:
    """Return the parts of a label that indicate boilerplate."""
    tag, *names = label.split(".")
    return ({tag} & _BOILERPLATE_TAGS) | {
        name for name in names if name in _BOILERPLATE_WORDS or name == _HIDDEN
    }


def _is_inline_noise(tag: str, attributes: str) -> bool:
    """Return whether a start tag opens an inline ad or hidden text."""
    if attributes.endswith("/") or not _INLINE_NOISE_PATTERN.search(attributes.lower()):
        return False
    return not _INLINE_HINTS.isdisjoint(_build_label(tag, attributes).split("."))


def _infer_role(label: str, parent_role: str) -> str:
    tag = _tag_from_label(label)
    hints = _boilerplate_hints(label)
    if parent_role == ARTICLE:
        hints -= {"header"}
    if tag == "main":
        return ARTICLE
    if hints or parent_role == FURNITURE:
        return FURNITURE
    return ARTICLE if tag == "article" else parent_role


class PageTree:
    """A parsed page, with `elements` keyed by id and `blocks` in document order. Ids are shared across a site's pages.

    Elements whose id is in `wrapper_ids` are treated as anonymous wrappers, regardless of their markup. Inline ads
    and hidden text are excluded from their block. If such an element is never closed, it ends with its enclosing
    element or at the next landmark tag (<article>, <h1> or <main>).
    """

    def __init__(self, site: str, html: str, wrapper_ids: Container[int] = ()):
        root = Element("body", (stable_hash(site),), UNMARKED)
        self.elements = {root.path[-1]: root}
        self.blocks: list[Block] = []
        self._frames = wrapper_ids
        self._open = [("body", root)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0
        # Stack of the inline tag being skipped and any nested tags of the same name, plus the depth where it opened.
        self._muted: list[str] = []
        self._muted_depth = 0
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._add_tag(
                    match["tag"].lower(), bool(match["end"]), match["attributes"]
                )
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, source: str) -> None:
        if self._muted:
            return
        self._parts.append(text := _unescape_html(source))
        if self._in_link:
            self._link_chars += len(text)

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if is_end:
                self._close(tag)
            else:
                self._start(tag, attributes)
        elif tag in _INLINE_TAGS:
            self._add_phrase_tag(tag, is_end, attributes)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._end_block()

    def _add_phrase_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if not self._muted:
            if not is_end and _is_inline_noise(tag, attributes):
                self._muted, self._muted_depth = [tag], len(self._open)
        elif tag == self._muted[-1]:
            if is_end:
                self._muted.pop()
            else:
                self._muted.append(tag)

    def _child(self, label: str) -> Element:
        _, parent = self._open[-1]
        parent.style.append(label)
        node_id = stable_hash(label, parent.path[-1])
        if node_id not in self.elements:
            self.elements[node_id] = Element(
                label, (*parent.path, node_id), _infer_role(label, parent.role)
            )
        return self.elements[node_id]

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._pop()
        if tag in _LANDMARK_TAGS:
            self._muted.clear()
        label, (_, parent) = _build_label(tag, attributes), self._open[-1]
        if self._frames and stable_hash(label, parent.path[-1]) in self._frames:
            label = _FRAME
        needs_own_node = (
            len(parent.path) < MAX_DEPTH
            or _infer_role(label, parent.role) == FURNITURE != parent.role
        )
        self._open.append((tag, self._child(label) if needs_own_node else parent))
        self._open_tags[tag] += 1

    def _pop(self) -> None:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._muted_depth:
            self._muted.clear()

    def _close(self, tag: str) -> None:
        self._in_link = False
        target_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_count:
            self._pop()

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            _, element = self._open[-1]
            leaf = element if element.label in _TEXT_TAGS else self._child("#text")
            self.blocks.append(
                Block(leaf.path[-1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0


def _find_misclassified_wrapper(tree: PageTree) -> int | None:
    """Return the id of a content wrapper misclassified as boilerplate, or None.

    The wrapper must contain a landmark and most of the non-link text, and all landmarks must be marked as boilerplate.
    """
    elements = tree.elements
    landmarks = [
        element
        for element in elements.values()
        if _tag_from_label(element.label) in _LANDMARK_TAGS
    ]
    if {landmark.role for landmark in landmarks} != {FURNITURE}:
        return None
    char_counts = Counter()
    for block in tree.blocks:
        char_counts.update(
            dict.fromkeys(elements[block.node].path, len(block.text) - block.link_chars)
        )
    for root, *path in (landmark.path[:MAX_DEPTH] for landmark in landmarks):
        outermost = next(
            (node_id for node_id in path if elements[node_id].role == FURNITURE), None
        )
        if (
            2 * char_counts[outermost] > char_counts[root]
            and _boilerplate_hints(elements[outermost].label) <= _WRAPPER_HINTS
        ):
            return outermost
    return None


def read_page(site: str, html: str) -> PageTree:
    """Parse a page into a tree, reparsing until no wrapper around its article is misclassified as boilerplate."""
    wrapper_ids: set[int] = set()
    while (
        wrapper_id := _find_misclassified_wrapper(
            tree := PageTree(site, html, wrapper_ids)
        )
    ) is not None:
        wrapper_ids.add(wrapper_id)
    return tree
