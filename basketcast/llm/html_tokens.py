"""A lenient HTML parser that builds a tree of block elements and text blocks."""

import collections
import html
import re

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Controls and embedded objects are inline, but their text is excluded from the enclosing block.
CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
# Tags, roles, and class or id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)
# These keywords always indicate boilerplate. The others can also describe a topic, as in "market-share", so they are
# conclusive only if the rest of the name consists of layout words.
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments replies sponsored".split()
)
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry global has inner item items "
    "js left link links list main news page post posts right section site stories top wrap wrapper".split()
)
LANDMARKS = frozenset(("article", "main", "h1"))
# The open elements that each start tag implicitly closes. Every block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    "p": HEADINGS,
}
# Elements above this height (doubled for boilerplate and landmarks) are replaced by their children, which inherit the
# boilerplate flag. This keeps trees shallow while preserving the structure near the text at any depth.
MAX_HEIGHT = 64

TEXT_TAG = "#text"

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element with ``children``, or a block of ``text`` with ``link_chars`` characters inside links.

    Two nodes must have the same ``label`` to be aligned in a template. ``furniture`` flags boilerplate, and
    ``doubtful`` is set if that flag rests only on a partial name match. ``height`` is the number of levels below the
    element before flattening.
    """

    doubtful, height = False, 0

    def __init__(
        self,
        tag: str,
        label: str,
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.label = label
        self.furniture = is_boilerplate
        self.text = text
        self.link_chars = link_chars
        self.children: list[Node] = []


def parse_page(markup: str) -> Node:
    """Parse HTML into a block tree, decoding entities, collapsing whitespace and dropping elements without text."""
    builder = _PageBuilder()
    parts = _MARKUP.split(markup)
    for text, tag, attributes in zip(
        parts[::4], [*parts[2::4], None], [*parts[3::4], None], strict=True
    ):
        if text:
            builder.add_text(text)
        if tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    return builder.finish()


def _create_element(tag: str, attributes: str) -> Node:
    """Create an empty element, labelled with its tag and its first class or id with digits removed."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return Node(tag, tag, tag in BOILERPLATE_TAGS)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids: they are usually slugs of the title, such as "related-work", and do not indicate a role.
    names = f"{values.get('class', '')} {'' if tag in HEADINGS else values.get('id', '')}".split()
    words = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    matched_names = [
        set(name) for name in words if BOILERPLATE_WORDS.intersection(name)
    ]
    is_definite_boilerplate = (
        tag in BOILERPLATE_TAGS
        or any(
            name & STRONG_BOILERPLATE_WORDS or name - BOILERPLATE_WORDS <= LAYOUT_WORDS
            for name in matched_names
        )
        or values.get("role") in BOILERPLATE_ROLES
        or "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
    )
    element = Node(
        tag,
        ".".join([tag, *words[0]]) if words else tag,
        is_definite_boilerplate or bool(matched_names),
    )
    element.doubtful = element.furniture and not is_definite_boilerplate
    return element


def _flatten_deep_elements(page: Node) -> None:
    stack = [page]
    while stack:
        element = stack.pop()
        pending_children, element.children = element.children[::-1], []
        while pending_children:
            child = pending_children.pop()
            if child.height > MAX_HEIGHT * (
                1 + (child.furniture or child.tag in LANDMARKS)
            ):
                for grandchild in reversed(child.children):
                    grandchild.furniture |= child.furniture
                    pending_children.append(grandchild)
            else:
                element.children.append(child)
                stack += [child] * (child.height > MAX_HEIGHT)


class _PageBuilder:
    """Builds a page tree incrementally, tracking the stack of open elements and the current text block."""

    def __init__(self) -> None:
        self._open = [Node("", "")]
        self._n_open: dict[str, int] = collections.defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(text))
            if self._in_link:
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag in INLINE_TAGS or tag in CONTROL_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if tag not in VOID_TAGS and not attributes.endswith("/"):
                if (
                    tag in CONTROL_TAGS
                    or tag in self._muted
                    or self._is_inline_furniture(tag, attributes)
                ):
                    self._muted.append(tag)
        elif tag not in ("html", "head", "body") and not self._within_control(tag):
            self._end_block()
            implied_end_tags = IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1].tag == "p" or self._open[-1].tag in implied_end_tags:
                self._end_element()
            if tag not in VOID_TAGS:
                self._open.append(_create_element(tag, attributes))
                self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._muted:
            while self._muted.pop() != tag:
                pass
        elif self._n_open[tag]:
            self._end_block()
            while self._end_element() != tag:
                pass

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._end_element()
        _flatten_deep_elements(self._open[0])
        return self._open[0]

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        """Check for inline boilerplate, except in ``pre``, where classes like "comment" are syntax highlighting."""
        if self._open[-1].tag == "pre" or not attributes:
            return False
        element = _create_element(tag, attributes)
        return element.furniture and not element.doubtful

    def _within_control(self, tag: str) -> bool:
        """Check whether a tag is inside an open control. A paragraph or heading implies the control was not closed."""
        return (
            bool(self._muted)
            and self._muted[-1] in CONTROL_TAGS
            and tag != "p"
            and tag not in HEADINGS
        )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._open[-1].children.append(
                Node(TEXT_TAG, TEXT_TAG, False, text, min(self._link_chars, len(text)))
            )
            self._in_link = False
        self._pieces, self._link_chars, self._muted = [], 0, []

    def _end_element(self) -> str:
        node = self._open.pop()
        self._n_open[node.tag] -= 1
        if node.children:
            # Distinguish layout elements that have no class or id by the tag of their first child.
            if node.label in ("div", "td", "tr"):
                node.label += ">" + node.children[0].tag
            parent = self._open[-1]
            parent.children.append(node)
            parent.height = max(parent.height, node.height + 1)
        return node.tag
