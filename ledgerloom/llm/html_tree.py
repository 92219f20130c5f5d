"""A lenient element tree builder based on the standard library's HTML tokenizer."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements start a new block of text; void elements have no content.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "body": ({"head"}, set()),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_TAGS_CLOSED_BY_BLOCKS = {"head", "p"}
# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 512


@dataclass(eq=False)
class Element:
    """An HTML element with its children in document order. Text nodes are ``str`` children."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: "Element | None" = field(default=None, repr=False)
    children: list["Element | str"] = field(default_factory=list, repr=False)


def parse(html: str) -> list[Element]:
    """Return a synthetic root and all elements in document order, decoding character references."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    """Tree builder that infers omitted end tags and ignores unmatched ones."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("#root")]
        self._open = self.elements[:]
        self._open_tags = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end(_TAGS_CLOSED_BY_BLOCKS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if len(self._open) > MAX_DEPTH:
            self._end({self._open[-1].tag})
        element = Element(tag, dict(attrs), self._open[-1])
        element.parent.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in ("body", "html"):
            return
        self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        if tag in ("br", "p"):
            self.handle_data(" ")

    def handle_data(self, data):
        self._open[-1].children.append(data)

    def close(self):
        """Drop a truncated tag or comment at the end of the input instead of parsing it as text."""
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tags, boundary_tags=frozenset()) -> None:
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop().tag] -= 1
            if tag in tags or tag in boundary_tags:
                return
