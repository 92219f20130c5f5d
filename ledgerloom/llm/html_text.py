"""Extract the main text of web pages by scoring each page's element tree.

Elements marked as boilerplate (menus, adverts, comments and so on) are removed first. Each
remaining paragraph is scored by length and comma count, and its score propagates to its ancestors
with a weight that decays per level. A container's score is discounted by its link density. The
top-scoring container is selected, along with any siblings that continue the article.

Null, empty and boilerplate-only pages yield an empty string. Malformed markup is repaired, and
long or deeply nested pages are not truncated. Ties go to the first container in document order.
Rows are processed independently without a shuffle, so extra columns, duplicate rows and empty
tables need no special handling.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from ledgerloom.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse
from ledgerloom.llm.texts import map_texts

# Elements whose content is never prose.
NON_PROSE_TAGS = frozenset(
    """audio button canvas datalist dialog head iframe label noembed noframes noscript object script
    select style svg template textarea title video""".split()
)
# Tags, ARIA roles and class/id words that identify boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    overlay pager pagination paywall popup promo recommended related replies reply respond share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main text".split())
# Classes such as "has-sidebar" or "tag-cookies" describe the article and do not mark boilerplate.
MODIFIER_WORDS = frozenset("and category has no tag with without".split())

PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote dd dt figcaption li p pre".split()
)
# Elements that can be part of an article but are never a complete article on their own.
PART_TAGS = frozenset("blockquote dl figure ol table tbody tfoot thead tr ul".split())
COMMAS = ",،、，"

FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT, MAX_LENGTH_POINTS = 100, 3
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.6

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(html: str | Column) -> Column:
    """Return each page's article text in document order, with whitespace collapsed."""
    return map_texts(
        lambda pages: pa.array(map(extract_article, pages.to_pylist()), pa.string()),
        "string",
        html,
    )


def extract_article(html: str) -> str:
    """Extract the main text of a single page."""
    elements = parse(html.removeprefix("\ufeff"))
    definite_wrappers, fallback_wrappers = _find_article_wrappers(elements)
    page = _ScoredPage(_remove_boilerplate(elements, definite_wrappers))
    if not page.points.total() and not any(map(_has_article_marker, page.elements)):
        page = _ScoredPage(_remove_boilerplate(elements, fallback_wrappers))
    return " ".join("".join(page.texts(page.article())).split())


class _ScoredPage:
    """Text length, link text length and content score for each non-boilerplate element."""

    def __init__(self, elements: list[Element]):
        self.elements = dict.fromkeys(elements)
        self.chars = Counter()
        self.linked = Counter()
        self.points = Counter()
        # A block's direct text and the text of its inline elements count as one paragraph.
        own_chars, own_commas = Counter(), Counter()
        for element in reversed(elements):
            for child in element.children:
                if isinstance(child, str) and (length := len(child.strip())):
                    self.chars[element] += length
                    own_chars[element] += length
                    own_commas[element] += sum(map(child.count, COMMAS))
            if element.tag == "a" and "href" in element.attributes:
                self.linked[element] = self.chars[element]
            if parent := element.parent:
                self.chars[parent] += self.chars[element]
                self.linked[parent] += self.linked[element]
            if parent and element.tag not in BLOCK_TAGS:
                own_chars[parent] += own_chars[element]
                own_commas[parent] += own_commas[element]
            elif own_chars[element]:
                self._pass_points(element, own_chars[element], own_commas[element])

    def article(self) -> list[Element]:
        """Return the top-scoring container and the siblings that continue it, in document order."""
        candidates = [element for element in self.elements if self.points[element]]
        best = max(candidates, key=self._score, default=None)
        if best is None or not self._score(best):
            return []
        best = self._whole(best)
        siblings = best.parent.children if best.parent else [best]
        return [
            sibling
            for sibling in siblings
            if sibling is best
            or sibling in self.elements
            and self._continues(sibling, best)
        ]

    def texts(self, roots: list[Element]) -> Iterator[str]:
        """Yield the text nodes under ``roots`` with spaces between blocks, skipping link lists."""
        stack: list[Element | str] = [
            part for element in roots for part in (element, " ")
        ][::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
                continue
            if node.tag in BLOCK_TAGS or node.tag == "br":
                yield " "
                stack.append(" ")
            if node in self.elements:
                stack += (
                    " " if self._is_menu(child) else child
                    for child in node.children[::-1]
                )

    def _pass_points(self, block: Element, chars: int, commas: int) -> None:
        points = 1 + commas + min(chars / CHARS_PER_POINT, MAX_LENGTH_POINTS)
        points *= min(chars / FULL_PARAGRAPH_CHARS, 1) * (1 - self._link_density(block))
        # Treat an unmarked text-only <div> as a paragraph; other blocks are their own container.
        is_text_div = (
            block.tag == "div"
            and chars == self.chars[block]
            and not _has_article_marker(block)
        )
        container = (
            block.parent if is_text_div or block.tag in PARAGRAPH_TAGS else block
        )
        for weight, ancestor in zip(
            ANCESTOR_SCORE_WEIGHTS, _iter_self_and_ancestors(container)
        ):
            self.points[ancestor] += weight * points

    def _link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.chars[element], 1)

    def _prose_points(self, element: Element) -> float:
        return self.points[element] * (1 - self._link_density(element))

    def _score(self, element: Element) -> float:
        bonus = ARTICLE_BONUS * _has_article_marker(element)
        return (self.points[element] + bonus) * (1 - self._link_density(element))

    def _whole(self, best: Element) -> Element:
        """Expand ``best`` to its enclosing article or wrapper elements, if any."""
        best = next(filter(_is_article, _iter_self_and_ancestors(best)), best)
        while best.parent and best.tag not in ("article", "main"):
            if best.tag not in PART_TAGS and self.chars[best.parent] > self.chars[best]:
                break
            best = best.parent
        return best

    def _continues(self, sibling: Element, best: Element) -> bool:
        if self._link_density(sibling) > PROSE_LINK_DENSITY:
            return False
        if best.tag in ("article", "main") and sibling.tag != best.tag:
            return False
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in PART_TAGS:
            # If the page marks its article, top-level paragraphs next to it are not part of it.
            is_outside_article = best.parent.tag in (
                "#root",
                "body",
            ) and _has_article_marker(best)
            return sibling.tag in HEADING_TAGS or not is_outside_article
        tag_and_class = best.tag, best.attributes.get("class")
        is_similar = (sibling.tag, sibling.attributes.get("class")) == tag_and_class
        if (
            is_similar
            and best.tag != "article"
            and (best.tag == "section" or tag_and_class[1])
        ):
            return True
        threshold = SIBLING_SHARE * self._prose_points(best)
        return self._prose_points(sibling) >= (
            threshold if is_similar else max(threshold, SIBLING_POINTS)
        )

    def _is_menu(self, node: Element | str) -> bool:
        is_group = isinstance(node, Element) and node.tag in (
            "div",
            "ol",
            "section",
            "ul",
        )
        return is_group and self._link_density(node) > MENU_LINK_DENSITY


def _remove_boilerplate(
    elements: list[Element], wrappers: set[Element]
) -> list[Element]:
    """Return candidate article elements in document order. Wrappers never count as boilerplate."""
    retained = {elements[0]: None}
    for element in elements[1:]:
        if element.parent not in retained or _is_hidden_or_non_prose(element):
            continue
        if (
            element in wrappers
            or not _is_boilerplate(element)
            or _is_article_header(element)
        ):
            retained[element] = None
    return list(retained)


def _find_article_wrappers(
    elements: list[Element],
) -> tuple[set[Element], set[Element]]:
    """Return the definite and the possible article wrappers, even if they look like boilerplate.

    A definite wrapper contains the main element, or both an ``<h1>`` and prose with an article
    marker. A form around such prose also qualifies, since some sites wrap the whole page in a form.
    """

    def find_with_ancestors(predicate) -> set[Element]:
        found = set()
        for element in filter(predicate, elements):
            while element and element not in found:
                found.add(element)
                element = element.parent
        return found

    main_wrappers = find_with_ancestors(
        lambda element: "main" in (element.tag, element.attributes.get("role"))
    )
    title_wrappers = find_with_ancestors(lambda element: element.tag == "h1")
    prose_wrappers = find_with_ancestors(lambda element: element.tag == "p")
    content_wrappers = find_with_ancestors(
        lambda element: element in prose_wrappers and _has_article_marker(element)
    )
    forms = {element for element in content_wrappers if element.tag == "form"}
    return main_wrappers | (title_wrappers & content_wrappers) | forms, content_wrappers


def _is_article_header(element: Element) -> bool:
    """Return whether an element is the article's title header rather than the site header."""
    if element.tag == "header" and any(
        map(_is_article, _iter_self_and_ancestors(element))
    ):
        return True
    return any(
        words & ARTICLE_WORDS and words & BOILERPLATE_WORDS == {"header"}
        for words in _iter_id_and_class_words(element)
    )


def _is_hidden_or_non_prose(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in NON_PROSE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _is_boilerplate(element: Element) -> bool:
    if element.tag in ("body", "html"):
        return False
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    has_boilerplate_name = any(
        words & BOILERPLATE_WORDS for words in _iter_id_and_class_words(element)
    )
    # Exempt code blocks, where syntax highlighters use classes such as "comment".
    return has_boilerplate_name and not any(
        node.tag in ("code", "pre") for node in _iter_self_and_ancestors(element)
    )


def _is_article(element: Element) -> bool:
    """Return whether an element is marked as a complete article, not a wrapper or a fragment."""
    has_article_name = any(
        words and words <= ARTICLE_WORDS for words in _iter_id_and_class_words(element)
    )
    return (
        element.tag == "article"
        or has_article_name
        and element.tag in ("div", "section")
    )


def _has_article_marker(element: Element) -> bool:
    return (
        element.tag in ("article", "main")
        or element.attributes.get("role") in ("article", "main")
        or element.attributes.get("itemprop") == "articleBody"
        or any(
            words & CONTENT_WORDS and not words & BOILERPLATE_WORDS
            for words in _iter_id_and_class_words(element)
        )
    )


def _iter_id_and_class_words(element: Element) -> Iterator[set[str]]:
    """Yield the set of words in each class name and id, skipping names with a modifier word."""
    for attribute in ("class", "id"):
        for name in (element.attributes.get(attribute) or "").split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            if not words & MODIFIER_WORDS:
                yield words


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
