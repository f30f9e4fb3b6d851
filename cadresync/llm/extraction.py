"""Extract the main text of web pages by scoring each page's element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from cadresync.llm.tasks import make_chunked_udf, sanitized_text


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set("p pre li dt dd figcaption caption")
_PROSE_TAGS = _PARAGRAPH_TAGS | _name_set("blockquote ul ol dl table figure")
_BLOCK_TAGS = _PROSE_TAGS | _name_set(
    "address article aside body center details dialog div fieldset footer form header hgroup html main menu nav"
    " section summary tbody td tfoot th thead tr"
)
_CONTAINER_TAGS = _BLOCK_TAGS - _PARAGRAPH_TAGS
_IGNORED_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_CLOSED_BY_SIBLING = {
    "li": _name_set("li"),
    "tr": _name_set("td th tr"),
    **dict.fromkeys(("dt", "dd"), _name_set("dt dd")),
    **dict.fromkeys(("td", "th"), _name_set("td th")),
}

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_HEADER_WORDS = _name_set("banner header masthead topbar")
_BOILERPLATE_WORDS = _HEADER_WORDS | _name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget"
)
_CONTENT_WORDS = _name_set("article body content entry main post story text")

_STATE_CLASS = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,}")

# Fraction of a paragraph's score added to each ancestor, starting with its container.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the `main_text` of `html`. It is empty for null HTML or a page with no article."""
    extract_udf = make_chunked_udf(
        pages.sparkSession,
        lambda batch: pa.array(map(main_text, batch.to_pylist()), pa.string()),
        "string",
    )
    return pages.withColumn("text", extract_udf(sanitized_text("html")))


def main_text(html: str) -> str:
    """Return a page's article text, with HTML entities decoded and blocks and words separated by single spaces.

    Scripts, hidden elements and boilerplate such as menus, ads and reader comments are removed.
    Each paragraph is scored by length and comma count, and the score propagates to its ancestors, whose
    totals are penalized by link density. The top-scoring container is selected, along with any
    siblings that also score well or look like prose. Unclosed and misnested tags are tolerated.
    """
    page = _Page(html)
    _remove_boilerplate(page)
    fragments = [fragment for fragment in page.pieces if not fragment.element.dropped]
    _score_elements(page.elements, fragments)
    top_candidate = max(page.elements, key=lambda element: element.score)
    if not top_candidate.score:
        return ""
    selected = _with_siblings(_expand_to_article(top_candidate))
    for element in page.elements:
        if element.parent in selected and not element.is_link_list():
            selected.add(element)
    blocks = groupby(
        (fragment for fragment in fragments if fragment.element in selected),
        lambda fragment: fragment.paragraph,
    )
    return " ".join(
        " ".join(
            "".join(fragment.text for fragment in block) for _, block in blocks
        ).split()
    )


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    words: frozenset[str] = frozenset()
    dropped: bool = False
    children: list[_Element] = field(default_factory=list)
    block: _Element | None = None
    has_blocks: bool = False
    paragraphs: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    score: float = 0.0
    best_below: float = 0.0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def is_link_list(self) -> bool:
        return (
            self.links > 1 and self.tag in _CONTAINER_TAGS and self.link_density() > 0.6
        )


@dataclass(slots=True)
class _TextFragment:
    element: _Element
    paragraph: int
    text: str
    linked: bool


class _Page(HTMLParser):
    """A parsed page: its `elements` (parents before children) and text fragments (`pieces`) in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self._current = _Element("", None)
        self._current.block = self._current
        self._open_tags: Counter[str] = Counter()
        self._paragraph = 0
        self.elements, self.pieces = [self._current], []
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("&#0", html))
        # Buffered input starting with "<" is a tag or comment truncated by the end of the page, so don't flush it.
        if not self.rawdata.startswith("<"):
            self.close()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._paragraph += tag in ("br", "hr")
            return
        if tag in _BLOCK_TAGS:
            while (
                enclosing_tag := self._current.block.tag
            ) == "p" or enclosing_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self.handle_endtag(enclosing_tag)
            self._current.block.has_blocks = True
            self._paragraph += 1
        elif tag == "a":
            self.handle_endtag(tag)
        element = _Element(
            tag, self._current, dropped=tag in _IGNORED_TAGS, links=int(tag == "a")
        )
        element.block = element if tag in _BLOCK_TAGS else self._current.block
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                element.words |= {
                    word.lower() for word in _WORD.findall(_STATE_CLASS.sub("", value))
                }
            elif name == "hidden" or (
                name == "style" and _HIDING_STYLE.search(value or "")
            ):
                element.dropped = True
        self._current.children.append(element)
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        self._paragraph += tag in _BLOCK_TAGS
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            self._paragraph += closed.tag in _BLOCK_TAGS
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self.pieces.append(
            _TextFragment(
                self._current, self._paragraph, data, self._open_tags["a"] > 0
            )
        )


def _remove_boilerplate(page: _Page) -> None:
    """Mark boilerplate as dropped, except for headings, article headers, content wrappers and `<pre>` content."""
    h1_and_ancestors = _with_ancestors(
        [element for element in page.elements if element.tag == "h1"]
    )
    wrappers = _find_content_wrappers(page, h1_and_ancestors)
    for element in page.elements[1:]:
        is_boilerplate = (
            element.tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(element.words)
        )
        is_heading = element.tag in _HEADING_TAGS or (
            element in h1_and_ancestors and element.parent.tag == "article"
        )
        is_exempt = element in wrappers or is_heading or element.block.tag == "pre"
        element.dropped |= element.parent.dropped or (is_boilerplate and not is_exempt)


def _find_content_wrappers(
    page: _Page, h1_and_ancestors: set[_Element]
) -> set[_Element]:
    """Return the elements wrapping the main content, which may be forms, have layout classes or be unclosed."""
    char_counts: Counter[_Element | None] = Counter()
    for fragment in page.pieces:
        if not fragment.linked and not fragment.element.dropped:
            char_counts[fragment.element] += len(fragment.text)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]

    def contains_main_content(element: _Element) -> bool:
        is_header = not _HEADER_WORDS.isdisjoint({element.tag, *element.words})
        return 2 * char_counts[element] > char_counts[None] and not is_header

    page_containers = [
        element for element in page.elements if element.tag in ("html", "body", "main")
    ]
    articles = [element for element in h1_and_ancestors if element.tag == "article"]
    return _with_ancestors(page_containers + articles) | set(
        filter(contains_main_content, h1_and_ancestors)
    )


def _with_ancestors(elements: list[_Element]) -> set[_Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _score_elements(elements: list[_Element], fragments: list[_TextFragment]) -> None:
    paragraph_scores = []
    for _, group in groupby(fragments, lambda fragment: fragment.paragraph):
        n_chars = n_commas = 0
        for fragment in group:
            length = len(fragment.text.strip())
            fragment.element.chars += length
            fragment.element.link_chars += length * fragment.linked
            n_chars = n_chars + length
            n_commas = n_commas + fragment.text.count(",") + fragment.text.count("，")
        fragment.element.block.paragraphs += n_chars > 0
        paragraph_scores.append(
            (
                fragment.element.block,
                min(n_chars / 25, 1) + n_commas + min(n_chars / 100, 3),
            )
        )
    for block, score in paragraph_scores:
        is_paragraph = block.tag in _PARAGRAPH_TAGS or (
            block.tag == "div" and block.paragraphs == 1
        )
        is_container = block.has_blocks or not is_paragraph or _is_marked_content(block)
        element = block if is_container else block.parent
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            element.score += weight * score
            if not (element := element.parent):
                break
    for element in reversed(elements):
        if element.score and _is_marked_content(element):
            element.score = 1.5 * element.score + 5
        element.score *= 1 - element.link_density()
        element.best_below = max(element.best_below, element.score)
        if (parent := element.parent) and not element.dropped:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.best_below = max(parent.best_below, element.best_below)


def _is_marked_content(element: _Element) -> bool:
    has_content_marker = element.tag in (
        "article",
        "main",
    ) or not _CONTENT_WORDS.isdisjoint(element.words)
    return has_content_marker and element.tag not in _PARAGRAPH_TAGS


def _expand_to_article(candidate: _Element) -> _Element:
    """Return the `<article>` enclosing `candidate`. If there is none, walk up through lists, tables and wrappers."""
    element = candidate
    while element and element.tag != "article":
        element = element.parent
    if element:
        return element
    while parent := candidate.parent:
        heading_chars = sum(
            child.chars
            for child in parent.children
            if child.tag in _HEADING_TAGS and child is not candidate
        )
        if candidate.chars + heading_chars < parent.chars and candidate.tag not in (
            "li",
            "tr",
            "tbody",
        ):
            break
        candidate = parent
    return candidate


def _with_siblings(candidate: _Element) -> set[_Element]:
    def should_include(sibling: _Element) -> bool:
        if candidate.tag == "article" and sibling.tag != "article":
            return False
        if sibling.best_below >= max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * candidate.best_below
        ):
            return True
        has_same_markup = (sibling.tag, sibling.words) == (
            candidate.tag,
            candidate.words,
        ) and (candidate.tag == "section" or bool(candidate.words))
        return (
            has_same_markup or sibling.tag in _PROSE_TAGS
        ) and sibling.link_density() < 0.25

    return {
        candidate,
        *filter(should_include, candidate.parent.children if candidate.parent else ()),
    }
