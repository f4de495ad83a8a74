"""Extract the text blocks of an HTML page, excluding those that its markup identifies as boilerplate."""

import html
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer
    form header hgroup hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("center div form td".split())

# A title outside the article is included if it precedes the article by at most this many blocks.
_MAX_TITLE_DISTANCE = 3

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(HEADINGS, HEADINGS)

# An element's role is inferred from its tag, or else from keywords in its class, id and role attributes.
# "furniture" is definite boilerplate and "suspect" is likely boilerplate.
_ROLE_BY_TAG = {
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "suspect",
} | dict.fromkeys(
    "aside audio button canvas dialog footer menu nav noscript object select svg template video".split(),
    "furniture",
)
_ADVERT_WORDS = "ad ads adsbygoogle advert adverts advertisement advertising banner promo sponsor sponsored"
_ROLE_WORDS = {
    "suspect": f"""{_ADVERT_WORDS} alert aside breadcrumb breadcrumbs comment comments complementary consent contentinfo
        cookie cookies copyright dialog discussion disqus footer gdpr login menu modal nav navbar navigation newsletter
        notice pager pagination popup recommended related replies reply respond search share sharing sidebar signup
        social subscribe toolbar topbar widget widgets""",
    "header": "header masthead",
    "article": "article entry post story",
    "main": "content main",
}
_ROLE_WORDS = {role: frozenset(words.split()) for role, words in _ROLE_WORDS.items()}

# Inside an article, most "suspect" keywords could also name a topic. The strong boilerplate words are unambiguous,
# and the layout words only describe page structure.
_STRONG_BOILERPLATE_WORDS = frozenset(
    f"{_ADVERT_WORDS} breadcrumb breadcrumbs comment comments disqus navbar sidebar".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block box button buttons container form icons links list posts section tools wrapper".split()
)

_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1[^>]*+>|\Z))"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as has-sidebar or tag-social describe the page's state or topic, not the element's role.
_STATE_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate decimal character references to eight digits, which is already outside the Unicode range. Python raises
# an error when parsing an integer with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    tag: str
    text: str


class PageContent(NamedTuple):
    """The result of content extraction.

    ``page`` holds all blocks, ``chosen`` holds the indices of the selected ones, and ``declared`` is true if the markup
    explicitly identifies them as the article.
    """

    page: list[Block]
    chosen: list[int]
    declared: bool

    @property
    def blocks(self) -> list[Block]:
        return [self.page[index] for index in self.chosen]


@dataclass
class _Element:
    tag: str
    role: str | None
    block_tag: str
    start: int
    end: int = 0
    closed: bool = False
    in_article: bool = False

    def holds_any(self, block_indices: list[int]) -> bool:
        """Return whether this element contains any of ``block_indices``, which must be sorted in ascending order."""
        return bisect_left(block_indices, self.start) < bisect_left(
            block_indices, self.end
        )

    @property
    def blocks(self) -> range:
        return range(self.start, self.end)


def _unescape_html(text: str) -> str:
    return html.unescape(
        _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _split_name_words(names: str) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    }


def _is_definite_boilerplate(classes: str, element_id: str) -> bool:
    """Return whether the class names or id unambiguously mark an element as boilerplate.

    Ids are often generated from headings, so an id only counts if it has nothing but boilerplate and layout keywords.
    """
    if _split_name_words(classes) & _STRONG_BOILERPLATE_WORDS:
        return True
    suspect_words = _ROLE_WORDS["suspect"]
    word_sets = map(_split_name_words, [element_id, *classes.split()])
    matches = (
        words
        for words in word_sets
        if words & suspect_words and words <= suspect_words | _LAYOUT_WORDS
    )
    return any(len(words) > 1 or words & _STRONG_BOILERPLATE_WORDS for words in matches)


def _classify_element(
    tag: str, raw_attrs: str, in_sentence: bool, in_article: bool
) -> str | None:
    role = _ROLE_BY_TAG.get(tag)
    if not raw_attrs or role == "furniture" or tag in ("html", "body", "main"):
        return role
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return "furniture"
    if names := " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    ):
        words = _split_name_words(names)
        if in_sentence and words.isdisjoint(_ADVERT_WORDS.split()):
            return role
        keyword_role = next(
            (role for role, keywords in _ROLE_WORDS.items() if words & keywords), None
        )
        if (
            keyword_role == "suspect"
            and in_article
            and not role
            and "role" not in attrs
        ):
            if not _is_definite_boilerplate(
                attrs.get("class", ""), attrs.get("id", "")
            ):
                return "doubtful" if tag in BLOCK_TAGS else None
        if keyword_role == "suspect" or (
            not role and tag in BLOCK_TAGS and tag != "p" and tag not in HEADINGS
        ):
            return keyword_role
    return role


class _ParsedPage:
    """A page parsed into a flat list of blocks, with non-empty elements as block ranges. Tolerates unbalanced tags."""

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self.mostly_links: set[int] = set()
        self.elements: list[_Element] = []
        self._open = [_Element("", None, "", 0)]
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0
        tokens = [*_TOKEN_PATTERN.split(source), None, None, None, None]
        for text, closing_slash, tag, raw_attrs in zip(
            tokens[0::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if text and (self._pieces or not text.isspace()):
                self._pieces.append(_unescape_html(text))
                self._linked += (
                    len(self._pieces[-1].strip()) if self._open_tags["a"] else 0
                )
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        while self._open:
            self._pop()

    def with_role(self, *roles: str) -> list[_Element]:
        return [element for element in self.elements if element.role in roles]

    def measure(self, block_indices: set[int]) -> Callable[[_Element], int]:
        """Return a constant-time function giving an element's text length, counting only ``block_indices``."""
        prefix_sums = [
            0,
            *accumulate(
                len(block.text) * (index in block_indices)
                for index, block in enumerate(self.blocks)
            ),
        ]
        return lambda element: prefix_sums[element.end] - prefix_sums[element.start]

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                if 2 * self._linked > len(text):
                    self.mostly_links.add(len(self.blocks))
                self.blocks.append(Block(self._open[-1].block_tag, text))
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
            self._close(self._open[-1].block_tag)
        is_empty = tag in VOID_TAGS or (
            raw_attrs.endswith("/") and tag != "a" and tag not in BLOCK_TAGS
        )
        in_sentence = (
            tag not in BLOCK_TAGS
            and self._open[-1].block_tag == "p"
            and bool(self._pieces)
        )
        in_article = self._open[-1].in_article
        role = (
            None
            if is_empty or self._open_tags["code"]
            else _classify_element(tag, raw_attrs, in_sentence, in_article)
        )
        if role or tag in BLOCK_TAGS:
            self._end_block()
        if not is_empty and (tag != "a" or "href" in raw_attrs.lower()):
            block_tag = tag if tag in BLOCK_TAGS else self._open[-1].block_tag
            in_article = in_article or "article" in (tag, role)
            self._open.append(
                _Element(tag, role, block_tag, len(self.blocks), in_article=in_article)
            )
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if (element := self._pop()).tag == tag:
                element.closed = True
                return

    def _pop(self) -> _Element:
        element = self._open[-1]
        if element.role or element.tag == element.block_tag:
            self._end_block()
            element.end = len(self.blocks)
            if element.blocks:
                self.elements.append(element)
        self._open_tags[element.tag] -= 1
        return self._open.pop()


def _collect_block_indices(elements: list[_Element]) -> set[int]:
    """Return the indices of the blocks inside any of ``elements``, visiting each block once regardless of nesting."""
    indices, max_end = set(), 0
    for element in sorted(elements, key=lambda element: element.start):
        indices.update(range(max(element.start, max_end), element.end))
        max_end = max(max_end, element.end)
    return indices


def _find_content_blocks(
    page: _ParsedPage, articles: list[_Element], titles: list[int], headings: set[int]
) -> set[int]:
    """Return the indices of the blocks outside boilerplate such as menus, headers and adverts."""
    # If an article contains the page title, treat the other article elements as comments or teasers.
    content_roots = [element for element in articles if element.holds_any(titles)]
    asides = [
        element
        for element in articles
        if content_roots and not element.holds_any(titles)
    ]
    content_roots = sorted(
        content_roots + [e for e in page.with_role("main") if e.tag == "main"],
        key=lambda root: root.start,
    )
    root_starts = [*(root.start for root in content_roots), math.inf]
    earliest_ends = list(
        accumulate(
            (root.end for root in reversed(content_roots)), min, initial=math.inf
        )
    )[::-1]

    # Truncate an unclosed menu or header where the content begins.
    for element in page.with_role("furniture", "header"):
        if not element.closed:
            element.end = min(
                element.end, root_starts[bisect_left(root_starts, element.start)]
            )
    header_blocks = _collect_block_indices(page.with_role("header")) - (
        headings & _collect_block_indices(page.with_role("article", "main"))
    )
    # Inside an article, drop an ambiguously named element only if it contains nothing but links and headings.
    prose_blocks = sorted(set(range(len(page.blocks))) - page.mostly_links - headings)
    link_blocks = sorted(page.mostly_links - headings)
    asides += [
        e
        for e in page.with_role("doubtful")
        if e.holds_any(link_blocks) and not e.holds_any(prose_blocks)
    ]
    candidate_blocks = (
        set(range(len(page.blocks)))
        - _collect_block_indices(page.with_role("furniture") + asides)
        - header_blocks
    )

    # A form or a class like sidebar-left may wrap the whole page, so keep such an element if it contains the content.
    likely_boilerplate = [
        e
        for e in page.with_role("suspect")
        if earliest_ends[bisect_left(root_starts, e.start)] > e.end
    ]
    content_blocks = candidate_blocks - _collect_block_indices(likely_boilerplate)
    if content_blocks - page.mostly_links:
        return content_blocks
    return candidate_blocks - _collect_block_indices(
        [element for element in likely_boilerplate if not element.holds_any(titles)]
    )


def _find_article_elements(page: _ParsedPage, titles: list[int]) -> list[_Element]:
    """The article elements. If each has a suspect class, such as comments-open, one with the title is cleared."""
    articles = [
        element
        for element in page.with_role("article", "suspect")
        if element.tag == "article"
    ]
    if all(element.role == "suspect" for element in articles):
        for element in articles:
            element.role = "article" if element.holds_any(titles) else "suspect"
    return [element for element in articles if element.role == "article"]


def read_content(source: str) -> PageContent:
    """Extract a page's candidate article blocks, with character references decoded and whitespace collapsed."""
    page = _ParsedPage(source)
    titles = [index for index, block in enumerate(page.blocks) if block.tag == "h1"]
    headings = [
        index for index, block in enumerate(page.blocks) if block.tag in HEADINGS
    ]
    articles = _find_article_elements(page, titles)
    content_blocks = _find_content_blocks(page, articles, titles, set(headings))

    # If the longest article has a heading, treat articles without one as comments and drop them.
    if len(articles) > 1 and max(articles, key=page.measure(content_blocks)).holds_any(
        headings
    ):
        content_blocks -= _collect_block_indices(
            [element for element in articles if not element.holds_any(headings)]
        )

    def text_length(block_indices: set[int]) -> int:
        return sum(len(page.blocks[index].text) for index in block_indices)

    # Prefer the declared article or main section. Fall back to the smallest container with a title and most of the text.
    prose_blocks = content_blocks - page.mostly_links
    article_blocks = _collect_block_indices(page.with_role("article")) & content_blocks
    is_declared = bool(
        _collect_block_indices(articles) & content_blocks
    ) or 2 * text_length(article_blocks) > text_length(prose_blocks)
    selected = (
        article_blocks
        if is_declared
        else _collect_block_indices(page.with_role("main")) & prose_blocks
    )
    if not selected:
        prose_length = page.measure(prose_blocks)
        total_prose_length = text_length(prose_blocks)
        containers = (
            e for e in page.elements if e.tag in _CONTAINER_TAGS and len(e.blocks) > 1
        )
        candidates = (
            e
            for e in containers
            if e.holds_any(titles or headings)
            and 2 * prose_length(e) > total_prose_length
        )
        selected = next(
            (prose_blocks.intersection(e.blocks) for e in candidates), prose_blocks
        )
    if (
        selected
        and selected.isdisjoint(titles)
        and (first_index := min(selected)) not in headings
    ):
        selected |= prose_blocks.intersection(
            titles, range(first_index - _MAX_TITLE_DISTANCE, first_index)
        )
    return PageContent(page.blocks, sorted(selected), is_declared)
