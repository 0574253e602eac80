"""HTML parsing into a flat sequence of tag and text tokens, tolerant of malformed markup."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Void elements have no content, raw text elements hold content that is not page text, and inline
# elements do not break a text block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q ruby s samp select small source span strike strong sub sup svg time tt u var "
    "wbr".split()
)
# Block elements that contain or structure body text, and containers that divide a page.
TEXT_BLOCK_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody "
    "td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article body div header html main section".split())
# Elements, ARIA roles and parts of class names or ids that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_HINTS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "gdpr header hidden masthead menu menubar modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

BOILERPLATE_PLACEHOLDER = "<furniture>"

_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)"
    r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Ignore class names that describe the article (e.g. has-sidebar) or identify its own header.
_IGNORED_HINT = re.compile(
    r"\b((category|has|no|tag|with)[-_]\S+|(article|entry|post)[-_]+header)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
_ARTICLE_MARKER_TAGS = ("article", "main", "h1")
_HEADING_TAGS = ("h1", "h2")
_TRACKED_TAGS = CONTAINER_TAGS.union(_HEADING_TAGS, ["td"])


class Token(NamedTuple):
    """A tag or text token. ``kind`` starts with ``<`` for tags; for text it is the parent's kind."""

    kind: str
    text: str = ""
    words: int = 0
    ends_block: bool = False


_TAGS = {
    n: Token(f"<{n}>", ends_block=n not in INLINE_TAGS)
    for n in INLINE_TAGS | TEXT_BLOCK_TAGS | CONTAINER_TAGS
}


class Page(NamedTuple):
    """A tokenized page with two candidate token ranges for the article.

    ``landmark`` is the range explicitly marked up as the article, if any. ``core`` is the smallest
    container holding both the largest body of text and its heading, falling back to the whole page.
    """

    tokens: list[Token]
    landmark: range | None
    core: range


class _Element(NamedTuple):
    name: str
    is_furniture: bool
    start: int
    end: int = 0


def _lex(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield (preceding text, tag name, is_closing, attributes) for each tag."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        closing_slash, name, attributes = match.groups()
        name = name and name.lower()
        if name in RAW_TEXT_TAGS:
            if not closing_slash and not attributes.endswith("/"):
                pos = _RAW_TEXT_END[name].search(html, pos).end()
            name = None
        yield text, name, bool(closing_slash), attributes
    yield html[pos:], None, False, ""


def _extract_hints(attributes: str) -> set[str]:
    hints = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            hints.update(
                map(str.lower, _NAME_PART.findall(_IGNORED_HINT.sub("", value)))
            )
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hints.add("hidden")
    return hints


def _is_boilerplate(name: str, attributes: str, in_landmark: bool) -> bool:
    indicators = (_extract_hints(attributes) & BOILERPLATE_HINTS) | (
        {name} & BOILERPLATE_TAGS
    )
    if in_landmark:
        indicators.discard("header")
    return bool(indicators) and name not in ("html", "body", "main")


def _parse(html: str) -> tuple[list[Token], list[_Element]]:
    """Return all tokens, along with the boilerplate, container and heading elements."""
    tokens = []
    tracked_elements = []
    stack = []
    depth = Counter()

    def close_element(name: str) -> None:
        target_depth = depth[name] - 1
        while depth[name] > target_depth:
            element = stack.pop()
            depth[element.name] -= 1
            if element.is_furniture or element.name in _TRACKED_TAGS:
                tracked_elements.append(element._replace(end=len(tokens)))

    for text, name, is_closing, attributes in _lex(html):
        if text:
            text = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            parent_tag = (
                stack[-1].name if stack and stack[-1].name in TEXT_BLOCK_TAGS else "div"
            )
            tokens.append(
                Token("a" if depth["a"] else parent_tag, text, len(text.split()))
            )
        if name is None:
            continue
        tag = _TAGS.get(name) or _TAGS["div"]
        is_block = name not in INLINE_TAGS
        if is_closing:
            tokens.append(tag)
            if depth[name] and name not in ("body", "html"):
                close_element(name)
            continue
        if stack and (open_tag := stack[-1].name) in _IMPLICITLY_CLOSED_TAGS:
            if open_tag == name or (open_tag == "p" and is_block and name != "br"):
                close_element(open_tag)
        is_boilerplate = _is_boilerplate(
            name, attributes, bool(depth["article"] or depth["main"])
        )
        is_empty = name in VOID_TAGS or (attributes.endswith("/") and name == "svg")
        if not is_empty and (is_block or is_boilerplate or name == "a" or depth[name]):
            stack.append(_Element(name, is_boilerplate, len(tokens)))
            depth[name] += 1
        tokens.append(tag)
    while stack:
        close_element(stack[-1].name)
    return tokens, tracked_elements


def _build_word_counter(tokens: list[Token]) -> tuple[Callable[[_Element], int], int]:
    """Return a function that counts the words in an element, and the page's total word count."""
    prefix_sums = list(accumulate((token.words for token in tokens), initial=0))
    return (
        lambda element: prefix_sums[element.end] - prefix_sums[element.start],
        prefix_sums[-1],
    )


def _collapse_boilerplate(
    tokens: list[Token], elements: list[_Element]
) -> list[_Element]:
    """Collapse each boilerplate element to one tag, in place, and return the remaining elements."""
    count_words, total_words = _build_word_counter(tokens)
    starts = {
        name: [e.start for e in elements if e.name == name]
        for name in _ARTICLE_MARKER_TAGS
    }

    def has_tag(element: _Element, name: str) -> bool:
        return bisect_left(starts[name], element.start) < bisect_left(
            starts[name], element.end
        )

    def wraps_article(element: _Element) -> bool:
        has_most_words = (
            2 * count_words(element) > total_words and element.name != "header"
        )
        return has_tag(element, "main") or (
            has_tag(element, "h1") and (has_tag(element, "article") or has_most_words)
        )

    remaining, skip_until = [], 0
    for element in elements:
        if element.start < skip_until:
            continue
        if element.is_furniture and not wraps_article(element):
            skip_until = element.end
            ends_block = (
                tokens[element.start].ends_block or tokens[element.end - 1].ends_block
            )
            padding = [Token("div")] * (element.end - element.start - 1)
            tokens[element.start : element.end] = [
                Token(BOILERPLATE_PLACEHOLDER, ends_block=ends_block),
                *padding,
            ]
        else:
            remaining.append(element)
    return remaining


def _find_landmark_range(tokens: list[Token], elements: list[_Element]) -> range | None:
    """Return the token range of the best ``article``, falling back to ``main``, or None.

    Candidates are ranked by presence of an ``h1``, then by word count. To qualify, an element must
    contain text and either an ``h1`` or at least a quarter of the page's words.
    """
    count_words, total_words = _build_word_counter(tokens)
    h1_starts = [element.start for element in elements if element.name == "h1"]

    def rank(element: _Element) -> tuple[bool, int]:
        has_heading = bisect_left(h1_starts, element.start) < bisect_left(
            h1_starts, element.end
        )
        return has_heading, count_words(element)

    for name in ("article", "main"):
        if best := max((e for e in elements if e.name == name), key=rank, default=None):
            has_heading, n_words = rank(best)
            if n_words and (has_heading or 4 * n_words >= total_words):
                return range(best.start + 1, best.end)
    return None


def _find_core_range(tokens: list[Token], elements: list[_Element]) -> range:
    count_words, _ = _build_word_counter(
        [t._replace(words=0) if t.kind == "a" else t for t in tokens]
    )
    direct_word_counts, ancestors = {}, []
    for container in (
        element for element in elements if element.name not in _HEADING_TAGS
    ):
        while ancestors and ancestors[-1].end <= container.start:
            ancestors.pop()
        direct_word_counts[container] = count_words(container)
        if ancestors:
            direct_word_counts[ancestors[-1]] -= count_words(container)
        ancestors.append(container)
    body = max(
        direct_word_counts, key=direct_word_counts.get, default=_Element("", False, 0)
    )
    for name in _HEADING_TAGS:
        if heading_starts := [
            e.start for e in elements if e.name == name and e.start < body.end
        ]:
            # Multiple h2 elements are likely the article's section headings, so use the first.
            start = min(
                body.start, heading_starts[-1] if name == "h1" else heading_starts[0]
            )
            if enclosing := [
                c for c in direct_word_counts if c.start <= start and body.end <= c.end
            ]:
                return range(enclosing[-1].start, enclosing[-1].end)
    return range(len(tokens))


def parse_page(html: str) -> Page:
    """Tokenize a page, dropping scripts, styles and comments and collapsing boilerplate to one tag.

    An element that looks like boilerplate is preserved if it wraps the article: that is, if it
    contains ``main``, or an ``h1`` together with an ``article`` or most of the page's words.
    """
    tokens, tracked_elements = _parse(html)
    elements = _collapse_boilerplate(
        tokens, sorted(tracked_elements, key=lambda element: element.start)
    )
    return Page(
        tokens,
        _find_landmark_range(tokens, elements),
        _find_core_range(tokens, elements),
    )
