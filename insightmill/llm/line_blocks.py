"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup produces one line per text block, with blank lines between page sections. Line lengths
summed over a sliding window rise sharply where prose begins and drop to zero where it ends. The main text
runs from the start of the first dense span to the end of the last one in the highest-scoring section,
including links and short lines. The job is a single pass with no shuffle and is linear in page size.

Boilerplate elements are removed with the markup, regardless of length. They are detected by tag, by role,
by being hidden, or by a class or id that only indicates boilerplate. Headings, inline elements and code are
never filtered by class or id.
"""

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from insightmill.llm.arrow_batches import iter_bounded_slices

# Matches comments, raw-text elements, tags and text. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | (?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Decimal character references too long for any code point, which can exceed Python's digit limit for int parsing.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML elements grouped by their function in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary th tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation toolbar".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_NAME_CHECKED_TAGS = _CONTAINER_TAGS | {"dl", "figure", "li", "ol", "p", "tr", "ul"}

# A class or id marks boilerplate if it has at least one boilerplate word and all its other words are layout words.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert adverts advertisement advertisements advertising alert banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright dialog disqus footer gdpr masthead
    menu modal nav navbar navigation newsletter notice notices pagination popup promo rail recommended related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget
    widgets""".split()
)
_LAYOUT_WORDS = frozenset(
    """and area article articles bar block body bottom box button buttons col column container entry form global
    google icons inline inner item items left legal link links list main message mobile outer overlay page panel post
    posts primary privacy reader readers right secondary section site slot sticky stories story text thread top unit
    user wrap wrapper""".split()
)
# On a <p> element, these words indicate an author's callout rather than boilerplate.
_CALLOUT_WORDS = frozenset(["alert", "notice"])
# Exact class or id values that mark an element as content.
_CONTENT_NAMES = frozenset(
    "article article-body content entry entry-content layout main page post post-content story wrapper".split()
)

# Number of blank lines inserted between two page sections.
GAP_LINES = 3
# Length bonus, in characters, for a headline and for each line in an <article>.
CREDIT = 80
# Score multiplier for ranking page sections, applied once for each of <main>, <article> and a headline.
_EMPHASIS = 6


@dataclass(eq=False)
class Box:
    """A container element and its token range. Containers of the same `kind` have the same tag and class."""

    kind: str = ""
    parent: "Box | None" = None
    start: int = 0
    stop: float = math.inf


@dataclass(eq=False)
class _Named:
    """An element with a boilerplate class or id. It is treated as a wrapper if it contains the main content."""

    parent: "_Named | None"
    is_wrapper: bool = False


class _Element(NamedTuple):
    """An open element and its inherited state. `furniture` is the tag that hides its text; `link` is its link's id."""

    box: Box
    tag: str = ""
    paragraph: str = ""
    furniture: str = ""
    named: _Named | None = None
    link: int = 0
    in_main: bool = False
    in_article: bool = False
    in_code: bool = False


class Line(NamedTuple):
    """A text block with its effective `length`, its container, and its paragraph tag, if any."""

    text: str = ""
    length: int = 0
    box: Box | None = None
    paragraph: str = ""
    emphasis: int = 1

    def is_beside(self, other: "Line") -> bool:
        """Return whether both lines are in the same container or in similar siblings, such as article sections."""
        same_kind = (self.box.kind, bool(self.paragraph)) == (
            other.box.kind,
            bool(other.paragraph),
        )
        is_distinctive = not self.paragraph or self.box.kind not in ("div", "td")
        return self.box is other.box or (
            self.box.parent is other.box.parent and same_kind and is_distinctive
        )

    def is_around(self, other: "Line") -> bool:
        """Return whether this line is a paragraph in a non-root container that encloses `other`."""
        return (
            bool(self.paragraph and self.box.parent)
            and self.box.start <= other.box.start < self.box.stop
        )

    def shares_part(self, other: "Line") -> bool:
        """Return whether both lines belong to the same page section."""
        return self.is_beside(other) or self.is_around(other) or other.is_around(self)


def extract_main_text(
    pages: DataFrame, window: int = 3, min_chars: int = 80
) -> DataFrame:
    """Return `(page_id, url, text)` for each `(page_id, url, html)` row, regardless of its id.

    `window` is the sliding window size in lines, and `min_chars` is the window total at which text counts as
    prose. If a page never reaches it, the page's peak total is used instead. Blocks are separated by a blank
    line. A null page, or one without main text, yields an empty string. Malformed markup is parsed on a
    best-effort basis, pages are never truncated, and ties go to the first section. Other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches, "text"):
            texts = [
                extract_page_text(page or "", window, min_chars)
                for page in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    input_df = pages.select("page_id", "url", col("html").cast("string").alias("text"))
    return input_df.mapInArrow(extract_batches, input_df.schema)


def extract_page_text(page: str, window: int = 3, min_chars: int = 80) -> str:
    """Return the text from the first through the last dense span of the section with the highest-scoring span."""
    lines = strip_markup(page)
    spans = list(find_dense_spans([line.length for line in lines], window, min_chars))
    if not spans:
        return ""
    best_line = max(
        (_representative_line(lines[span]) for span in spans),
        key=lambda line: line.length,
    )
    main_spans = [
        span
        for span in spans
        if any(line.length and line.shares_part(best_line) for line in lines[span])
    ]
    return "\n\n".join(
        line.text
        for line in lines[main_spans[0].start : main_spans[-1].stop]
        if line.text
    )


def find_dense_spans(
    lengths: list[int], window: int, min_chars: int
) -> Iterator[slice]:
    """Yield spans that start where the window sum reaches `min_chars` (or its peak, if lower) and end where it is 0."""
    prefix_sums = list(accumulate([*lengths, *[0] * window], initial=0))
    window_sums = [
        end - start
        for start, end in zip(prefix_sums, prefix_sums[window:], strict=False)
    ]
    threshold, start = min(min_chars, max(window_sums)), None
    for index, total in enumerate(window_sums):
        if start is None and total and total >= threshold and lengths[index]:
            start = index
        elif start is not None and not total:
            yield slice(start, index)
            start = None


def strip_markup(page: str) -> list[Line]:
    """Return one line per non-boilerplate text block, with blank lines between sections except after a headline."""
    lines: list[Line] = []
    # Parse the whole page first, since an element with a boilerplate name may later turn out to be a wrapper.
    for block in list(_blocks(page)):
        if line := _build_line(
            [
                fragment
                for fragment in block
                if not fragment[1].named or fragment[1].named.is_wrapper
            ]
        ):
            if (
                lines
                and not line.shares_part(lines[-1])
                and (lines[-1].paragraph != "h1" or line.paragraph == "h1")
            ):
                lines += [Line()] * GAP_LINES
            lines.append(line)
    return lines


def _representative_line(span_lines: list[Line]) -> Line:
    """Return a line from the span's highest-scoring container, with its `length` set to that score.

    Paragraphs are scored per container, so a series of separate comments does not add up to a high score.
    """
    scores, line_by_container = Counter(), {}
    for line in filter(lambda line: line.length, span_lines):
        container = line.box if line.paragraph else (line.box.parent, line.box.kind)
        scores[container] += line.length * line.emphasis
        line_by_container[container] = line
    ((container, score),) = scores.most_common(1)
    return line_by_container[container]._replace(
        length=score * _EMPHASIS ** any(line.paragraph == "h1" for line in span_lines)
    )


def _blocks(page: str) -> Iterator[list[tuple[str, _Element]]]:
    """Yield the visible text fragments of each block. Two consecutive <br> tags also end a block."""
    stack = [_Element(Box())]
    open_tags = Counter()
    fragments = []
    after_break = False
    has_headline = False

    def close_tag(tag: str, token_index: int) -> None:
        while open_tags[tag]:
            closed = stack.pop()
            open_tags[closed.tag] -= 1
            if closed.box is not stack[-1].box:
                closed.box.stop = token_index
            if closed.tag == tag:
                return

    for token_index, token in enumerate(_MARKUP.finditer(page), 1):
        tag, text = (token["tag"] or "").lower(), token["text"]
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if (text or tag == "br") and not stack[-1].furniture:
            fragments.append((text or " ", stack[-1]))
        if fragments and (is_block or (tag == "br" and after_break)):
            yield fragments
            fragments = []
        after_break = tag == "br" or (after_break and not (text or "").strip())
        if token["end"] or (tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag):
            close_tag(tag, token_index)
        if (
            tag
            and not token["end"]
            and tag not in _VOID_TAGS
            and token["attributes"][-2:] not in ("/", " /", '"/', "'/")
        ):
            if is_block:
                close_tag("p", token_index)
            stack.append(
                opened := _open_element(
                    tag, token["attributes"], stack[-1], token_index
                )
            )
            open_tags[tag] += 1
            is_headline = tag == "h1" and opened.in_article and not has_headline
            has_headline |= is_headline
            if opened.in_main and not stack[-2].in_main:
                _mark_wrappers(opened)
            elif is_headline:
                _mark_wrappers(next(element for element in stack if element.in_article))
    yield fragments


def _mark_wrappers(content: _Element) -> None:
    ancestor = content.named
    while ancestor and not ancestor.is_wrapper:
        ancestor.is_wrapper = True
        ancestor = ancestor.parent


def _open_element(
    tag: str, attribute_text: str, parent: _Element, token_index: int
) -> _Element:
    normalized = _CAMEL_CASE_BOUNDARY.sub("-", attribute_text).lower()
    attributes = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(normalized)
    }
    is_main = tag == "main" or attributes.get("role") == "main"
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    is_container = tag in _CONTAINER_TAGS and not parent.in_article
    # Some sites wrap the whole page, including the main content, in a single <form>.
    is_content = is_main or (
        parent.furniture == "form"
        and (tag == "article" or not _CONTENT_NAMES.isdisjoint(names))
    )
    inherited_tag = "" if is_content else parent.furniture
    hides_text = (
        not is_main
        and inherited_tag in ("", "form")
        and _is_boilerplate(tag, attributes, parent)
    )
    return _Element(
        (
            Box(f"{tag} {attributes.get('class', '')}".strip(), parent.box, token_index)
            if is_container
            else parent.box
        ),
        tag,
        paragraph=(
            tag if tag in _PARAGRAPH_TAGS else "" if is_container else parent.paragraph
        ),
        furniture=tag if hides_text else inherited_tag,
        named=(
            _Named(parent.named)
            if not is_main and _has_boilerplate_name(tag, names, parent)
            else parent.named
        ),
        link=token_index if tag == "a" and "href" in attributes else parent.link,
        in_main=parent.in_main or is_main,
        in_article=parent.in_article or tag == "article",
        in_code=parent.in_code or tag in ("code", "pre"),
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: _Element) -> bool:
    if tag in ("html", "body"):
        return False
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return True
    is_page_header = tag == "header" and not (parent.in_article or parent.in_main)
    return is_page_header or not _BOILERPLATE_ROLES.isdisjoint(
        attributes.get("role", "").split()
    )


def _has_boilerplate_name(tag: str, names: list[str], parent: _Element) -> bool:
    is_top_level_article = tag == "article" and not parent.in_article
    if (
        not names
        or tag not in _NAME_CHECKED_TAGS
        or parent.in_code
        or is_top_level_article
        or _CONTENT_NAMES & {*names}
    ):
        return False
    keywords = _BOILERPLATE_WORDS - _CALLOUT_WORDS if tag == "p" else _BOILERPLATE_WORDS
    for name in names:
        words = set(re.findall("[a-z]+", name))
        if words & keywords and words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS:
            return True
        if (
            "header" in words
            and words <= {"header", "site", "top"}
            and not (parent.in_article or parent.in_main)
        ):
            return True
    return False


def _build_line(fragments: list[tuple[str, _Element]]) -> Line | None:
    """Join text fragments into a line, or return None if the result is blank.

    Outside an article, a line with high link density adds no length, unless it is a heading or paragraph with one link.
    """
    decoded = [
        (html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text)), element)
        for text, element in fragments
    ]
    text = " ".join("".join(text for text, _ in decoded).split())
    if not text:
        return None
    first = fragments[0][1]
    links = {element.link for _, element in fragments} - {0}
    non_link_chars = sum(
        len(text.strip(" \t\r\n|")) for text, element in decoded if not element.link
    )
    is_prose = (
        first.in_article
        or 5 * non_link_chars >= len(text)
        or (first.paragraph in _PROSE_TAGS and len(links) == 1)
    )
    length = len(text) * is_prose + CREDIT * (
        first.in_article or first.paragraph == "h1"
    )
    return Line(
        text,
        length,
        first.box,
        first.paragraph,
        _EMPHASIS ** (first.in_main + first.in_article),
    )
