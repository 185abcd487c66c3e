"""Extract the main text of web pages using line-block text density.

Markup is stripped, leaving one line per text block. Menus and transitions between containers add
blank lines. Line lengths are summed over a sliding window. A region is a run of lines in which
that sum reaches a threshold, and it ends where the sum drops to zero. The article consists of the
highest-scoring region, its title and any dense regions that continue it.

A label such as ``sidebar`` only marks an element as suspected boilerplate: its text is dropped if
the article is found elsewhere, and kept if the article is found inside it.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelstage.llm.batches import map_text_batches
from reelstage.llm.corpus import text_or_empty, read_corpus_table

# Every alternative also terminates at end of input, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LABEL = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""(?:^|\s)hidden(?:$|[=/]|\s+(?=[\w-]+=))|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)

# HTML tags, grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote figcaption caption address dt dd summary".split()
)
_GROUP_TAGS = set(
    "ul ol dl li table thead tbody tfoot tr td th figure details hgroup".split()
)
_CONTAINER_TAGS = set("html body div section article main center fieldset".split())
_BOILERPLATE_TAGS = set("nav aside header footer menu dialog".split())
_CONTROL_TAGS = set("button select svg template canvas object video audio".split())
_BLOCK_TAGS = (
    _PROSE_TAGS | _GROUP_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"hr", "form"}
)
_BOILERPLATE_CANDIDATE_TAGS = _BLOCK_TAGS - {"html", "body", "main"}
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Generic words that are ignored when checking a label for boilerplate.
_NEUTRAL_WORDS = set(
    """area articles bar block body bottom box button buttons container content form global icons
    inner item items left link links list main page panel post posts primary right secondary section
    site slot stories text thread top unit wrap wrapper""".split()
)
# Matches copyright and cookie notices.
_LEGAL_NOTICE = re.compile(
    r"©|\bcopyright (?:\(c\) )?\d|all rights reserved|\b(?:uses?|accept|our) cookies",
    re.IGNORECASE,
)
_LEGAL_NOTICE_MAX_CHARS = 300
# Score multiplier, applied once for an <article> or <main> container and once for a title.
# A region with both outranks any region without both.
_PREFERENCE_FACTOR = 3
# Maximum number of lines between a title and the article body, such as a byline and a lead.
_LEAD_LINES = 3


@dataclass(eq=False)
class _Element:
    """A parsed HTML element.

    ``container`` is the element its children's lines belong to; an article has only one container.
    ``doubt`` is the nearest suspected boilerplate element among this one and its ancestors.
    ``start`` is the number of preceding lines, and ``own_lines`` spans the lines that belong to it.
    """

    name: str
    parent: "_Element | None"
    label: str = ""
    is_furniture: bool = False
    container: "_Element | None" = None
    doubt: "_Element | None" = None
    has_title: bool = False
    start: int = 0
    own_lines: range = range(0)

    def ancestry(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False)
class _Line:
    """The text of one block, empty for menus. Links and legal notices add no ``weight``."""

    text: str
    weight: int
    element: _Element
    container: _Element


class _Region(NamedTuple):
    """The lines in ``[start, end)``, where ``core`` is the line with the highest weight."""

    start: int
    end: int
    weight: int
    core: _Line
    is_titled: bool
    is_declared: bool

    def merit(self) -> tuple[bool, int]:
        boost = _PREFERENCE_FACTOR ** (self.is_titled + self.is_declared)
        return self.is_titled and self.is_declared, boost * self.weight


def find_line_block_regions(
    lengths: Sequence[int], window: int, threshold: int
) -> Iterator[range]:
    """Yield line ranges in which the sliding-window sum of ``lengths`` reaches ``threshold``.

    Each range extends until the sum drops to zero and excludes leading and trailing blank lines.
    """
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    region_start, reached_threshold = None, False
    for line_idx, (start_sum, end_sum) in enumerate(
        zip(prefix_sums, prefix_sums[window:])
    ):
        reached_threshold |= end_sum - start_sum >= max(threshold, 1)
        if end_sum == start_sum:
            if reached_threshold:
                yield range(region_start, line_idx)
            region_start, reached_threshold = None, False
        elif region_start is None and lengths[line_idx]:
            region_start = line_idx


def extract_page_text(page: str, window: int = 3, threshold: int = 80) -> str:
    """Extract the article text from one page, with blocks separated by blank lines.

    A region needs ``threshold`` non-link characters within ``window`` lines. The threshold is
    capped at the length of the page's longest line or of a title, so short articles are found too.
    """
    lines, has_article_tag = _strip_markup(page)
    regions = _find_regions(lines, window, threshold)
    if candidates := [
        region for region in regions if region.is_titled or region.is_declared
    ]:
        best_candidate = max(
            candidates,
            key=lambda r: (r.merit()[0], not r.core.element.doubt, r.merit()),
        )
        allowed_elements = {None, *best_candidate.core.element.ancestry()}
        regions = [
            region
            for region in regions
            if region.core.element.doubt in allowed_elements
        ]
    elif has_article_tag:
        regions = [region for region in regions if not region.core.element.doubt]
    if not regions:
        return ""

    # Drop suspected boilerplate lines so that an article split by an ad merges into one region.
    core_line = max(regions, key=_Region.merit).core
    allowed_elements = {None, *core_line.element.ancestry()}
    lines = [line for line in lines if line.element.doubt in allowed_elements]
    regions, core_idx = _find_regions(lines, window, threshold), lines.index(core_line)
    start, end = _extend_main_region(
        regions, sum(r.end <= core_idx for r in regions), lines, threshold
    )
    article_lines = lines[_find_article_start(lines, start, core_idx) : end]
    return "\n\n".join(line.text for line in article_lines if line.text)


def extract_main_text(
    pages: DataFrame, window: int = 3, threshold: int = 80
) -> DataFrame:
    """Add ``text``, the main text of the full ``html``, and ``n_chars``, its code point count.

    Character references are decoded and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages produce an empty string, and malformed markup is parsed on a
    best-effort basis. If regions tie, the first is selected. Returns one row per input row,
    including duplicates. Other columns are preserved; existing ``text`` and ``n_chars`` columns are
    replaced.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, window, threshold) for page in batch.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", map_text_batches(extract_batch, text_or_empty("html"), "string")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of every page."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _find_regions(lines: list[_Line], window: int, threshold: int) -> list[_Region]:
    """Find dense text regions, counting markup boundaries as blank lines."""
    lengths, line_indices = [], []
    for line_idx, line in enumerate(lines):
        num_blanks = _count_blank_lines(lines[line_idx - 1], line) if line_idx else 0
        lengths += [0] * num_blanks + [line.weight]
        line_indices += [line_idx] * (num_blanks + 1)
    preferred_weights = [
        line.weight
        for line in lines
        if line.element.name == "h1" or _is_in_main_container(line)
    ]
    regions = []
    for span in find_line_block_regions(
        lengths, window, min(threshold, max(lengths, default=0), *preferred_weights)
    ):
        start = line_indices[span[0]]
        end = line_indices[span[-1]] + 1
        region_lines = lines[start:end]
        core_line = max(region_lines, key=lambda line: line.weight)
        weight = sum(line.weight for line in region_lines)
        is_titled = any(line.element.name == "h1" for line in region_lines)
        is_titled &= weight >= threshold or _is_in_main_container(core_line)
        regions.append(
            _Region(
                start,
                end,
                weight,
                core_line,
                is_titled,
                _is_in_main_container(core_line),
            )
        )
    return regions


def _is_in_main_container(line: _Line) -> bool:
    return line.container.name in ("article", "main")


def _count_blank_lines(prev_line: _Line, line: _Line) -> int:
    """Return the number of blank lines that represent the markup between two lines.

    Sibling sections with the same tag and label get a small gap so that they stay in one region.
    """
    prev_container = prev_line.container
    container = line.container
    if prev_line.element.doubt is not line.element.doubt:
        return 3
    if prev_container is container:
        return 0 if line.text or prev_container.name == "article" else 2
    if (
        "article" in (prev_container.name, container.name)
        or prev_container.has_title
        and _parent_container(container) is not prev_container
    ):
        return 3
    if (
        _parent_container(prev_container) is container
        or _parent_container(container) is prev_container
    ):
        return 2
    is_section = prev_container.name == "section" or (
        prev_container.name == "div" and prev_container.label
    )
    is_matching_sibling = (
        prev_container.parent,
        prev_container.name,
        prev_container.label,
    ) == (container.parent, container.name, container.label)
    return 1 if is_section and is_matching_sibling else 3


def _parent_container(container: _Element) -> _Element | None:
    return container.parent and container.parent.container


def _extend_main_region(
    regions: list[_Region], main_idx: int, lines: list[_Line], threshold: int
) -> tuple[int, int]:
    """Return the line span of the main region and the adjacent dense regions that continue it.

    A continuation is in the same container (for example, after a list of links) or in a sibling.
    """
    main_region = regions[main_idx]

    def is_continuation(boundary_line: _Line, candidate: _Region) -> bool:
        container = boundary_line.container
        candidate_container = candidate.core.container
        if candidate.weight < 2 * threshold:
            return False
        if container is candidate_container:
            return True
        is_complete = (
            container.has_title and main_region.end - main_region.start > _LEAD_LINES
        )
        if (
            is_complete
            or container.name in ("article", "td")
            or container.parent is not candidate_container.parent
        ):
            return False
        return candidate.weight >= (
            main_region.weight if container.has_title else main_region.weight / 2
        )

    first = last = main_idx
    while first and is_continuation(lines[regions[first].start], regions[first - 1]):
        first -= 1
    while last + 1 < len(regions) and is_continuation(
        lines[regions[last].end - 1], regions[last + 1]
    ):
        last += 1
    return regions[first].start, regions[last].end


def _find_article_start(lines: list[_Line], start: int, core_idx: int) -> int:
    """Return the article's first line index, preferring a title in or just before its region."""
    title_indices = [
        k for k in range(start, core_idx + 1) if lines[k].element.name == "h1"
    ]
    if title_indices:
        return (
            start if lines[core_idx].container.name == "article" else title_indices[0]
        )
    for line_idx in reversed(range(max(start - _LEAD_LINES - 1, 0), start)):
        if not lines[line_idx].text:
            break
        if lines[line_idx].element.name == "h1":
            return line_idx
    return start - (start > 0 and lines[start - 1].element.name == "h2")


def _reassign_embedded_lines(lines: list[_Line], elements: list[_Element]) -> None:
    """Reassign content between two lines of a container, such as a figure, to that container."""
    container_overrides: dict[_Element, _Element] = {}
    for element in elements:
        parent_container = element.parent.container
        is_enclosed = (
            parent_container.own_lines.start
            < element.start
            < parent_container.own_lines.stop
        )
        if element.parent in container_overrides:
            container_overrides[element] = container_overrides[element.parent]
        elif (
            is_enclosed
            and parent_container.name not in ("", "html", "body")
            and element.name != "article"
        ):
            container_overrides[element] = parent_container
    for line in lines:
        line.container = container_overrides.get(line.container, line.container)


def _strip_markup(page: str) -> tuple[list[_Line], bool]:
    """Return one line per non-boilerplate text block, and whether the page has an ``<article>``."""
    root = _Element("", None)
    root.container = root
    stack, open_tag_counts, elements, lines = [root], Counter(), [], []
    text_buffer, num_links, link_chars, in_link, skip_depth = [], 0, 0, False, 0

    def flush_line() -> None:
        nonlocal num_links, link_chars, in_link
        element = stack[skip_depth - 1]
        if not element.is_furniture and (
            text := " ".join("".join(text_buffer).split())
        ):
            # Treat text directly in an unlabelled <div> or <td> as a paragraph of its parent.
            is_paragraph = element.name in ("div", "td") and not element.label
            container = (element.parent if is_paragraph else element).container
            line = _Line(text, max(len(text) - link_chars, 1), element, container)
            if _is_menu(line, num_links, link_chars):
                line.text, line.weight = "", 0
            elif _is_legal_notice(line):
                line.weight = 0
            else:
                start = container.own_lines.start if container.own_lines else len(lines)
                container.own_lines = range(start, len(lines) + 1)
            lines.append(line)
        text_buffer.clear()
        num_links, link_chars, in_link = 0, 0, False

    def close_tag(tag: str) -> None:
        nonlocal skip_depth
        while open_tag_counts[tag]:
            closed = stack.pop()
            open_tag_counts[closed.name] -= 1
            skip_depth = skip_depth if skip_depth < len(stack) else 0
            if closed.name == tag:
                break

    tokens = _MARKUP.split(page) + [None] * 4
    for text, _, closing_slash, tag, attributes in zip(*[iter(tokens)] * 5):
        if text and not skip_depth:
            text_buffer.append(html.unescape(text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block:
            flush_line()
        elif tag == "br":
            text_buffer.append(" ")
        elif tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
            num_links += in_link
        if closing_slash:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not attributes.endswith(("'/", '"/', " /")):
            if is_block:
                close_tag("p")
                if stack[-1].name in _CLOSED_BY_SIBLING.get(tag, ()):
                    close_tag(stack[-1].name)
            element = _open_element(tag, attributes, stack[-1], len(lines))
            if is_block or element.is_furniture or open_tag_counts[tag]:
                skip_depth = skip_depth or (
                    len(stack) if element.is_furniture and not is_block else 0
                )
                stack.append(element)
                elements.append(element)
                open_tag_counts[tag] += 1
    flush_line()
    _reassign_embedded_lines(lines, elements)
    return lines, any(element.name == "article" for element in elements)


def _is_menu(line: _Line, num_links: int, link_chars: int) -> bool:
    """Return whether a line is a navigation menu, based on link density.

    Prose elements qualify only if they consist of multiple links with short separators.
    """
    if line.element.name in _PROSE_TAGS:
        return num_links > 1 and len(line.text) - link_chars <= 3 * (num_links - 1)
    return 2 * link_chars > len(line.text)


def _is_legal_notice(line: _Line) -> bool:
    is_candidate = (
        line.container.name != "article" and len(line.text) < _LEGAL_NOTICE_MAX_CHARS
    )
    return is_candidate and bool(_LEGAL_NOTICE.search(line.text))


def _open_element(tag: str, attributes: str, parent: _Element, start: int) -> _Element:
    parent_container = parent.container
    element = _Element(
        tag, parent, container=parent_container, doubt=parent.doubt, start=start
    )
    in_article = parent_container.name == "article"
    labels = []
    if "=" in attributes:
        label_text = re.sub(
            r"(?<=[a-z])(?=[A-Z])", "-", " ".join(_LABEL.findall(attributes))
        ).lower()
        labels = [set(re.findall("[a-z]+", label)) for label in label_text.split()]
        element.label = " ".join(sorted(set().union(*labels)))
    in_main_container = parent_container.name in ("article", "main")
    allowed_words = {"header"} if in_main_container else set()
    significant_words = (words - _NEUTRAL_WORDS - allowed_words for words in labels)
    has_boilerplate_label = any(
        words and words <= _BOILERPLATE_WORDS for words in significant_words
    )
    # Following the HTML standard, treat an <article> nested in one that has text as a comment.
    is_comment = tag == "article" and in_article and parent_container.own_lines
    if tag in _BOILERPLATE_CANDIDATE_TAGS and (has_boilerplate_label or tag == "form"):
        element.doubt = element
    element.is_furniture = bool(
        (parent.is_furniture and tag != "main")
        or is_comment
        or tag in _CONTROL_TAGS
        or (tag in _BOILERPLATE_TAGS and not (tag == "header" and in_main_container))
        or (attributes and _HIDDEN.search(attributes))
    )
    # A <td> containing paragraphs acts as a layout column; its direct text belongs to the table.
    if (tag in _CONTAINER_TAGS or tag == "td") and not in_article:
        element.container = element
    if tag == "h1" and not element.is_furniture:
        parent_container.has_title = True
    return element
