"""Extract the main text of web pages using their line-block distribution (Chen, 2010).

Stripping the markup leaves lines of text, with blank lines in place of the markup. Summing line
lengths over a sliding window gives a text density curve that rises sharply at the start of the
article and drops to zero at its end. The text between those two points is kept.

A link list or a change of container can also drop the density to zero inside an article. The
largest region is therefore only used to locate the article, and other regions are selected by
their position relative to it.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from duetally.llm.batches import with_arrow_columns
from duetally.llm.documents import sanitise_text
from duetally.llm.html_lines import Container, Element, Line, parse_page_lines

WINDOW_LINES = 2

# A region is dense if its text density reaches this fraction of the page's peak.
SURGE_THRESHOLD_RATIO = 0.25

# A region unrelated to the main one is kept if it is dense and has this fraction of its length.
TEXT_MASS_RATIO = 0.6

# Markup hints only decide between regions of comparable size. The score is multiplied by this
# weight for declared main content and divided by it for suspected boilerplate.
HINT_WEIGHT = 3

# Smoothing term added to each region's length before weighting, so short regions score similarly.
# Also the minimum length for a suspected boilerplate region to qualify as the article.
SUBSTANTIAL_TEXT_CHARS = 200

# Outside an article, a line above this link density is treated as navigation and given length 0.
MAX_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each page's main `text`, extracted from its full html, and `n_chars` in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. One <br> counts as whitespace and two end a block. Null html and pages without
    content yield empty text. Malformed markup is parsed on a best-effort basis. Rows are processed
    independently, empty input gives empty output, and existing columns of the same name are
    overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        texts = [extract_page_text(html) for html in html_batch.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return with_arrow_columns(
        pages, sanitise_text("html"), extract_batch, "text string, n_chars long"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    lines, lengths = _line_length_distribution(
        _remove_boilerplate(parse_page_lines(html))
    )
    article_regions = (
        lines[region] for region in _select_article_regions(lines, lengths)
    )
    return "\n\n".join(
        line.text for region in article_regions for line in region if line
    )


def find_dense_regions(
    lengths: list[int], share: float = SURGE_THRESHOLD_RATIO
) -> Iterator[slice]:
    """Yield a slice for each run of nonzero text density that reaches `share` of the peak."""
    prefix_sums = list(accumulate([*lengths, *[0] * WINDOW_LINES], initial=0))
    densities = [
        end - start for start, end in zip(prefix_sums, prefix_sums[WINDOW_LINES:])
    ]
    threshold = share * max(densities)
    region_start, is_dense = None, False
    for index, density in enumerate(densities):
        if not density:
            if is_dense:
                yield slice(region_start, index)
            region_start, is_dense = None, False
            continue
        if region_start is None and lengths[index]:
            region_start = index
        is_dense = is_dense or density >= threshold


def _line_length_distribution(
    parsed_lines: list[Line],
) -> tuple[list[Line | None], list[int]]:
    lines = list(_with_blank_lines(parsed_lines))
    return lines, [_line_length(line) if line else 0 for line in lines]


def _remove_boilerplate(parsed_lines: list[Line]) -> list[Line]:
    """Drop suspected boilerplate elements, except those that wrap the highest-scoring region."""
    if not any(line.element.doubt for line in parsed_lines):
        return parsed_lines
    lines, lengths = _line_length_distribution(parsed_lines)

    def score(region: slice) -> float:
        element = lines[region.start].element
        n_chars = sum(lengths[region])
        return _score_region(element, n_chars) * (
            (n_chars >= SUBSTANTIAL_TEXT_CHARS) / HINT_WEIGHT if element.doubt else 1
        )

    best = max(find_dense_regions(lengths, share=0), key=score, default=None)
    wrappers = [lines[best.start].element.doubt if best and score(best) else None]
    while wrappers[-1]:
        wrappers.append(wrappers[-1].parent)
    allowed_wrappers = set(wrappers)
    return [line for line in parsed_lines if line.element.doubt in allowed_wrappers]


def _score_region(element: Element, n_chars: int) -> int:
    return (n_chars + SUBSTANTIAL_TEXT_CHARS) * (HINT_WEIGHT if element.declared else 1)


def _select_article_regions(
    lines: list[Line | None], lengths: list[int]
) -> list[slice]:
    """Select the regions that make up the main text, locating each by its longest line.

    Regions in the declared main content or in the main region's container are kept regardless of
    length. Regions next to that container are kept if their class or id marks them as part of an
    article, if they are dense, or if they share its wrapper and have the same text structure.
    """
    regions = list(find_dense_regions(lengths, share=0))
    if len(regions) < 2:
        return regions

    def count_chars(region: slice) -> int:
        return sum(lengths[region])

    def find_longest_line(region: slice) -> int:
        return max(range(region.start, region.stop), key=lengths.__getitem__)

    dense_regions = {region.start: region for region in find_dense_regions(lengths)}
    candidates = [
        r
        for r in regions
        if r.start in dense_regions or lines[r.start].element.declared
    ]
    main_region = max(
        candidates, key=lambda r: _score_region(lines[r.start].element, count_chars(r))
    )
    min_chars = TEXT_MASS_RATIO * count_chars(main_region)
    main_element = lines[find_longest_line(main_region)].element
    spans = _container_line_ranges(lines)
    main_container = parent = main_element.container
    # Skip wrappers with no other content when looking for the parent.
    while not parent.layout and spans[parent] == spans[main_container]:
        parent = parent.parent

    def is_article_region(region: slice) -> bool:
        index = find_longest_line(region)
        is_dense = region.start in dense_regions
        element = lines[index].element
        if main_element.declared and not element.declared:
            return False
        if region == main_region or is_dense and count_chars(region) >= min_chars:
            return True
        if index in spans[main_container] and not main_container.layout:
            return True
        if element.declared:
            # A separate article below the density threshold is treated as a teaser.
            return is_dense or not element.in_article
        same_structure = (
            element.container is main_container
            or element.place is main_element.place
            and element.bare == main_element.bare
        )
        is_continuation = (
            is_dense and same_structure
            if parent.layout
            else is_dense or element.bare == main_element.bare
        )
        return index in spans[parent] and (element.container.named or is_continuation)

    return list(filter(is_article_region, regions))


def _container_line_ranges(lines: list[Line | None]) -> dict[Container, range]:
    """Map each container to the range of line indices it spans, including its descendants."""
    line_containers = [
        (index, line.element.container) for index, line in enumerate(lines) if line
    ]
    first_line, last_line = {}, {}
    for bounds, ordered in (first_line, line_containers), (
        last_line,
        reversed(line_containers),
    ):
        for index, container in ordered:
            while container and container not in bounds:
                bounds[container] = index
                container = container.parent
    return {
        container: range(first, last_line[container] + 1)
        for container, first in first_line.items()
    }


def _line_length(line: Line) -> int:
    element = line.element
    links_allowed = element.in_article or element.heading and element.declared
    if line.link_share > MAX_LINK_DENSITY and not links_allowed:
        return 0
    return len(line.text)


def _with_blank_lines(lines: list[Line]) -> Iterator[Line | None]:
    for previous, line in zip([*lines[:1], *lines], lines):
        yield from [None] * _count_blank_lines(previous.element, line.element)
        yield line


def _count_blank_lines(previous: Element, current: Element) -> int:
    """Count the blank lines to insert between two lines, one per container boundary.

    A heading stays attached to the text that follows. Siblings with the same tag and class count
    as one container if their text structure matches, e.g. when a page wraps each paragraph.
    """
    if previous.declared != current.declared or previous.doubt is not current.doubt:
        return WINDOW_LINES
    if previous.heading or previous.container is current.container:
        return 0
    if previous.place is current.place and previous.bare != current.bare:
        return WINDOW_LINES
    return previous.place.distance(current.place, WINDOW_LINES)
