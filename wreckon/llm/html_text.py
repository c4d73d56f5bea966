"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio, and boilerplate has a low one. Each line's ratio is
smoothed over its neighbors, and two-means clustering finds the threshold between the two classes.
Lines above it identify the content region, which is extracted whole to preserve headings and short
paragraphs. Semantic markup is only used to weight the ratios of an element's lines.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.html_lines import (
    HEADING_TAGS,
    TEXT_TAGS,
    REGION_TAGS,
    Element,
    Line,
    parse_lines,
)
from wreckon.llm.tasks import map_text
from wreckon.operators.columns import named

SIGMA_LINES = 1.0
MAX_LINK_DENSITY = 0.5
MIN_REGION_FRACTION = 0.6
UNDECLARED_WEIGHT = 0.01

# How strongly each tag indicates main content.
CONTENT_TAG_SCORES = dict.fromkeys(HEADING_TAGS, 1) | {"article": 2, "h1": 3}


def _find_content_wrappers(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Find ambiguous boilerplate elements that contain most of the page's text and its top-scoring tag.

    Some sites wrap the whole page in a form, or in a container with a name like "content-sidebar-wrap".
    """
    lengths = Counter()
    scores = Counter()
    candidates = set()
    for line in lines:
        lengths[line.element] += len(line.text) - line.link_length
    for element in reversed(elements[1:]):
        if element.doubtful or not element.furniture:
            lengths[element.parent] += lengths[element]
    for element in reversed(elements[1:]):
        scores[element] = max(scores[element], CONTENT_TAG_SCORES.get(element.tag, 0))
        if (
            element.doubtful
            and lengths[element] > MIN_REGION_FRACTION * lengths[elements[0]]
        ):
            candidates.add(element)
        if element in candidates or not element.furniture:
            scores[element.parent] = max(scores[element.parent], scores[element])
    return {
        element for element in candidates if scores[element] == scores[elements[0]] > 0
    }


def _classify_elements(
    lines: list[Line], elements: list[Element]
) -> tuple[list[str], list[Element], list[bool]]:
    """Return each element's boilerplate type, its region, and whether it is within ``main`` or ``article``.

    ``main`` and an article containing the title do not inherit a boilerplate type. Elements found by
    ``_find_content_wrappers`` have their own type ignored.
    """
    wrappers = _find_content_wrappers(lines, elements)
    content_ancestors = set()
    for element in reversed(elements):
        if element.tag in ("main", "h1") or element in content_ancestors:
            content_ancestors.add(element.parent)

    boilerplate = [""]
    regions = [elements[0]]
    in_content = [False]
    for element in elements[1:]:
        parent_id = element.parent.number
        kind = boilerplate[parent_id] or (
            "" if element in wrappers else element.furniture
        )
        if (
            element.tag == "main"
            or element.tag == "article"
            and element in content_ancestors
        ):
            kind = ""
        elif (
            kind == "form"
            and element in content_ancestors
            or kind == "header"
            and in_content[parent_id]
            and element.tag in HEADING_TAGS
        ):
            kind = ""
        boilerplate.append(kind)
        regions.append(
            element
            if element.tag in REGION_TAGS and regions[parent_id].tag != "article"
            else regions[parent_id]
        )
        in_content.append(in_content[parent_id] or element.tag in ("main", "article"))
    return boilerplate, regions, in_content


def smooth(values: np.ndarray, sigma: float = SIGMA_LINES) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal two-means split with the lower centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    explained = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[explained.argmax()]


def _find_main_regions(
    weights: Counter[Element], elements: list[Element]
) -> list[Element]:
    """Find the innermost element with most of the dense text, plus same-tag, same-class siblings that have some."""
    for element in reversed(elements[1:]):
        weights[element.parent] += weights[element]
    main = next(
        element
        for element in reversed(elements)
        if weights[element] >= MIN_REGION_FRACTION * weights[elements[0]]
    )
    sibling_key = (main.parent, main.tag, main.style)
    if not main.style:
        return [main]
    return [
        element
        for element in elements
        if weights[element]
        and (element.parent, element.tag, element.style) == sibling_key
    ]


def _is_link_list(line: Line) -> bool:
    return line.link_length > MAX_LINK_DENSITY * len(
        line.text
    ) and line.element.tag not in HEADING_TAGS | {"p"}


def _is_title(line: Line) -> bool:
    """Return whether the line is an ``h1``, excluding link-only headings such as a site name."""
    return line.element.tag == "h1" and line.link_length < len(line.text)


def main_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Extract a page's main text, one block per line; empty if all text is in links or boilerplate."""
    lines, elements = parse_lines(html)
    boilerplate, regions, in_content = _classify_elements(lines, elements)
    element_ids = [line.element.number for line in lines]
    line_weights = np.array(
        [
            0 if boilerplate[i] else 1 if in_content[i] else UNDECLARED_WEIGHT
            for i in element_ids
        ]
    )
    lengths = line_weights * [len(line.text) - line.link_length for line in lines]
    if not lengths.any():
        return ""

    ratios = lengths / [max(line.tags, 1) for line in lines]
    # The square root prevents one very long paragraph from forming the upper cluster on its own.
    density = np.sqrt(smooth(ratios, sigma)) * (lengths > 0)
    is_dense = density >= two_means_threshold(density)
    region_weights = Counter()
    for i in np.flatnonzero(is_dense):
        region_weights[regions[element_ids[i]]] += lengths[i]
    in_region = np.zeros(len(elements), bool)
    for region in _find_main_regions(region_weights, elements):
        in_region[region.number : region.last + 1] = True

    candidates = [
        i
        for i, line in enumerate(lines)
        if in_region[element_ids[i]] and line_weights[i] and not _is_link_list(line)
    ]
    confident = [
        i
        for i in candidates
        if is_dense[i]
        or in_content[element_ids[i]]
        or lines[i].element.tag in TEXT_TAGS
    ]
    if not confident:
        return ""
    titles = [
        i for i in range(confident[-1] + 1) if _is_title(lines[i]) and line_weights[i]
    ][-1:]
    selected = {*titles, *(i for i in candidates if confident[0] <= i <= confident[-1])}
    return "\n".join(lines[i].text for i in sorted(selected))


def extract_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = SIGMA_LINES
) -> DataFrame:
    """Add a ``text`` column with each page's main content, without menus, adverts, comments or other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. ``sigma`` is the smoothing width, in lines. Each page is parsed in full and
    independently, with no shuffle. Null or empty pages produce an empty string, and malformed HTML is
    parsed on a best-effort basis. Returns one row per input row, including duplicates; empty input
    gives empty output. Other columns are preserved, but an existing ``text`` column is overwritten.
    """
    if sigma <= 0:
        raise ValueError("The smoothing needs a positive width.")
    return pages.withColumn(
        "text",
        map_text(named(html_column), lambda html: main_text(html, sigma), "string"),
    )


register_pickle_by_value(__name__)
