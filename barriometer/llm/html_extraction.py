"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a weight that
decays at each level. Container scores are then discounted by link density. The highest-scoring container is selected,
together with any siblings that continue its content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.llm.kernels.html_tree import HEADINGS, Element, Page
from barriometer.runtime import repartition_small_scan

# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object search select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice notices pager pagination paywall popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Headings of comment sections (in English, German, French and Spanish) and of related-content sections.
_BOILERPLATE_HEADING = re.compile(
    r"""[\W\d]*+(?:(?:(?:reader|user)s?'?\ )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)
      | leave\ a\ (?:comment|reply) | (?:related|more|recommended)\ (?:articles|posts|stories))[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
_PARAGRAPH_TAGS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "blockquote",
    "figcaption",
    "caption",
    "address",
    "summary",
}
_LISTING_TAGS = frozenset(("div", "section", "ul", "ol", "dl", "table"))
_ENTRY_TAGS = _LISTING_TAGS | {"article", "form"}

_TAG_SCORES = {
    "article": 25,
    "main": 20,
    "div": 5,
    "section": 5,
    "td": 3,
    "ul": -3,
    "ol": -3,
    "dl": -3,
}
_CONTENT_SCORE = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SHORT_PARAGRAPH, _LONG_PARAGRAPH = 25, 80
_MAX_BYLINES = 2
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as ``has-sidebar`` or ``tag-social`` describe an element without identifying its role.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_ATTRIBUTE = re.compile(
    r"(?is)hidden=|aria-hidden=true|style=.*(?:display\s*:\s*none|visibility\s*:\s*hidden)"
)


class _Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article text that :func:`main_text` extracts from ``html``.

    Null is treated as an empty page. Rows are processed independently, so duplicates are preserved. An existing
    ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def main_text_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(source.as_py() or "") for source in sources),
            pa.string(),
            size=len(sources),
        )

    # Mark the UDF as nondeterministic so Spark evaluates it once per page, however often the column is referenced.
    return repartition_small_scan(pages).withColumn(
        "text", main_text_udf.asNondeterministic()(F.col("html").cast("string"))
    )


def main_text(source: str) -> str:
    """Return the article's blocks in document order, separated by blank lines, or an empty string if there are none.

    Character references are decoded, and whitespace and line breaks within a block collapse to a single space. The
    headline is included; menus, page headers, footers, sidebars, notices, ads, forms and comments are excluded.
    """
    page = Page(source)
    attribute_words = {
        element: _extract_attribute_words(element)
        for element in page.elements
        if element.attributes
    }
    blocks = _extract_blocks(page, _find_boilerplate(page, attribute_words))
    if not blocks:
        return ""
    text_lengths = _subtree_sums(
        page, ((block.element, len(block.text)) for block in blocks)
    )
    link_lengths = _subtree_sums(
        page, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = {
        element: link_lengths[element] / length
        for element, length in text_lengths.items()
    }
    scores = {
        element: score * (1 - link_density[element])
        for element, score in _score_containers(blocks, attribute_words).items()
    }
    best = _expand_to_article(max(scores, key=scores.get), text_lengths)
    content_roots = {best, *_find_content_siblings(best, scores, blocks, link_density)}
    content = _with_descendants(
        page,
        content_roots | _find_intervening_content(page, content_roots, link_density),
    )
    prose_containers = {
        block.element.parent
        for block in blocks
        if block.element.tag in HEADINGS | {"p"}
    }
    listings = (
        element
        for element in link_density.keys() - prose_containers
        if element.tag in _LISTING_TAGS and element in content
    )
    content -= _with_descendants(
        page,
        {element for element in listings if link_density[element] > _MENU_LINK_DENSITY},
    )
    content |= _find_headline(blocks, content)
    return "\n\n".join(block.text for block in blocks if block.element in content)


def _extract_attribute_words(element: Element) -> set[str]:
    """Return the words in an element's class, id, role and itemprop, plus ``hidden`` if the element is hidden."""
    words = set()
    for name, *values in _ATTRIBUTE.findall(element.attributes):
        name, value = name.lower(), "".join(values)
        if (
            name in ("class", "role", "itemprop")
            or name == "id"
            and element.tag not in HEADINGS
        ):
            words |= {
                word.lower()
                for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", value))
            } - {"hidden"}
        elif _HIDDEN_ATTRIBUTE.match(f"{name}={value}"):
            words.add("hidden")
    return words


def _find_boilerplate(
    page: Page, attribute_words: dict[Element, set[str]]
) -> set[Element]:
    """Return the boilerplate and hidden elements to exclude from the article."""
    flagged = {element for element in page.elements if element.tag in _BOILERPLATE_TAGS}
    flagged |= {
        element
        for element, words in attribute_words.items()
        if not words.isdisjoint(_BOILERPLATE_WORDS)
    }
    headers = {
        element
        for element in flagged
        if element.tag == "header" or "header" in attribute_words.get(element, ())
    }
    flagged = (flagged | _find_boilerplate_sections(page)) - (
        _find_content_wrappers(page, attribute_words) - headers
    )
    # Unlike the page header, an article's header contains the headline, so keep its headings.
    in_article = (
        _with_descendants(
            page, {element for element in page.elements if element.tag == "article"}
        )
        if headers
        else set()
    )
    bylines = {
        element
        for element in _with_descendants(page, headers & in_article)
        if element.block.tag not in HEADINGS
    }
    hidden = {
        element for element, words in attribute_words.items() if "hidden" in words
    }
    return _with_descendants(page, flagged - (headers & in_article) | hidden) | bylines


def _find_boilerplate_sections(page: Page) -> set[Element]:
    """Return boilerplate headings such as "12 comments" and the containers that follow them.

    A heading followed by plain paragraphs is treated as part of the article.
    """
    heading_runs = defaultdict(list)
    for run in page.runs:
        if run.element.block.tag in HEADINGS and run.element.block.tag != "h1":
            heading_runs[run.element.block].append(run.text)
    matched_headings = [
        heading
        for heading, runs in heading_runs.items()
        if _BOILERPLATE_HEADING.fullmatch(" ".join("".join(runs).split()))
    ]
    if not matched_headings:
        return set()
    elements_with_text = {run.element for run in page.runs if not run.text.isspace()}
    children = defaultdict(list)
    section_starts = set()
    boilerplate = set()
    for element in page.elements:
        children[element.parent].append(element)
    for heading in matched_headings:
        while (
            heading.parent is not None
            and heading.parent not in elements_with_text
            and len(children[heading.parent]) == 1
        ):
            heading = heading.parent
        section_starts.add(heading)
    for parent in {start.parent for start in section_starts}:
        for previous, element in pairwise(children[parent]):
            if element.tag in _ENTRY_TAGS and (
                previous in section_starts or previous in boilerplate
            ):
                boilerplate |= {previous, element}
    return boilerplate


def _find_content_wrappers(
    page: Page, attribute_words: dict[Element, set[str]]
) -> set[Element]:
    """Return the elements that wrap the main content.

    A wrapper contains the ``main`` element, or most of the paragraph text along with either the headline or both an
    article and a sidebar. Wrappers can look like boilerplate: some sites use a form, or name them after the sidebar.
    """
    main_ancestors, headline_ancestors, article_ancestors = (
        _with_ancestors(element for element in page.elements if element.tag == tag)
        for tag in ("main", "h1", "article")
    )
    sidebars = (
        element
        for element in page.elements
        if element.tag == "aside" or "sidebar" in attribute_words.get(element, ())
    )
    layouts = _with_ancestors(
        sidebar.parent
        for sidebar in sidebars
        if sidebar.parent in article_ancestors and sidebar not in article_ancestors
    )
    prose_lengths = _subtree_sums(
        page,
        (
            (run.element, len(run.text))
            for run in page.runs
            if run.element.block.tag == "p"
        ),
    )
    return main_ancestors | {
        element
        for element in headline_ancestors | layouts
        if 2 * prose_lengths[element] > prose_lengths[page.elements[0]]
    }


def _extract_blocks(page: Page, boilerplate: set[Element]) -> list[_Block]:
    blocks = []
    for _, group in groupby(
        (run for run in page.runs if run.element not in boilerplate),
        key=lambda run: run.block,
    ):
        runs = list(group)
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.element.in_link
            )
            blocks.append(_Block(runs[0].element.block, text, link_chars))
    return blocks


def _score_containers(
    blocks: list[_Block], attribute_words: dict[Element, set[str]]
) -> Counter[Element]:
    """Score each container by its descendant paragraphs, its tag and its attribute words."""
    scores: Counter[Element] = Counter()
    for element, text, _ in blocks:
        block_score = (
            1 + text.count(",") + min(len(text) // 100, 3)
            if len(text) >= _SHORT_PARAGRAPH
            else len(text) / 100
        )
        container = element.parent.block if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_WEIGHTS:
            scores[container] += block_score * weight
            if container.parent is None:
                break
            container = container.parent.block
    for container in scores:
        has_content_word = not _CONTENT_WORDS.isdisjoint(
            attribute_words.get(container, ())
        )
        scores[container] += (
            _TAG_SCORES.get(container.tag, 0) + _CONTENT_SCORE * has_content_word
        )
    return scores


def _expand_to_article(best: Element, text_lengths: Counter[Element]) -> Element:
    """Return the ``article`` enclosing ``best``, falling back to the outermost container with the same text."""
    ancestor = best
    while ancestor is not None:
        if ancestor.tag == "article":
            return ancestor
        if text_lengths[ancestor] == text_lengths[best]:
            best = ancestor
        ancestor = ancestor.parent
    return best


def _find_content_siblings(
    best: Element,
    scores: dict[Element, float],
    blocks: list[_Block],
    link_density: dict[Element, float],
) -> set[Element]:
    """Return the siblings of ``best`` that score highly, share its tag and attributes, or are prose or headings."""
    min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * max(scores.values()))
    siblings = {
        element
        for element in link_density
        if element.parent is best.parent and element is not best
    }
    if best.tag == "article":
        min_score += _TAG_SCORES["article"]
        return {
            element
            for element in siblings
            if element.tag == "article" and scores.get(element, 0) >= min_score
        }
    prose_siblings = {
        element for element in siblings if link_density[element] < _PROSE_LINK_DENSITY
    }
    selected = {element for element in siblings if scores.get(element, 0) >= min_score}
    selected |= {
        e
        for e in prose_siblings
        if (e.tag, e.attributes) == (best.tag, best.attributes) != ("div", "")
    }
    for element, text, _ in blocks:
        if element in prose_siblings and element.tag in _PARAGRAPH_TAGS:
            if (
                element.tag in HEADINGS
                or len(text) > _LONG_PARAGRAPH
                or text.endswith((".", "!", "?"))
            ):
                selected.add(element)
    return selected


def _find_intervening_content(
    page: Page, content_roots: set[Element], link_density: dict[Element, float]
) -> set[Element]:
    """Return low-link-density siblings between the content roots, such as lists or quotes, regardless of length."""
    parent = next(iter(content_roots)).parent
    siblings = [
        element
        for element in page.elements
        if element.parent is parent and element in link_density
    ]
    root_indices = [
        index
        for index, element in enumerate(siblings)
        if element in content_roots and element.tag not in HEADINGS
    ]
    intervening = siblings[root_indices[0] : root_indices[-1]] if root_indices else []
    return {
        element
        for element in intervening
        if link_density[element] < _PROSE_LINK_DENSITY
    }


def _find_headline(blocks: list[_Block], content: set[Element]) -> set[Element]:
    """Return the unlinked ``h1`` preceding an article with no opening heading, if only bylines separate them."""
    first_index = next(
        (index for index, block in enumerate(blocks) if block.element in content), 0
    )
    if blocks[first_index].element.tag not in HEADINGS:
        for element, text, link_chars in reversed(
            blocks[max(first_index - 1 - _MAX_BYLINES, 0) : first_index]
        ):
            if element.tag == "h1" and not link_chars:
                return {element}
            if len(text) > _LONG_PARAGRAPH or link_chars == len(text):
                break
    return set()


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors."""
    result = set()
    for element in elements:
        while element is not None and element not in result:
            result.add(element)
            element = element.parent
    return result


def _subtree_sums(
    page: Page, values: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    sums: Counter[Element] = Counter()
    for element, value in values:
        sums[element] += value
    for element in page.elements[:0:-1] if sums else ():
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    """Return the roots and all their descendants."""
    result = set(roots)
    for element in page.elements if roots else ():
        if element.parent in result:
            result.add(element)
    return result
