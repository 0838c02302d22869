"""Extract the main text of web pages by scoring their element tree.

Paragraphs are scored by length and comma count. Scores propagate to ancestor containers with weights that decay
with distance, and each container's score is discounted by its link density. The top-scoring container is selected,
along with siblings that appear to continue its content. Boilerplate is excluded from both scoring and output.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from boardflow.llm.html_tree import HEADINGS, Element, Page, parse_page
from boardflow.llm.rows import bytes_or_empty, read_corpus_table, with_row_results

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Headings of comment sections, adverts and teasers, in English, French, German and Spanish.
_BOILERPLATE_TITLE = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments?|commentaires?|kommentare?|comentarios?|leave a (?:comment|reply)"
    r"|advertisement|publicité|anzeige|publicidad|related (?:articles|posts|stories))[\W\d]*+",
    re.IGNORECASE,
)
# Tags and class/id keywords that indicate main content.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Paragraph-level tags and the lists and tables that group them. These hold content but are never candidate containers.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
_GROUP_TAGS = frozenset("dl figure hgroup ol table tbody tfoot thead tr ul".split())
# Tags that can have a "header" class or id within an article without being boilerplate.
_TITLE_TAGS = HEADINGS | frozenset("caption th thead tr".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",،、，"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_CONTENT_FACTOR = 2
_ARTICLE_SCORE = 25
_MIN_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MENU_LINK_DENSITY = 0.7
_TEXT_LINK_DENSITY = 0.3


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add or overwrite `text` and `n_chars` with the main text of each row's full `html` and its length.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    (`<br>` also ends a block). Null, empty or boilerplate-only HTML produces an empty string. Ties go to the first
    container. Rows are processed independently, without a shuffle, and empty input returns an empty DataFrame.
    """
    extracted_df = with_row_results(
        pages_df,
        lambda html: (main_text(html.decode(errors="replace")),),
        "text string",
        bytes_or_empty("html"),
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    page = parse_page(html.removeprefix("\ufeff"))
    main_elements = _ScoredPage(page).main_elements()
    blocks = (
        "".join(text for element, text in block if element in main_elements).split()
        for block in page.blocks
    )
    return "\n".join(" ".join(words) for words in blocks if words)


class _ScoredPage:
    def __init__(self, page: Page):
        self.page = page
        self._count_text(without=set())
        wrappers = self._wrappers()
        flagged_elements = {
            *filter(_is_boilerplate, page.elements[1:]),
            *self._titled_as_furniture(),
        }
        boilerplate = self._with_descendants(flagged_elements - wrappers)
        self._count_text(without=boilerplate)
        wrappers = self._wrappers()
        menus = (e for e in page.elements if e not in wrappers and self._is_menu(e))
        self.furniture = boilerplate | self._with_descendants(menus)
        self._count_text(without=self.furniture)
        self.scores = self._score_containers()

    def _count_text(self, without: set[Element]) -> None:
        """Count the characters, link characters and text blocks in each subtree, excluding elements in `without`."""
        self.chars, self.linked, self.blocks = Counter(), Counter(), Counter()
        for block in self.page.blocks:
            self.blocks[block[0][0].block] += block[0][0].block not in without
            for element, text in block:
                num_chars = 0 if element in without else len(text.strip())
                self.chars[element] += num_chars
                self.linked[element] += num_chars * element.in_link
        for element in reversed(self.page.elements[1:]):
            for counts in (self.chars, self.linked, self.blocks):
                counts[element.parent] += counts[element]

    def _link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.chars[element], 1)

    def _with_descendants(self, elements: Iterable[Element]) -> set[Element]:
        subtree_elements = set(elements)
        for element in self.page.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _wrappers(self) -> set[Element]:
        """Return the elements that wrap the headline and most non-link text, which are exempt from boilerplate rules."""
        landmarks = [
            element for element in self.page.elements if element.tag in ("main", "h1")
        ]
        ancestors = set()
        for element in (
            landmarks
            or [element for element in self.page.elements if element.tag == "article"][
                :1
            ]
        ):
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        root = self.page.elements[0]
        prose_chars = self.chars - self.linked
        return {
            root,
            *(
                e
                for e in ancestors
                if 2 * prose_chars[e] > prose_chars[root]
                and self.blocks[e] > 1
                and e.tag != "header"
            ),
        }

    def _titled_as_furniture(self) -> Iterator[Element]:
        """Yield the elements that start with a boilerplate heading such as "3 comments"."""
        visited = set()
        for block in self.page.blocks:
            element = block[0][0].block
            is_title = (
                element.tag in HEADINGS
                and element.tag != "h1"
                and element.parent not in visited
            )
            if is_title and _BOILERPLATE_TITLE.fullmatch(
                "".join(text for _, text in block)
            ):
                yield element.parent
            while element and element not in visited:
                visited.add(element)
                element = element.parent

    def _is_menu(self, element: Element) -> bool:
        is_container = (
            element.block is element
            and element.tag not in _TEXT_TAGS
            and element.tag != "article"
        )
        is_single_block_cell = element.tag in ("td", "th") and self.blocks[element] == 1
        return (
            is_container
            and not is_single_block_cell
            and self._link_density(element) > _MENU_LINK_DENSITY
        )

    def _score_containers(self) -> dict[Element, float]:
        nearest_container: dict[Element | None, Element | None] = {None: None}
        for element in self.page.elements:
            is_eligible = (
                element.block is element
                and element.tag not in _TEXT_TAGS
                and element.tag not in _GROUP_TAGS
            )
            is_container = not element.parent or (
                is_eligible and (self.blocks[element] > 1 or _is_content(element))
            )
            nearest_container[element] = (
                element if is_container else nearest_container[element.parent]
            )

        scores = Counter()
        for block in self.page.blocks:
            text = "".join(
                text for element, text in block if element not in self.furniture
            ).strip()
            block_score = (
                min(len(text) / 25, 1)
                + min(len(text) / 100, 3)
                + sum(map(text.count, _COMMAS))
            )
            container = nearest_container[block[0][0].block]
            for weight in _ANCESTOR_WEIGHTS if text else ():
                scores[container] += weight * block_score
                if not (container := nearest_container[container.parent]):
                    break
        for element in filter(_is_content, scores.keys() - self._teasers()):
            scores[element] = (
                scores[element] + _ARTICLE_SCORE * (element.tag == "article")
            ) * _CONTENT_FACTOR
        return {
            element: score * (1 - self._link_density(element))
            for element, score in scores.items()
        }

    def _teasers(self) -> set[Element]:
        """Return the articles that start with a link and have no `<h1>`. They are scored on text only, with no tag bonus."""
        leading_elements = (block[0][0] for block in reversed(self.page.blocks))
        first_by_article = {
            first.article: first
            for first in leading_elements
            if first not in self.furniture
        }
        articles_with_h1 = {
            element.article for element in self.page.elements if element.tag == "h1"
        }
        return {
            article
            for article, first in first_by_article.items()
            if article and first.in_link
        } - articles_with_h1

    def main_elements(self) -> set[Element]:
        """Return the content of the top-scoring container and related siblings, or of its enclosing `<article>` if any."""
        best = max(self.scores, key=self.scores.get, default=None)
        if not self.scores.get(best):
            return set()
        best_score = self.scores[best]
        while (
            best.parent
            and best.parent.tag not in _GROUP_TAGS
            and self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        siblings = (
            e
            for e in self.page.elements
            if e.parent is best.parent and self._continues(e, best, best_score)
        )
        return (
            self._with_descendants(
                [best.article] if best.article else [best, *siblings]
            )
            - self.furniture
        )

    def _continues(self, sibling: Element, best: Element, best_score: float) -> bool:
        if self.scores.get(sibling, 0) >= max(
            _MIN_SIBLING_SCORE, _MIN_SIBLING_SCORE_RATIO * best_score
        ):
            return True
        same_class = (
            "class" in best.attributes
            and sibling.attributes.get("class") == best.attributes["class"]
        )
        same_kind = sibling.tag == best.tag and (best.tag == "section" or same_class)
        is_text = sibling.tag in _TEXT_TAGS or sibling.tag in _GROUP_TAGS
        return (same_kind or is_text) and self._link_density(
            sibling
        ) < _TEXT_LINK_DENSITY


def _class_and_id_words(element: Element) -> set[str]:
    """Tokenize the class and id, ignoring code elements (syntax highlighting) and heading ids (slugs of their text)."""
    if not element.attributes or element.in_code:
        return set()
    element_id = (
        "" if element.block.tag in HEADINGS else element.attributes.get("id", "")
    )
    return {
        word.lower()
        for word in _NAME_WORD.findall(
            f"{element.attributes.get('class', '')} {element_id}"
        )
    }


def _is_content(element: Element) -> bool:
    return element.tag in _CONTENT_NAMES or not _CONTENT_NAMES.isdisjoint(
        _class_and_id_words(element)
    )


def _is_boilerplate(element: Element) -> bool:
    """Check whether an element is hidden or marked as boilerplate by its tag, role, class or id.

    Headers of an article, or of its sections and tables, contain titles and therefore count as content.
    """
    attributes = element.attributes
    markers = _BOILERPLATE_TAGS & {
        element.tag
    } | _BOILERPLATE_NAMES & _class_and_id_words(element)
    contains_title = element.article and (
        element.parent.tag in ("article", "section") or element.tag in _TITLE_TAGS
    )
    return bool(
        (markers - {"header"} if contains_title else markers)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
