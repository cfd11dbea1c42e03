"""Extract a page's main text from the content left after pruning with the site style tree.

Entropy cannot detect boilerplate whose text varies between pages, such as rotating adverts and
reader comments, and cannot be measured for a host with one page. Markup heuristics cover both cases.
"""

from collections import Counter
from collections.abc import Iterable

from tallyforge.llm.dom import TEXT_TAGS, Block, Element, Page, parse_page

# Tags, and tokens in classes, ids and ARIA roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup related replies reply share sharing sidebar social "
    "subscribe toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset("article entry main post story".split())
# Ids inside an article often just repeat a heading. These tokens rarely occur in section headings.
NON_CONTENT_IDS = frozenset(
    "ad ads advert comment comments footer navbar replies sidebar".split()
)
# Class prefixes that describe an element's topic or state rather than its role.
QUALIFIER_WORDS = frozenset("cat category has no tag topic with without".split())
# Class suffixes that do not change the meaning of the class name.
FILLER_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content inline inner item "
    "items left links list panel posts right section signup slot stories text top unit wrap "
    "wrapper".split()
)
TABLE_PARTS = frozenset("caption td th tr".split())
WRAPPER_TAGS = frozenset("article div form section table td".split())
MENU_LINK_DENSITY = 0.6
# On near-duplicate pages, style tree pruning leaves only fragments, below both of these thresholds.
FRAGMENT_RATIO = 0.25
FRAGMENT_CHARS = 80
# Page layout containers, as opposed to lists, quotes and sections within the text.
COLUMN_TAGS = frozenset("body div td".split())
# Score multipliers for text under a heading, used when locating the article container.
HEADING_WEIGHTS = {"h1": 8, "h2": 3}


def read_page(source: str) -> Page:
    return parse_page(source, ADVERT_NAMES)


def extract_content_blocks(page: Page) -> list[Block]:
    """Return the blocks that the markup does not identify as boilerplate or menus."""
    return _drop_menus(page, _drop_subtrees(page, page.blocks, _find_boilerplate(page)))


def main_text(page: Page, noise: set[int]) -> str:
    """Return the article text, excluding boilerplate and the nodes and block keys in `noise`."""
    blocks = extract_content_blocks(page)
    noise_roots = {
        idx
        for idx, element in enumerate(page.elements)
        if element.node in noise and not _is_semantic_content(page, idx)
    }
    remaining = _drop_subtrees(page, blocks, noise_roots)
    if _total_text_length(remaining) >= min(
        FRAGMENT_CHARS, FRAGMENT_RATIO * _total_text_length(blocks)
    ):
        filtered = [block for block in remaining if page.block_key(block) not in noise]
        # Keep repeated blocks if they dominate: they are the body of an article with several versions.
        blocks = (
            filtered
            if 2 * _total_text_length(filtered) > _total_text_length(remaining)
            else remaining
        )
    article_elements = page.branches(_find_article_roots(page, blocks))
    return "\n\n".join(
        block.text for block in blocks if block.element in article_elements
    )


def _find_boilerplate(page: Page) -> set[int]:
    char_counts = _count_subtree_chars(page, page.blocks)
    h1_counts, article_counts, main_counts = (
        _count_subtree_tags(page, tag) for tag in ("h1", "article", "main")
    )
    article_elements = page.branches(
        {
            idx
            for idx, element in enumerate(page.elements)
            if not ARTICLE_NAMES.isdisjoint((element.tag, *element.names))
        }
    )
    boilerplate = set()
    for idx, element in enumerate(page.elements[1:], 1):
        markers = _get_boilerplate_markers(
            element, idx in article_elements
        ) | BOILERPLATE_TAGS & {element.tag}
        contains_article = h1_counts[idx] and (
            article_counts[idx] or char_counts[idx] > char_counts[0] / 2
        )
        is_page_wrapper = main_counts[idx] or (
            contains_article and element.tag in WRAPPER_TAGS
        )
        is_article_header = markers == {"header"} and idx in article_elements
        if markers and not is_page_wrapper and not is_article_header:
            boilerplate.add(idx)
    return boilerplate


def _get_boilerplate_markers(element: Element, in_article: bool) -> frozenset[str]:
    """Return the element's boilerplate tokens. Inside an article, a class must end with the token."""
    if not (markers := BOILERPLATE_NAMES.intersection(element.names)):
        return markers
    labels = [label for label in element.labels if label[0] not in QUALIFIER_WORDS]
    id_markers = markers.difference(*element.labels)
    if not in_article:
        return markers.intersection(id_markers.union(*labels))
    suffixes = (
        [word for word in label if word not in FILLER_WORDS][-1:] for label in labels
    )
    return markers.intersection((id_markers & NON_CONTENT_IDS).union(*suffixes))


def _drop_menus(page: Page, blocks: list[Block]) -> list[Block]:
    """Drop blocks in containers whose own text has a high link density, except for `h1` titles.

    A table with text-only cells is treated as a single container.
    """
    non_table_counts = page.totals(
        _sum_by_key(
            (element.parent, 1)
            for element in page.elements
            if element.tag not in TABLE_PARTS
        )
    )

    def resolve_container(idx: int) -> int:
        table = idx
        while page.elements[table].tag in TABLE_PARTS:
            table = page.elements[table].parent
        return (
            table
            if table != idx and not non_table_counts[table]
            else _get_container(page, idx)
        )

    containers = [resolve_container(block.element) for block in blocks]
    scores = _sum_by_key(
        zip(
            containers,
            (
                MENU_LINK_DENSITY * len(block.text) - block.link_chars
                for block in blocks
            ),
        )
    )
    return [
        block
        for block, container in zip(blocks, containers)
        if scores[container] >= 0 or page.elements[block.element].tag == "h1"
    ]


def _find_article_roots(page: Page, blocks: list[Block]) -> set[int]:
    """Find the article's roots from `article` or `main` tags, falling back to text heuristics."""
    char_counts = _count_subtree_chars(page, blocks)
    non_empty = [
        (idx, element.tag)
        for idx, element in enumerate(page.elements)
        if char_counts[idx]
    ]
    titles = [idx for idx, tag in non_empty if tag == "h1"]
    title_counts = page.totals(dict.fromkeys(titles, 1))
    for landmark in ("article", "main"):
        candidates = [
            idx
            for idx, tag in non_empty
            if tag == landmark
            and (title_counts[idx] or char_counts[idx] >= char_counts[0] / 2)
        ]
        if candidates:
            best = max(
                candidates, key=lambda idx: (title_counts[idx] > 0, char_counts[idx])
            )
            heading = (
                []
                if title_counts[best]
                else [title for title in titles if title < best][-1:]
            )
            return {best, *heading}
    return _infer_article_roots(page, blocks, titles)


def _infer_article_roots(
    page: Page, blocks: list[Block], titles: list[int]
) -> set[int]:
    """Infer the article's roots from the container with the most heading-weighted text.

    Also includes its matching siblings and the elements from the title up to the container.
    Without a heading there is too little signal, so the whole page is kept.
    """
    text_lengths, weights = Counter(), {}
    for idx, text, _ in blocks:
        container = _get_container(page, idx)
        if weight := HEADING_WEIGHTS.get(page.elements[idx].tag):
            weights[container] = max(weight, weights.get(container, 1))
        else:
            text_lengths[container] += len(text)
    best = max(
        text_lengths, key=lambda idx: text_lengths[idx] * weights.get(idx, 1), default=0
    )
    while page.elements[best].tag not in COLUMN_TAGS:
        best = page.elements[best].parent

    article = page.elements[best]
    subtree = page.branches({best})
    roots = {best} | {
        idx
        for idx, other in enumerate(page.elements)
        if (other.parent, other.tag, other.names)
        == (article.parent, article.tag, article.names)
        and (article.names or other.children.keys() == article.children.keys())
    }
    title = max((title for title in titles if title < best), default=None)
    if title is None or not subtree.isdisjoint(titles):
        return {0} if subtree.isdisjoint(weights) else roots
    contains_article = page.totals({best: 1})
    title_parent = page.elements[title].parent
    if contains_article[title_parent] and text_lengths[title_parent]:
        return {title_parent}
    return roots | {idx for idx in range(title, best) if not contains_article[idx]}


def _is_semantic_content(page: Page, idx: int) -> bool:
    element = page.elements[idx]
    is_plain_text = element.tag in TEXT_TAGS and not element.names
    return element.tag in ("article", "main") or (
        is_plain_text and page.elements[element.parent].tag == "article"
    )


def _get_container(page: Page, idx: int) -> int:
    return page.elements[idx].parent if page.elements[idx].tag in TEXT_TAGS else idx


def _drop_subtrees(page: Page, blocks: list[Block], roots: set[int]) -> list[Block]:
    removed = page.branches(roots)
    return [block for block in blocks if block.element not in removed]


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _count_subtree_chars(page: Page, blocks: list[Block]) -> list[float]:
    return page.totals(
        _sum_by_key((block.element, len(block.text)) for block in blocks)
    )


def _count_subtree_tags(page: Page, tag: str) -> list[float]:
    return page.totals(
        {idx: 1 for idx, element in enumerate(page.elements) if element.tag == tag}
    )


def _sum_by_key(pairs: Iterable[tuple[int, float]]) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals
