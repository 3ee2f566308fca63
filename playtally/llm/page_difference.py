"""Extract a page's main text by diffing it against its nearest neighbours and keeping the article block's unique lines.

Shared lines are treated as site boilerplate. A diff alone gives both false positives and false negatives: menus and
adverts vary between pages, and two articles may quote the same paragraph. The HTML structure is therefore used too.
"""

from collections import Counter
from collections.abc import Iterable

from playtally.llm.alignment import find_lcs_indices
from playtally.llm.html_lines import HEADINGS, Page

# Tags that typically contain article content.
_PARAGRAPH_TAGS = HEADINGS | {"p", "pre"}
_PROSE_TAGS = _PARAGRAPH_TAGS | set(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol section table tbody td th thead tr ul".split()
)

_ROOT_TAGS = {"", "html", "body"}

# A block containing the headline counts as an article at this many lines and characters, regardless of page size.
_STORY_LINES, _STORY_CHARACTERS = 4, 400


def extract_page_text(page: Page, neighbours: Iterable[Page]) -> str:
    """Return the page's main lines joined by blank lines, diffing against the first non-duplicate neighbour."""
    shared_lines = _find_shared_lines(page, neighbours)
    unique_lengths = [
        0 if line in shared_lines else length
        for line, length in enumerate(page.prose())
    ]
    headline = _find_headline(page, unique_lengths)
    article_block = _find_article_block(page, unique_lengths, headline)

    styles, is_plain = _compute_block_styles(page, article_block)
    lines = [
        line
        for line, block in enumerate(page.homes)
        if block in styles and not _is_link_line(page, line)
    ]
    body_style = _find_body_style(page, unique_lengths, headline, styles)
    body_lines = {line for line in lines if styles[page.homes[line]] == body_style}

    # Keep shared text if it is the prose of an <article>, or is quoted between paragraphs unique to this page.
    if page.tag(article_block) == "article":
        protected = (
            body_lines
            | {headline}
            | {line for line in lines if is_plain[page.homes[line]]}
        )
    else:
        unique_body = sorted(body_lines - shared_lines)
        protected = {
            line
            for line in body_lines
            if unique_body and unique_body[0] < line < unique_body[-1]
        }
    deleted = _expand_deletions_to_blocks(
        page, lines, shared_lines - protected, body_lines | protected | {headline}
    )
    content_lines = {line for line in lines if line not in deleted}
    if (
        headline is not None
        and unique_lengths[headline]
        and headline < min(content_lines, default=headline + 1)
    ):
        content_lines.add(headline)
    return "\n\n".join(page.texts[line] for line in sorted(content_lines))


def _find_shared_lines(page: Page, neighbours: Iterable[Page]) -> set[int]:
    prose_lengths = page.prose()
    for neighbour in neighbours:
        shared_lines = set(find_lcs_indices(page.texts, neighbour.texts))
        unique_lengths = [
            length
            for line, length in enumerate(prose_lengths)
            if length and line not in shared_lines
        ]
        is_mostly_shared = (
            2 * sum(unique_lengths) < sum(prose_lengths)
            and max(prose_lengths) not in unique_lengths
        )
        if unique_lengths and not (
            is_mostly_shared
            and any(_get_headings(page))
            and _get_headings(page) == _get_headings(neighbour)
        ):
            return shared_lines
    return set()


def _get_headings(page: Page) -> list[str]:
    return [
        page.title,
        *(
            text
            for text, block in zip(page.texts, page.homes)
            if page.tag(block) == "h1"
        ),
    ]


def _find_headline(page: Page, unique_lengths: list[int]) -> int | None:
    """Return the headline's line index: a unique ``h1``, else a line covering most of the title, else any ``h1``."""
    h1_lines = [
        line for line, block in enumerate(page.homes) if page.tag(block) == "h1"
    ]
    title_lines = [
        line
        for line, text in enumerate(page.texts)
        if 2 * unique_lengths[line] > len(page.title) and text in page.title
    ]
    candidates = (
        [line for line in h1_lines if unique_lengths[line]] or title_lines or h1_lines
    )
    return max(candidates, key=lambda line: unique_lengths[line], default=None)


def _find_article_block(
    page: Page, unique_lengths: list[int], headline: int | None
) -> int:
    """Return the main ``article`` element, else the smallest block with the headline and its body, or most text."""
    unique_totals = page.totals(unique_lengths)
    prose_totals = page.totals(page.prose())
    has_headline = page.totals(
        [line == headline for line in range(len(unique_lengths))]
    )
    line_counts = page.totals([1] * len(unique_lengths))
    blocks = [block for block, line_count in enumerate(line_counts) if line_count]

    if articles := [block for block in blocks if page.tag(block) == "article"]:
        best = max(
            articles, key=lambda block: (has_headline[block], unique_totals[block])
        )
        if (
            headline is None
            or has_headline[best]
            or 4 * unique_totals[best] >= unique_totals[0]
        ):
            return best

    def has_most_text(block: int) -> bool:
        outside_length = unique_totals[0] - unique_totals[block]
        return (
            line_counts[block] > 1
            and unique_totals[block] >= outside_length
            and prose_totals[block] >= 4 * outside_length
        )

    def has_headline_and_text(block: int) -> bool:
        body_length = unique_totals[block] - unique_lengths[headline]
        is_long = (
            line_counts[block] >= _STORY_LINES and body_length >= _STORY_CHARACTERS
        )
        return bool(has_headline[block]) and (
            is_long or 3 * body_length >= unique_totals[0] - unique_lengths[headline]
        )

    candidate = (
        max(filter(has_headline_and_text, blocks), default=0)
        if headline is not None and unique_lengths[headline]
        else 0
    )
    if page.tag(candidate) in _ROOT_TAGS:
        candidate = max(filter(has_most_text, blocks), default=0)
    return max(
        [
            _expand_to_sibling_sections(page, unique_lengths, headline, candidate),
            *(block for block in blocks if page.tag(block) == "main"),
        ]
    )


def _expand_to_sibling_sections(
    page: Page, unique_lengths: list[int], headline: int | None, block: int
) -> int:
    """Walk up from ``block`` until it includes all sibling sections with unique text in the same body style."""
    styles, _ = _compute_block_styles(page, 0)
    subtree, _ = _compute_block_styles(page, block)
    style = _find_body_style(
        page,
        unique_lengths,
        headline,
        {descendant: styles[descendant] for descendant in subtree},
    )
    style_totals = page.totals(
        [
            length * (styles[line_block] == style)
            for line_block, length in zip(page.homes, unique_lengths)
        ]
    )
    while style_totals[block] < style_totals[0]:
        block = page.parents[block]
    return block


def _find_body_style(
    page: Page, unique_lengths: list[int], headline: int | None, styles: dict[int, int]
) -> int | None:
    """Return the style with the most unique text in the given blocks, excluding the headline."""
    length_by_style: Counter[int] = Counter()
    for line, block in enumerate(page.homes):
        if unique_lengths[line] and block in styles and line != headline:
            length_by_style[styles[block]] += unique_lengths[line]
    return max(length_by_style, key=length_by_style.get, default=None)


def _compute_block_styles(
    page: Page, root_block: int
) -> tuple[dict[int, int], dict[int, bool]]:
    """Map each block in the subtree to a style ID for its path of kinds, and flag paths of only bare prose tags."""
    style_ids: dict[tuple[int, str], int] = {}
    styles = {root_block: 0}
    is_plain = {root_block: True}
    for block in range(root_block + 1, len(page.parents)):
        parent = page.parents[block]
        kind = page.kinds[block]
        if parent not in styles:
            break
        styles[block] = style_ids.setdefault((styles[parent], kind), len(style_ids) + 1)
        is_plain[block] = is_plain[parent] and kind in _PROSE_TAGS
    return styles, is_plain


def _is_link_line(page: Page, line: int) -> bool:
    return (
        4 * page.linked[line] > 3 * len(page.texts[line])
        and page.tag(page.homes[line]) not in _PARAGRAPH_TAGS
    )


def _expand_deletions_to_blocks(
    page: Page, lines: list[int], deleted: set[int], body_lines: set[int | None]
) -> set[int]:
    """Extend deletions to each block that has no body text and starts with a deleted line, such as "Readers write"."""
    has_body = page.totals([line in body_lines for line in range(len(page.texts))])
    is_boilerplate: dict[int, bool] = {}
    for line in lines:
        opened_blocks, block = [], page.homes[line]
        while block and block not in is_boilerplate and not has_body[block]:
            opened_blocks.append(block)
            block = page.parents[block]
        is_boilerplate |= dict.fromkeys(
            opened_blocks, line in deleted or is_boilerplate.get(block, False)
        )
    return deleted | {line for line in lines if is_boilerplate.get(page.homes[line])}
