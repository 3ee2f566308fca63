"""Parse HTML into lines of text, one per block, and remove boilerplate identified from the markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tag categories: block-level (start and end a line), void (no content), non-text and boilerplate.
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "fieldset",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}

# Keywords in a class, id or role attribute that indicate adverts, and boilerplate in general.
_ADVERT_WORDS = set(
    "ad ads advert advertisement adverts banner promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup recommended related "
    "replies reply search share sharing sidebar signup social subscribe toolbar widget".split()
)

# Maps a start tag to the open blocks it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")
_STATE_NAME = re.compile(r"\b(?:has|no|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Page:
    """A page's text lines and block tree, stored as parallel lists.

    Line i has text ``texts[i]``, contains ``linked[i]`` characters of link text and belongs to block ``homes[i]``.
    Blocks are indexed in document order, with 0 as the root. Block b has parent ``parents[b]``, and ``kinds[b]``
    holds its tag and classes, e.g. ``div.story``.
    """

    title: str = ""
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    homes: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    kinds: list[str] = field(default_factory=lambda: [""])

    def tag(self, block: int) -> str:
        """Return the tag name of a block."""
        return self.kinds[block].partition(".")[0]

    def prose(self) -> list[int]:
        """Return the number of non-link characters in each line."""
        return [
            max(0, len(text) - link_chars)
            for text, link_chars in zip(self.texts, self.linked)
        ]

    def totals(self, line_values: list[int]) -> list[int]:
        """Sum per-line values for each block, including the lines of its descendants."""
        totals = [0] * len(self.parents)
        for line_block, value in zip(self.homes, line_values):
            totals[line_block] += value
        for block in range(len(totals) - 1, 0, -1):
            totals[self.parents[block]] += totals[block]
        return totals


def read_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parser.feed(_repair_html(html))
    parser.close()
    return parser.finished()


def _repair_html(html: str) -> str:
    """Repair malformed markup that browsers tolerate but ``HTMLParser`` mishandles."""
    # An unclosed tag or comment at the end of a truncated page would be parsed as text, in quadratic time.
    unclosed = _MARKUP_START.search(html, html.rfind(">") + 1)
    repaired = (
        html[: unclosed.start() if unclosed else None].removeprefix("\ufeff")
        + "<!---->"
    )
    # Unknown marked sections and character references with thousands of digits would raise errors.
    return _OVERLONG_CHAR_REFERENCE.sub("\ufffd", repaired.replace("<![", "<! ["))


class _OpenElement(NamedTuple):
    tag: str
    block: int
    block_depth: int
    is_hidden: bool
    is_link: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page()
        self._open = [_OpenElement("", 0, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._marks: dict[int, set[str]] = {}
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False
        self._in_sentence = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._open[self._open[-1].block_depth]
            ).tag == "p" or block.tag in tags_to_close:
                self.handle_endtag(block.tag)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self._page.title = self._page.title or " ".join(data.split())
        elif not element.is_hidden:
            self._pieces.append(data)
            if last_char := data.rstrip()[-1:]:
                self._after_break, self._in_sentence = (
                    False,
                    last_char.isalnum() or last_char in ",;(",
                )
            self._linked += len(" ".join(data.split())) + 1 if element.is_link else 0

    def finished(self) -> Page:
        """Flush the last line and return the page with boilerplate lines removed."""
        self._end_line()
        page = self._page
        markers = self._inherited_marks()
        headlines = self._headlines_in_headers(markers)
        content_lines = [
            line
            for line, block in enumerate(page.homes)
            if not markers[block] or line in headlines
        ]
        page.texts, page.linked, page.homes = (
            [values[line] for line in content_lines]
            for values in (page.texts, page.linked, page.homes)
        )
        return page

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        _, block, block_depth, is_hidden, is_link = self._open[-1]
        classes = []
        markers = {tag} & _BOILERPLATE_TAGS
        semantic_tag = tag
        if attributes:
            classes = _words(attributes.get("class", ""))
            role = attributes.get("role", "")
            id_words = _words(attributes.get("id", ""))
            markers |= _BOILERPLATE_WORDS.intersection(classes + _words(role))
            # Heading ids are usually slugs of the text (e.g. "social-history"), so require every word to match.
            if tag not in HEADINGS or _BOILERPLATE_WORDS.issuperset(id_words):
                markers |= _BOILERPLATE_WORDS.intersection(id_words)
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
            is_link |= tag == "a" and "href" in attributes
            if (
                role in ("article", "main")
                or attributes.get("itemprop") == "articleBody"
            ):
                semantic_tag = "main" if role == "main" else "article"
        if tag in _BLOCK_TAGS:
            self._page.parents.append(block)
            self._page.kinds.append(".".join([semantic_tag, *classes]))
            block = len(self._page.parents) - 1
            block_depth = len(self._open)
            if markers and semantic_tag not in ("html", "body", "main"):
                self._marks[block] = markers
        elif markers and not self._is_running_text(markers):
            is_hidden = True
        self._open.append(
            _OpenElement(
                tag, block, block_depth, is_hidden or tag in _NON_TEXT_TAGS, is_link
            )
        )
        self._open_tags[tag] += 1

    def _is_running_text(self, markers: set[str]) -> bool:
        """Return whether a flagged inline element is content: in code, or a non-advert mid-sentence in a paragraph."""
        if self._open_tags["pre"] or self._open_tags["code"]:
            return True
        return (
            self._in_sentence
            and self._page.tag(self._open[-1].block) == "p"
            and markers.isdisjoint(_ADVERT_WORDS)
        )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._page.texts.append(text)
            self._page.linked.append(self._linked)
            self._page.homes.append(self._open[-1].block)
        self._pieces, self._linked, self._after_break, self._in_sentence = (
            [],
            0,
            False,
            False,
        )

    def _inherited_marks(self) -> list[set[str]]:
        """Return each block's own and inherited boilerplate markers. Blocks wrapping the main content are exempt."""
        page = self._page
        prose_chars = page.totals(page.prose())
        h1_counts = page.totals([page.tag(b) == "h1" for b in page.homes])
        wrappers = set()
        for block in range(len(page.parents) - 1, 0, -1):
            tag = page.tag(block)
            is_content = tag == "article" or (
                2 * prose_chars[block] > prose_chars[0] and tag not in ("h1", "header")
            )
            if block in wrappers or tag == "main" or (h1_counts[block] and is_content):
                wrappers |= {block, page.parents[block]}
        markers = [set()]
        for block, parent in enumerate(page.parents[1:], 1):
            has_markers = block in self._marks and block not in wrappers
            markers.append(
                markers[parent] | self._marks[block] if has_markers else markers[parent]
            )
        return markers

    def _headlines_in_headers(self, markers: list[set[str]]) -> set[int]:
        """Return the indices of ``h1`` lines in headers that hold the article headline rather than the site name."""
        page, in_content = self._page, [False]
        for block, parent in enumerate(page.parents[1:], 1):
            in_content.append(
                in_content[parent] or page.tag(block) in ("article", "main")
            )
        return {
            line
            for line, line_block in enumerate(page.homes)
            if markers[line_block] == {"header"} and page.tag(line_block) == "h1"
            if in_content[line_block]
            or (not page.linked[line] and page.title.startswith(page.texts[line]))
        }


def _words(names: str) -> list[str]:
    """Tokenize names like ``top-menu`` or ``adSlot2``, skipping state (``has-ads``) and generated (``x7ad3``) names."""
    parts = (
        part
        for part in re.split(r"[\W_]+", _STATE_NAME.sub("", names))
        if not _GENERATED_NAME.search(part)
    )
    return [word.lower() for part in parts for word in _NAME_PART.findall(part)]
