"""Test main text extraction on synthetic pages: alignment, HTML parsing, diffing and URL pairing."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.llm import jobs
from playtally.llm.alignment import find_lcs_indices
from playtally.llm.extraction import extract_main_text
from playtally.llm.html_lines import read_page
from playtally.llm.page_difference import extract_page_text
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, prose, get_sample_table
from tests.support import assert_rows_equal, get_sample_data_dir, create_df

# Page templates with placeholders for the title, the body, and noise text that differs on every page.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><a href=/>{noise}</a></nav><div class=cookieBar>Accept</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div>
        <p class=x9>Tell a friend</p><section id=comments><article><p>{noise}</article></section></article></main>
        <aside>{noise}</aside><form><p>Your mail<input></form><footer>{noise}</footer>""",
    "named": """<form><div class="page with-sidebar"><div class=menu>{noise}</div><div class=post><h1>{title}</h1>{body}
        </div><div class=sidebar>{noise}</div><div class=comment-list><p>{noise}</div></div></form>""",
    "unnamed": """<div class=a><h1>Site</h1><ul><li><a href=/>{noise}</a></ul></div><div class=b>We use cookies</div>
        <div class=c><h1>{title}</h1><div class=d>Print this</div>{body}
        <div class=e><h3>Readers write</h3><div><p>{noise}</div><div><p>{noise}!</div></div></div>
        <div class=f>{noise}</div>""",
    "divs": """<div class=a>{noise}</div><div class=b><div class=c>{title}</div><div class="text has-ads">{body}</div>
        </div><div class=d><div>{noise}</div><div>{noise}?</div></div><div>All rights reserved</div>""",
    "loose headline": "<body><div>{noise}</div><h1>{title}</h1><div>{body}</div><div>All rights reserved</div>",
    "table": """<table><tr><td><a href=/a>Home</a> <a href=/b>{noise}</a><td><h1>{title}</h1>{body}
        <tr><td>All rights reserved</table>""",
    "bare": "<p>Welcome to our site<p>{title}{body}<p>All rights reserved",
}

# HTML fragments, some intentionally malformed.
HTML_FRAGMENTS = "<p>|</p>|<h1>|<article>|</div>|<div>|<nav>|<![x|<!--|<a href=/>a long link</a>|&#x110000;|<|x|y".split(
    "|"
)


def make_article(seed):
    return [prose(seed, 5), *(prose(10 * seed + i + 100, 40) for i in range(3))]


def page(layout, seed, blocks=None):
    title, *paragraphs = blocks or make_article(seed)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<title>{title}</title>" + LAYOUTS[layout].format(
        title=title, body=body, noise=prose(seed + 9000, 20)
    )


def extract_paragraphs(markup, *neighbours):
    return extract_page_text(read_page(markup), map(read_page, neighbours)).split(
        "\n\n"
    )


def pages(spark, rows):
    extra_columns = [
        F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "text", "n_chars"]
    ]
    return create_df(spark, rows, "page_id bigint, url string, html string").select(
        "*", *extra_columns
    )


@given(st.text("abc", max_size=25), st.text("abcd", max_size=25))
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_line in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_line == right_line
                else max(prev_lengths[i + 1], lengths[-1])
            )
    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert len(set(indices)) == lengths[-1] and all(
        left[i] in right_iter for i in indices
    )


def test_aligns_long_reordered_pages_without_truncation():
    lines = list(range(40_000))
    assert find_lcs_indices(lines, lines[15_000:] + lines[:15_000]) == lines[15_000:]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    extract_paragraphs("".join(fragments), "".join(fragments[1:]))


@pytest.mark.parametrize("opening", ["<!--", "<!-- x>", '<a href="', "</", "<?"])
def test_unterminated_markup_is_excluded_from_text(opening):
    assert extract_paragraphs("<p>cut off" + opening * 50_000) == ["cut off"]


def test_decodes_entities_normalizes_whitespace_and_splits_blocks():
    markup = """<style>p{}</style><article><h1>A &amp; B</h1><p> one\n t<b>w</b>o&nbsp;&#x1F642; <!-- no --><br>three
        <script>x="</p>"</script><p hidden>no<ul><li>&lt;i&gt;<li>see <a href=/>this</a> page</ul>a<br> <br>b"""
    assert extract_paragraphs(markup) == [
        "A & B",
        "one two 🙂 three",
        "<i>",
        "see this page",
        "a",
        "b",
    ]
    assert extract_paragraphs(f"&#{'9' * 5000};") == ["\ufffd"]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>At <span class=share-price>42</span>, <a class=search href=/>it</a> rose.",
            ["At 42, it rose."],
        ),
        (
            "<p>It rose <span class=ad>Buy now</span> again. <a class=share href=/>Share</a>",
            ["It rose again."],
        ),
        (
            "<h2 id=social-history>Social history</h2><h2 id=comments>Comments</h2>",
            ["Social history"],
        ),
    ],
)
def test_keeps_content_whose_class_or_id_only_resembles_boilerplate(markup, blocks):
    assert extract_paragraphs(
        f"<article><h1>Title</h1>{markup}<p>{prose(1)}</article>"
    ) == ["Title", *blocks, prose(1)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_paragraphs(page(layout, 1), page(layout, 2)) == make_article(1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_skips_duplicate_neighbour_and_keeps_quoted_paragraph(layout):
    quoting_article = [*make_article(2)[:2], make_article(1)[2], make_article(2)[3]]
    assert extract_paragraphs(
        page(layout, 1),
        page(layout, 3, make_article(1)),
        page(layout, 2, quoting_article),
    ) == make_article(1)


def test_extracts_article_split_across_sections_with_same_style():
    title, *paragraphs = blocks = make_article(1) + make_article(2)[1:]
    first, second = (
        "".join(f"<p>{text}" for text in part)
        for part in (paragraphs[:3], paragraphs[3:])
    )
    sections = f"<div class=s><h1>{title}</h1>{first}</div><div class=ad>Buy</div><div class=s>{second}</div>"
    assert (
        extract_paragraphs(f"<div>{sections}</div><div><p>{prose(3)}</div>") == blocks
    )


def test_pairs_each_page_with_nearest_same_host_url_across_partitions(spark):
    url_prefixes = [
        "http://big.example/a/",
        "https://BIG.example/b/",
        "http://big.example/c/",
        "//other.example/c/",
    ]
    rows = [
        (
            10 * section_id + n,
            f"{prefix}{n}#top",
            f"<p>Section {section_id}<p>story {section_id} {n}",
        )
        for section_id, prefix in enumerate(url_prefixes)
        for n in range(2 + section_id % 2)
    ]
    expected = [(page_id, markup.rpartition(">")[2]) for page_id, _, markup in rows]
    rows += [
        (90, "http://lone.example/c/1", "<p>Section 2<p>alone"),
        (91, None, "<p>a<p>b"),
        (92, None, "<p>a<p>c"),
    ]
    expected += [(90, "Section 2\n\nalone"), (91, "a\n\nb"), (92, "a\n\nc")]
    assert_rows_equal(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_returns_text_for_every_edge_case_row(spark):
    texts = {
        None: "",
        "": "",
        "<nav>x</nav>": "",
        "🙂": "🙂",
        "<div>" * 20_000 + LONG_TEXT: LONG_TEXT,
    }
    rows = [(None, "http://a.example", markup) for markup in texts] * 2
    expected = [
        (None, url, texts[markup], len(texts[markup])) for _, url, markup in rows
    ]
    assert_rows_equal(extract_main_text(pages(spark, rows)), expected)
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark):
    def extract_article_text(markup):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages_pdf = get_sample_table("pages", "sf0.1")
    result_df = jobs.page_texts(spark, get_sample_data_dir("sf0.1")).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result_df, zip(pages_pdf.page_id, map(extract_article_text, pages_pdf.html))
    )
