"""Tests for page diffing, sequence alignment and HTML parsing. All pages are synthetic."""

from functools import cache

import numpy as np
import pytest

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpora import generate_text, with_conflicting_columns
from tillworks.llm.alignment import align
from tillworks.llm.documents import read_table
from tillworks.llm.markup import read_lines
from tillworks.llm.pages import extract_main_text
from tillworks.llm.queries import page_texts


def make_html_page(*lines):
    return "<body>" + "".join(f"<div>{line}</div>" for line in lines)


def collect_main_text(spark, records):
    pages = with_conflicting_columns(
        create_df(spark, "page_id BIGINT, url STRING, html STRING", records)
    )
    return rows(extract_main_text(pages), "page_id", "text")


@pytest.mark.parametrize("seed", range(40))
def test_align_returns_longest_common_subsequence(seed):
    rng = np.random.default_rng(seed)
    left, right = [rng.integers(5, size=rng.integers(25)) for _ in range(2)]

    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        matched = 1 + lcs_length(i + 1, j + 1) if left[i] == right[j] else 0
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    left_idx, right_idx = align(left, right)
    assert (
        len(left_idx) == lcs_length(0, 0) and (left[left_idx] == right[right_idx]).all()
    )
    assert (np.diff(left_idx) > 0).all() and (np.diff(right_idx) > 0).all()


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<p> a &amp;\n b&nbsp;&#233;&#x41; &lt;p&gt;</p>", ["a & b éA <p>"]),
        (
            "<p><b>un<i>closed<br><p>next<li>one<li>two",
            ["unclosed", "next", "one", "two"],
        ),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        ('<script>x="</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no -->yes', ["yes"]),
        ('<p title="a>b">1 < 2</b></div> > 0', ["1 < 2 > 0"]),
        ("<title>no</title><nav>no</nav><aside>no</aside><form>no</form>yes", ["yes"]),
        (
            '<div id="cookie-bar">no</div><p hidden>no<p class="shadow has-sidebar">yes',
            ["yes"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Shop</a></div><p>a <a>link</a>',
            ["a link"],
        ),
        (
            "<p>no<article><header>head</header>yes<article>no</article></article>",
            ["head", "yes"],
        ),
        ('<article><p>one <span class="ad">no</span>line<footer>no', ["one line"]),
        ("<form><p>no<main>yes</main></form>", ["yes"]),
        ("<p>no</p><article></article>", []),
        (
            "<div><h1>Top</h1><p>one</div><div><p>two</div><div class=x>no",
            ["Top", "one", "two"],
        ),
        (
            "<div><h1>Site</h1><p>motto</div><p>a long story",
            ["Site", "motto", "a long story"],
        ),
        ("<p>cut off<a href='", ["cut off"]),
        pytest.param("<div>" * 20_000 + "&#" + "9" * 5000, ["�"], id="deep"),
    ],
)
def test_read_lines_extracts_content_text(html, lines):
    assert [line.text for line in read_lines(html)] == lines


def test_removes_unmarked_template_lines_per_site_section(spark):
    records = [
        (
            i,
            f"https://site.example/{section}/{i}",
            make_html_page("Welcome", section, generate_text(20, i), "Imprint"),
        )
        for i, section in enumerate(["news", "shop", "wiki"] * 40)
    ]
    assert collect_main_text(spark, records) == to_multiset(
        *[(i, generate_text(20, i)) for i in range(120)]
    )


def test_removes_large_template_but_keeps_article_shared_by_page_versions(spark):
    menus = [generate_text(20, seed) for seed in range(100, 130)]
    article = generate_text(400, 200)
    records = [
        (
            page_id,
            f"http://{host}.example/{page_id}",
            make_html_page(*menus[:20], generate_text(10, page_id), *menus[20:]),
        )
        for page_id, host in enumerate("aaabbbbbbbb")
    ]
    expected = [(page_id, generate_text(10, page_id)) for page_id, _, _ in records]
    for page_id, host in enumerate("cccddd", 20):
        records.append(
            (
                page_id,
                f"http://{host}.example/story?v={page_id}",
                make_html_page(article, f"Edit {page_id}"),
            )
        )
        expected.append((page_id, f"{article}\n\nEdit {page_id}"))
    records.append((30, "http://d.example/other", make_html_page("Other")))
    assert collect_main_text(spark, records) == to_multiset(*expected, (30, "Other"))


def test_removes_only_lines_shared_in_same_order_on_same_host(spark):
    records = [
        (1, "http://A.example/1", make_html_page("x", "y", "own 1", "z")),
        (2, "https://a.example/2#top", make_html_page("z", "x", "y", "own 2")),
        (3, "http://b.example/1", make_html_page("x", "y", "own 3")),
    ]
    expected = to_multiset((1, "own 1\n\nz"), (2, "z\n\nown 2"), (3, "x\n\ny\n\nown 3"))
    assert collect_main_text(spark, records) == expected


def test_keeps_shared_paragraph_but_removes_shared_div_in_article(spark):
    html = "<article><p>A quote.<p>Own {}.</p><div>Tell a friend</div></article>"
    records = [
        (page_id, f"http://a.example/{page_id}", html.format(page_id))
        for page_id in (1, 2)
    ]
    assert collect_main_text(spark, records) == to_multiset(
        (1, "A quote.\n\nOwn 1."), (2, "A quote.\n\nOwn 2.")
    )


def test_handles_duplicates_versions_nulls_and_long_pages(spark):
    many_lines = [generate_text(5, seed) for seed in range(5000)]
    records = [(1, "http://a.example/1", make_html_page("Menu", "one"))] * 2 + [
        (None, "http://a.example/1?print", make_html_page("Menu", "one")),
        (2, "http://a.example/2", make_html_page("Menu", *many_lines)),
        (3, "http://a.example/2?new", make_html_page("Menu", *many_lines, "Updated")),
        (4, "http://a.example/3", make_html_page("Menu", "three")),
        (5, None, make_html_page("Menu", "five")),
        (6, "not a url", make_html_page("Menu", "six")),
        (7, "http://a.example/3/", None),
        (8, None, ""),
    ]
    assert collect_main_text(spark, records) == to_multiset(
        *[(1, "one"), (1, "one"), (None, "one"), (4, "three"), (7, ""), (8, "")],
        (2, "\n\n".join(many_lines)),
        (3, "\n\n".join([*many_lines, "Updated"])),
        (5, "Menu\n\nfive"),
        (6, "Menu\n\nsix"),
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_main_text(spark, [])


def test_removes_boilerplate_and_keeps_articles_in_sample_pages(spark, small_dir):
    texts = page_texts(spark, small_dir).join(
        read_table(spark, small_dir, "pages"), "page_id"
    )
    for row in texts.collect():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        assert len(row.text.split("\n\n")) == article.count("<p>") + 1
        assert (
            "©" not in row.text
            and "track(" not in row.text
            and row.n_chars == len(row.text)
        )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<form id=page>{}</form>", ["Title", "Text."]),
        (
            "<div class=content-sidebar-wrap>{}<div class=sidebar>More</div>",
            ["Title", "Text."],
        ),
        ("<main><form>{}</form></main>", ["Title", "Text."]),
        ("<div class=sidebar>{}</div><article>Own</article>", ["Own"]),
        ("<div class=sidebar>{}</div><h1>Own</h1>", ["Own"]),
        ("<aside>{}</aside><form>Sign in</form>", []),
    ],
)
def test_form_or_layout_wrapper_around_only_article_is_not_boilerplate(page, expected):
    article = "<article><h1>Title</h1><p>Text.</p><form>Subscribe</form></article>"
    assert [line.text for line in read_lines(page.format(article))] == expected
