"""Main text of cut-off pages and of pages whose layout names boilerplate around the article."""

import time

import pytest

from mirante.llm.main_text import extract, main_texts, page_tokens, slot_sizes

ARTICLE = '<article><h1>Title</h1><section class="search-methods">We <b>searched</b>.</section></article>'


@pytest.mark.parametrize("around", ['<form id="aspnetForm">{}</form>', '<div class="content has-sidebar">{}<div class="sidebar">no</div></div>',
                                    '<div class="sidebar-layout">{}</div>', '<form><nav>no</nav><div>{}</div></form>'])
def test_what_lies_around_the_article_does_not_remove_it(around):
    assert extract(around.format(ARTICLE), None, set()) == "Title We searched."


def test_page_wide_form_without_article():
    assert extract('<form><nav>no</nav><div><p>yes</p><form>no</form></div><footer>no</footer></form>', None, set()) == "yes"
    assert extract('<p>yes<form><p>no</form>', None, set()) == "yes"


@pytest.mark.parametrize("tail", ["<a " + 'title="x" ' * 100_000, "<a " + "x='" * 200_001, '<a ="' * 100_001, "<!" * 300_000, "<script " * 100_000,
                                  "<div>" * 50_000 + "</nav>" * 50_000])
def test_cut_off_pages_take_linear_time(tail):
    start = time.process_time()
    assert extract("<p>yes</p>" + tail, None, set()) == "yes"
    assert time.process_time() - start < 5


def plain_page(i: int) -> str:
    """A page of a made-up site that names none of its boxes: its menu marks another item and its side box lists other pages each time."""
    menu = "".join(f"<li><a href=/{k}>Section {k}</a>{' (here)' if k == i % 4 else ''}</li>" for k in range(4))
    extra = "<div><p>Shown on some pages</div>" if i % 5 == 0 else ""
    return (f"<body><form id=page><div><ul>{menu}</ul></div><div class='content has-sidebar'><div><h1>Title {i}</h1><p>Written by</p><p>Text {i * i} "
            f"<b>Written by</b> many <a href=/x>hands {i}</a>, long enough to be one.</p></div><div><a href=/{i}>Latest: page {i * 7}</a></div></div>"
            f"<div>All rights belong to us</div>{extra}</form></body>")


def test_template_finds_the_article_among_unnamed_boxes(spark):
    rows = [(i, f"http://plain/{i}", plain_page(i)) for i in range(12)]
    got = {r.page_id: r.text for r in main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert got == {i: f"Title {i} Text {i * i} Written by many hands {i}, long enough to be one." for i in range(12)}


def test_tokens_that_move_or_classes_that_overlap_are_misplaced():
    page = "<div>a</div><div>b</div><div>c</div><div>d</div>"
    a, b, c, d = (token for kind, _, token in page_tokens(page) if kind == "text")

    def misplaced(classes):
        return {row[0] for row in slot_sizes(page, {token: ("#", *where) for token, where in classes.items()}) if row[-1]}

    assert misplaced({a: (1, 0), b: (2, 0), c: (2, 1), d: (1, 1)}) == set()
    assert misplaced({a: (1, 0), b: (1, 2), c: (1, 1), d: (1, 3)}) == {c}
    assert misplaced({a: (1, 0), b: (2, 0), c: (1, 1), d: (2, 1)}) == {b, d}


def test_copies_of_one_article_are_no_template(spark):
    rows = [(i, "http://copies/", "<body><div><p>The same</p><p>text</p></div></body>") for i in range(9)]
    got = main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["The same text"] * 9
