"""HTML text extraction tests. The sites and their malformed markup are synthetic."""

import html
import re

import pytest

from sluiceway.llm import queries
from sluiceway.llm.markup import PageParser
from sluiceway.llm.templates import _extract_class_layouts, _Template
from tests.support import assert_same_rows, read_dataset_rows


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>&lt;p&gt; &amp;amp; &#233;",
            "a bc d e\n<p> &amp; é",
        ),
        (
            "<script>'</p>'</script><style>p{}</style><!-- <p>x --><p title='>'>a < b",
            "a < b",
        ),
        (
            "<head><title>t</title><ARTICLE><header><h1>T</h1></header>x</span></div>y",
            "T\nxy",
        ),
        (
            "<article>x<form>f</form><div id=comments><p>long remark</div><aside>s</aside>y",
            "x\ny",
        ),
        (
            "<header>site</header><div class='has-sidebar'>x<p hidden>y</div><footer>f",
            "x",
        ),
        ("<article><p>story<div><a href=1>more</a> <a href=2>links</a></div>", "story"),
        (
            "<div><h1>Title</h1></div><div><ul><li>first item<li>b</ul>",
            "Title\nfirst item\nb",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<div>" * 5000 + "deep" + "<a " * 5000, "deep"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER}A"),
        (
            "<form><nav>menu</nav><div><h1>T</h1><p>the story<div class=ad>buy</div>",
            "T\nthe story",
        ),
        (
            "<div class='sidebar-left'><h1>T</h1><p>the story<aside>more</aside>",
            "T\nthe story",
        ),
        ("<div class=banner><h1>A long name of the site</h1></div><div>x</div>", "x"),
    ],
    ids=range(13),
)
def test_extracts_main_text_without_site_template(source, text):
    assert _Template(None).main_text(PageParser().read(source)) == text


@pytest.mark.parametrize(
    "tokens, nested",
    [
        ([1, 3, 4, 9, 3, 4, 2], {10: 0, 20: 1}),
        ([1, 3, 4, 4, 3, 2], {10: 0}),
        ([1, 3, 2, 4], {10: 0}),
        ([1, 2, 3, 4], {10: 0, 20: 0}),
    ],
)
def test_classes_must_be_ordered_and_nested(tokens, nested):
    layouts = _extract_class_layouts(tokens, {1: 10, 2: 10, 3: 20, 4: 20})
    assert {class_id: after for class_id, _, after in layouts} == nested


def test_extracts_article_text_from_each_page(spark, small_data):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, read_dataset_rows(small_data, "pages"))
    assert_same_rows(queries.page_texts(spark, small_data), expected)
