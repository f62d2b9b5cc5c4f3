import time

import pytest

from tidewatch.llm.html_text import Page, main_texts


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>a<b>b</b> c\n d<br>e<p>f", "ab c d e\nf"),
        ("<article><h1>T</h1><p><b>x.<br><p>y</p></article><footer>z</footer>", "T\nx.\ny"),
        ("<nav>menu</nav><main><p>in</p><aside>side</aside><div class='cookie-notice'>ok?</div></main>out", "in"),
        ("<article><p>a</p><section id=comments><article><p>nice</p></article></section></article>", "a"),
        ("<body class='single has-sidebar'><div id=content class='with-sidebar'><p>a</p><div class='sidebar'>side</div></div></body>", "a"),
        ("<main id=search><article class='post no-comments tag-social'><p>a</p><div class='social no-print'>share</div></article></main>", "a"),
        ("<script>var t='</p><article>';</script><style>p{}</style><p>a</p><!-- <p>no</p> --><p>&copy;&#233;&lt;b&gt;</p>", "a\n©é<b>"),
        ("<p title='a > b'>q</p><ul><li>one<li>two<ul><li>deep</ul><li>three</ul>", "q\none\ntwo\ndeep\nthree"),
        ("</div></p><div>open <i>end", "open end"),
        ("a < b and <3", "a < b and <3"),
        ("<div id=story>Long story</div><article class=teaser>Other</article>", "Long story\nOther"),
        ("<p title=it's>one</p><p data-id=ad>two</p>", "one\ntwo"),
        ("<header><h1>Site</h1></header><article><header><h1>Title <i>two</i></h1><p>by me</p><nav><h2>menu</h2></nav></header><p>text</p></article>", "Title two\ntext"),
        ("<article><div class='entry-header'><h2>Title</h2>date</div><p>text</p></article>", "Title\ntext"),
        ("<p>cut off</p><a href='x", "cut off"),
        ("<p>" * 3000 + "x" * 100_000, "x" * 100_000),
    ],
)
def test_pages(html, text):
    assert Page(html).main_text() == text


@pytest.mark.parametrize("start", ["<", "<p ", "<p a=", "<p a='", "<!", "<a <a "])
def test_unfinished_markup_takes_linear_time(start):
    begin = time.process_time()
    assert Page("text" + start + "x" * 1_000_000).main_text() == "text"
    Page(start * 200_000)
    assert time.process_time() - begin < 2


def test_clashing_columns_stay(spark):
    row = (1, "http://a/", "<p>x</p>", "mine", 2, 3)
    found = main_texts(spark.createDataFrame([row], "page_id long, url string, html string, host string, templates int, _host int")).collect()
    assert [tuple(r) for r in found] == [(*row, "x")]


def test_templates_of_a_host_are_removed(spark):
    box = "<div><p>Read our other stories</p></div>"
    rows = [(i, f"https://News.example/{i}", f"<article><p>story {i}</p>{box}</article>", "old") for i in range(12)]
    rows += [(20 + i, "http://copies.example/", "<article><p>same</p><p>text</p></article>", "old") for i in range(30)]
    rows += [(60, "http://other.example/", f"<p>one</p>{box}", None), (61, None, None, None), (61, None, None, None), (62, "no host", "<p>x</p>", None)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    texts = [(row.page_id, row.text) for row in found.collect()]
    want = [(i, f"story {i}") for i in range(12)] + [(20 + i, "same\ntext") for i in range(30)]
    assert sorted(texts) == want + [(60, "one\nRead our other stories"), (61, ""), (61, ""), (62, "x")]


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
