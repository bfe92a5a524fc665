"""Main text of small pages that the tests build."""

from __future__ import annotations

import time

import pytest

from tunestar.llm import site_style

PAGES = {
    None: "",
    "": "",
    "plain  text": "plain text",
    "<article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<p>four</article>": "A & B one two three four",
    "<nav>menu</nav><article>x<script>var a='</p>'</script>y</article><footer>f</footer>": "x y",
    "<header>site</header><main><header><h1>t</h1></header><p>x</p><aside>no</aside></main><div>out</div>": "t x",
    "<div class='ad banner'>buy</div><div>text<!-- <p>no</p> --></div><div id=comments><p>hi</p></div>": "text",
    "<div class=\"cookie-notice\">ok?</div><p>a<p hidden>b<p>c": "a c",
    "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>": "one two 3 4",
    "<p title='a > b'>c</p></div></div><p>d": "c d",
    "<article><form>f<input>g</form>t&nbsp;&eacute;&#8217;</article>": "t é’",
    "<body class='has-sidebar'><article class='post category-cookies'>x</article><nav>n</nav></body>": "x",
    "<div class='page share'><main>x</main></div>": "x",
    "<aside><article>teaser</article></aside><div>text</div>": "teaser text",
    "<p class=it's>One isn't lost</p><p>Two": "One isn't lost Two",
    "<article>a <a class='advert banner'>BUY <b>NOW</b></a><b class=share>b</b> c</article>": "a b c",
    "<title>t</title><style>p{}</style><p>1 < 2": "1 < 2",
}


@pytest.mark.parametrize("html", PAGES)
def test_page_text(html):
    assert site_style.main_text(html, set()) == PAGES[html]


def test_broken_pages_take_linear_time():
    start = time.perf_counter()
    assert len(site_style.main_text("<a " * 350_000, set())) > 1_000_000
    assert time.perf_counter() - start < 3


def page(site: str, i: int) -> str:
    return f"<div class=top><p>Welcome to {site}</p></div><div class=story><p>Story {i} of {site}</p><p>more {i * 7}</p></div>"


def test_parts_that_a_site_repeats_are_removed(spark):
    rows = [(i, f"http://a.example/{i}", page("a", i), "h") for i in range(40)]
    rows += [(100 + i, f"https://b.example:80/{i}", page("b", i), "h") for i in range(3)]
    rows += [(200, None, page("c", 1), "h"), (201, "no url", page("c", 1), "h"), (202, "http://a.example/", None, "h"), (None, None, None, None)]
    rows += rows[:1]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    result = site_style.extract_main_text(pages).collect()
    assert len(result) == len(rows)
    texts = {r.page_id: r.text for r in result}
    assert texts[3] == "Story 3 of a more 21"
    assert texts[101] == "Welcome to b Story 1 of b more 7"  # too few pages to tell
    assert texts[200] == texts[201] == "Welcome to c Story 1 of c more 7"
    assert texts[202] == texts[None] == ""
    assert all(r.n_chars == len(r.text) for r in result)


def test_copies_of_a_page_keep_their_text(spark):
    def html(i):
        return f"<div class=top><p>Welcome</p></div><div class=wrap><article><h1>Title {i}</h1><p>story {i}</p></article></div>"

    rows = [(i, f"http://a.example/{i}", html(max(i, 400))) for i in range(430)]
    texts = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Title {max(i, 400)} story {max(i, 400)}" for i in range(430)}


def test_names_only_weigh_on_what_a_site_tells(spark):
    html = "<nav><p>Menu</p></nav><div class=social-history><p>Chapter {0}</p></div><div class=plain><p>Imprint</p></div>"
    rows = [(i, f"http://a.example/{i}", html.format(i)) for i in range(40)]
    texts = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Chapter {i}" for i in range(40)}


def test_empty_table(spark):
    assert site_style.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
