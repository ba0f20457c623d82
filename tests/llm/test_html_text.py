"""The article of a page without what surrounds it."""

from __future__ import annotations

import pytest

from aspectlens.llm.html_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Site - Story</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="with-sidebar"><header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for everyone.</div>
<article><h1>Caf&eacute; &amp; bar</h1><p><b>First   paragraph,<br>with a break
and markup that is never closed.<p>Short.</p><form><input name=q><button>Go</button></form>
<div class="ad-slot"><p>Buy now!</p></div><ul><li>One<li>Two</ul><p>Last &#8220;words&#8221; of a longer story.</p></article>
<aside>Read also: other stories that may interest you.</aside>
<section id="comments"><p>I read this story and liked it a lot, thanks for writing.</p></section>
<footer>&copy; 2024 The Site</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == ("Café & bar\nFirst paragraph, with a break and markup that is never closed.\nShort.\n"
                               "One\nTwo\nLast “words” of a longer story.")


def test_page_without_article_element():
    long = "A sentence of the story that goes on for a while and says something. " * 5
    page = f"<div><a>x</a> <a>y</a> <a>z</a></div><div><p>{long}</p><p>End.</p></div><div><a>a</a><a>b</a><a>c</a></div>"
    assert main_text(page) == f"{long.strip()}\nEnd."


def test_article_split_over_several_elements():
    long = ("A sentence of the story that goes on for a while and says something. " * 8).strip()
    menu = "<div><a>Home</a> <a>News</a></div>"
    page = (f"<body>{menu}<div><h1>Headline</h1></div><div><p>{long}</p></div><section><p>A short part.</p></section>"
            f"{menu}<div><p>{long}</p></div>{menu}</body>")
    assert main_text(page) == f"Headline\n{long}\nA short part.\n{long}"


@pytest.mark.parametrize("before, after", [
    ("<div class='has-sidebar'>", "</div>"), ("<div class='sidebar left'>", "</div>"), ("<main><div id='widget'>", "</div></main>"),
])
def test_marked_elements_around_the_article(before, after):
    story = "<header class='entry-header'><h1>Headline</h1></header><p>The story itself, told in a sentence or two.</p>"
    comments = "<div id='comments'><article class='comment'><p>" + "I liked it a lot. " * 20 + "</p></article></div>"
    text = "Headline\nThe story itself, told in a sentence or two."
    assert main_text(f"{before}<article class='comments-open'>{story}</article>{comments}{after}") == text
    assert main_text(f"<article><div class='share content'>{story}</div><div class='ad'>Buy</div></article>") == text


STORY = "The story itself, told in a sentence or two."
LONG = ("Another text that goes on for a while and says something of its own. " * 9).strip()


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>Site</title><meta name=x><body><article><p>{STORY}</article>", STORY),
    (f"<head><link rel=x><p>{STORY}", STORY),
    (f"<body><form action='/'><nav>Menu</nav><article><p>{STORY}</p><form>Your name</form></article></form>", STORY),
    (f"<form><div><p>{LONG}</p></div></form>", LONG),
    (f"<article><p>{STORY}</p></article><div><p>{LONG}</p></div>", f"{STORY}\n{LONG}"),
    (f"<article><p>{LONG}</p></article><article><p>{STORY}</p></article>", f"{LONG}\n{STORY}"),
    (f"<body><div><p>{LONG}</p></div><div><p>The end.</p></div><div><a>Home</a> <a>News</a></div>", f"{LONG}\nThe end."),
    (f"<article><p class='social-impact'>{STORY}</p><p id='search-results-study'>{STORY}</p><p class='ad'>Buy</p></article>",
     f"{STORY}\n{STORY}"),
])
def test_no_part_of_an_article_is_lost(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain", "plain"), ("<nav>only a menu</nav>", ""), ("a < b & c", "a < b & c"),
    ("</div></p>x", "x"), ("<article>" + "<p>word</p>" * 20_000, "\n".join(["word"] * 20_000)), ("<!-- gone", ""),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_column_is_added_or_replaced(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (None, None, None)], "page_id long, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == pages.columns
    assert {r["page_id"]: r["text"] for r in got.collect()} == {1: main_text(PAGE), None: ""}
    assert extract_main_text(pages.limit(0)).collect() == []
