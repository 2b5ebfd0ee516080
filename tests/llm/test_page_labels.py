"""Labels remove what surrounds an article, never the article or parts of it. All pages are made up for the tests."""

import time

import pytest

from creaseflow.llm.html_text import Page

BODY = "<h1>Title</h1><p>The first paragraph of the article has some length.</p><p>The second one has as much to say.</p>"
TEXT = "Title\n\nThe first paragraph of the article has some length.\n\nThe second one has as much to say."


@pytest.mark.parametrize("page", [
    f'<div class="content-sidebar-wrap"><article>{BODY}</article></div>',
    f'<div class="post no-sidebar">{BODY}</div>',
    f'<div class="widget"><article>{BODY}</article></div>',
    f'<div class="page social"><div>{BODY}</div></div>',
    f'<div id="comments"><article>{BODY}</article></div>',
    f'<article data-id="share">{BODY}</article><div class="site-footer">Imprint</div>',
    f'<article>{BODY}<div class="share-buttons">Share this</div></article><div class="sidebar">More</div>',
    f'<article>{BODY}</article><div id="comments">{"<article><p>A reader writes at length.</p></article>" * 20}</div>',
    f'<article>{BODY}<ol class="comment-list">{"<li>A reader writes at length.</li>" * 20}</ol></article>',
])
def test_the_article_stays_and_its_surroundings_go(page):
    assert Page(page).text() == TEXT


def test_sections_named_after_their_topic_stay():
    parts = '<h2 id="related">Related work</h2><p>Others did it.</p><section id="social-effects"><p>It helps.</p></section>'
    assert Page(f"<article>{BODY}{parts}</article>").text() == f"{TEXT}\n\nRelated work\n\nOthers did it.\n\nIt helps."


@pytest.mark.parametrize("page", [
    f'<form method="post"><div class="menu"><label>Search</label><input></div><article>{BODY}</article></form>',
    f'<form id="aspnetForm"><div><div>{BODY}</div></div><select><option>One</option></select></form>',
    f'<svg class="logo"/><article>{BODY}</article>',
    f'<svg-icon name="x"></svg-icon><title-card></title-card><article>{BODY}</article>',
    f'<script>document.write("</style><p>Not this</p>")</script><article>{BODY}</article>',
    f'<noscript>Please enable scripts<iframe src="x"></iframe></noscript><article>{BODY}</article>',
    f'<noscript><iframe src="x"></iframe>Please enable scripts</noscript><div>{BODY}</div>',
])
def test_forms_drawings_and_scripts(page):
    assert Page(page).text() == TEXT


def test_headline_and_last_paragraph_in_their_own_boxes():
    middle = "<p>A long paragraph of the article that tells most of it.</p>" * 5
    menu = '<ul><li><a href="/">Start</a></li><li><a href="/news">All the news of today</a></li></ul>'
    page = f"<body>{menu}<div><div><h1>Title</h1></div><div>{middle}</div><div><p>The end.</p></div></div><div>Imprint</div></body>"
    assert Page(page).text() == "\n\n".join(["Title", *["A long paragraph of the article that tells most of it."] * 5, "The end."])


def test_many_unclosed_tags_take_linear_time():
    started = time.process_time()
    assert Page("<div><b>" * 50_000 + "text").text() == "text"
    assert time.process_time() - started < 10
