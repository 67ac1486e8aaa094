"""Main text of small pages, all made up for the test."""

from __future__ import annotations

import pytest

from benefitlens.llm.html_text import main_text

BODY = "<p>The first paragraph, which is long enough to count as running text.</p><p>Another one follows, with a comma.</p>"
TEXT = "The first paragraph, which is long enough to count as running text.\n\nAnother one follows, with a comma."
MENU = '<ul class="main-menu"><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul>'


@pytest.mark.parametrize("page", [
    f'<body>{MENU}<div class="layout with-sidebar"><article>{BODY}</article><div class="sidebar">Buy this, now.</div></div></body>',
    f'<body>{MENU}<article id="job-search">{BODY}</article><div id="comments">Nice post, thanks.</div></body>',
    f'<body>{MENU}<div class="has-banner">{BODY}</div><div class="cookie-notice">We use cookies, as all do.</div></body>',
    f'<body>{MENU}<div class="search-header"><main>{BODY}<div class="share-buttons">Share, like</div></main></div></body>'])
def test_names_that_only_mention_furniture_keep_the_article(page):
    assert main_text(page) == TEXT


def test_headings_and_lists_of_links_inside_the_article_stay():
    page = (f'<body>{MENU}<article><div class="entry-header"><h1>Title</h1></div><h2><a href="#a">A linked heading</a></h2>{BODY}'
            '<ul><li><a href="/s1">Source one</a></li><li><a href="/s2">Source two</a></li></ul>'
            '<div class="related">More for you, today.</div></article></body>')
    assert main_text(page) == f"Title\n\nA linked heading\n\n{TEXT}\n\nSource one\n\nSource two"


def test_pages_without_text():
    assert main_text(None) == main_text("") == main_text("<script>let a = 1;</script>") == ""
