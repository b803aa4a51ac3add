"""What is no part of a page's text, on made-up pages."""

import pytest

from clickpulse.llm.pages import extract

LONG = "Sentences of another part. " * 40


@pytest.mark.parametrize("other", [
    f'<div class="sidebar">{LONG}</div>', f'<div id="cookie-notice"><p>{LONG}</p></div>', f'<div class="user-comments-section2">{LONG}</div>',
    '<div class="related-stories"><p>Read on.</p></div>', f'<div hidden><p>{LONG}</p></div>', f'<section class="reader-comments">{LONG}</section>'])
@pytest.mark.parametrize("article", ["<div><p>A short article.</p></div>", "<article><p>A short article.</p></article>"])
def test_other_parts_are_left_out_even_if_longer(article, other):
    for page in (article + other, other + article):
        assert extract(f"<html><body>{page}</body></html>", None) == "A short article."


def test_a_page_of_comments_has_no_text():
    assert extract(f'<body><div class="comments"><p>{LONG}</p></div></body>', None) == ""


def test_titles_in_a_header_stay():
    assert extract("<main><header><h1>Title</h1></header><p>The text of the page.</p></main>", None) == "Title The text of the page."
    assert extract("<header><h1>Site</h1></header><main><p>The text of the page.</p></main>", None) == "The text of the page."


def test_wrappers_with_marks_in_longer_names_stay():
    for name in ("content has-sidebar", "elementor-widget-container", "with-comments-open"):
        assert extract(f'<body><div class="{name}"><p>{LONG}</p></div></body>', None) == " ".join(LONG.split())
