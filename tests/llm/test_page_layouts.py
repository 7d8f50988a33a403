"""Pages whose layout names look like page furniture. All pages are made up for the tests."""

import time

import pytest

from retentio.llm.html_text import main_text

TEXT = "<h1>Title</h1><p>First, with some text, and more.</p><p>Second, also with text.</p>"
SIDE = "<div class=sidebar><p>Side, bar.</p></div>"


@pytest.mark.parametrize("page", [
    f'<article class="post category-social">{TEXT}</article>{SIDE}',
    f'<main class="no-sidebar">{TEXT}{SIDE}</main>',
    f'<div class="has-sidebar"><article>{TEXT}</article>{SIDE}</div>',
    f"<form action=x><div><article>{TEXT}</article></div>{SIDE}</form>",
    f'<div class="has-sidebar"><div class="content">{TEXT}</div>{SIDE}</div>',
    f'<article><div class="entry share-enabled">{TEXT}</div></article>{SIDE}',
    f"<form action=x><div>{TEXT}</div>{SIDE}</form>",
    f"<main><div>{TEXT}</div><div class=comments><article><p>I agree.</p></article></div></main>",
])
def test_layout_names_do_not_hide_the_text(page):
    assert main_text(f"<body>{page}</body>") == "Title\n\nFirst, with some text, and more.\n\nSecond, also with text."


@pytest.mark.parametrize("page", [
    f'<article data-title="The hidden life of trees">{TEXT}</article>',
    f'<div class="flex hidden lg:flex"><article>{TEXT}</article></div>{SIDE}',
    f"<div hidden><main>{TEXT}</main></div>{SIDE}",
    f"<article>{TEXT.replace('<h1>', '<h1 id=social-impact>')}</article>",
    f'<article><section id="search-algorithms">{TEXT}</section></article>',
    f'<article><section class="notice-period">{TEXT}</section><div class="social-share">Share, me.</div></article>',
    f'<article>{TEXT.replace("<p>Second", "<div hidden>Second").replace("text.</p>", "text.</div>")}</article>',
    f"<article data-t=it's>{TEXT}</article><div class=ad>That's, all.</div>",
    f'<article class="post"">{TEXT}</article>{SIDE}',
    f'<article title="open>{TEXT}</article>',
    f'<article>{TEXT}<div class="comment-list"><p>I agree.</p></div><div id=newsletter-form>Join, us.</div></article>',
])
def test_only_whole_names_and_real_attributes_count(page):
    assert main_text(f"<body>{page}</body>") == "Title\n\nFirst, with some text, and more.\n\nSecond, also with text."


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + "Deep, text.", "<article>" * 50_000 + "Deep, text." + "</b></article>" * 50_000,
    "<div class='a b' id=c>" * 50_000 + "Deep, text." + "</section>" * 50_000])
def test_deep_pages_take_no_longer_than_flat_ones(page):
    start = time.process_time()
    assert main_text(page) == "Deep, text."
    assert time.process_time() - start < 2
