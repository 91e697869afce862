"""Main text of made-up pages: what belongs to an article, and pages with broken markup."""

import time

import pytest

from tardy.llm.page_text import main_text

PROSE = "This paragraph has enough plain words to be the text that a reader came for. " * 4
LINKS = "".join(f"<li><a href='/{i}'>Another page {i}</a></li>" for i in range(8))


def text_of(inside):
    page = (f"<body><nav><ul>{LINKS}</ul></nav><article><h1>Title</h1><p>{PROSE}</p>{inside}<p>{PROSE}</p></article>"
            "<footer>Imprint</footer></body>")
    text = main_text(page)
    before, after = f"Title {PROSE.strip()}", PROSE.strip()
    assert text.startswith(before) and text.endswith(after)
    return text[len(before):-len(after)].strip()


@pytest.mark.parametrize("inside", [
    "<h2 id='search'>Kept</h2>", "<h2 id=login>Kept</h2>", "<section id='related-work'><h2>Kept</h2></section>",
    "<section id='search'><p>Kept</p></section>", "<section id='comments'><p>Kept</p></section>",
    "<p id='share-price'>Kept</p>", "<p data-id='comment-5'>Kept</p>", "<p title='role=menu id=menu'>Kept</p>",
    "<p class=\"a\"\">Kept</p>", "<p title=it's>Kept</p>", "<p title=\"a>b\">Kept</p>", "<p class = 'x' >Kept</p>",
    "<p>Ke<span class='share-price'>pt</span></p>", "<div class='no-sidebar'>Kept</div>"])
def test_kept(inside):
    assert text_of(inside) == "Kept"


@pytest.mark.parametrize("inside", [
    "<div class='advert'>Buy now</div>", "<p>Kept <span class='advert'>Buy now</span></p>", "<p class='ad'>Buy now</p>",
    f"<div id='related-posts'><ul>{LINKS}</ul></div>", "<div id='comments'><p>First!</p><p>Nice</p></div>",
    "<section id='comments'><div class='comment'>First!</div></section>", "<aside>More</aside>",
    "<div id='newsletter'>Your address <form><input name='mail'></form></div>", "<div role='navigation'>Up</div>",
    "<p>Kept <span class='ad'>Buy now</p>"])
def test_left_out(inside):
    assert text_of(inside) in ("", "Kept")


def test_an_open_inline_advert_ends_with_its_block():
    assert text_of("<span class='ad'>Buy<p>Kept</p>") == "Kept"


@pytest.mark.parametrize("broken", ["<b>", "</i><b>", "<div>", "<b></div>", "<p class=\"a", "<a href='", "<li><ul>"])
def test_time_grows_with_the_page(broken):
    def seconds(n):
        start = time.process_time()
        main_text(f"<body><p>{PROSE}</p>" + f"{broken}x" * n + "</b></i>" * n)
        return time.process_time() - start

    seconds(100)
    assert min(seconds(40_000) for _ in range(2)) < 8 * max(seconds(10_000), 0.02)
