"""Main text of pages made up for the tests: misleading names, unmarked comments, and broken markup."""

import time

import pytest

from adpath.llm.html_text import extract_main_text, main_text

PROSE = [
    "The harbour of the old town will be closed for repairs from Monday until the end of the month, the council said.",
    "Fishing boats may use the new pier in the meantime, while ferries leave from the next village down the coast.",
    "Repairs were put off for years because nobody could agree on who should pay for them in the first place.",
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in PROSE)
NAV = "<nav><a href=/>Home</a></nav>"


@pytest.mark.parametrize("name", ["legal-news", "search-engines", "notice-board", "copyright-reform", "story"])
def test_articles_whose_container_has_a_misleading_name(name):
    page = f'{NAV}<div class="{name}"><h1>Harbour closed</h1>{PARAGRAPHS}</div><div class="site-footer">All about us and our work.</div>'
    assert main_text(page).split("\n") == ["Harbour closed", *PROSE]


def test_a_section_about_search_stays_and_an_advert_goes():
    page = f'<article><h1>Title</h1>{PARAGRAPHS}<section class="search"><p>{PROSE[0]}</p></section><div class="ad"><p>{PROSE[1]}</p></div></article>'
    assert main_text(page).split("\n") == ["Title", *PROSE, PROSE[0]]


@pytest.mark.parametrize("heading", ["Comments", "3 comments", "Leave a reply", "Kommentare (2)"])
def test_reader_comments_without_a_name(heading):
    comments = f"<div><h3>{heading}</h3><div><b>Ann</b><p>I have used this harbour for thirty years and I will miss it very much.</p></div></div>"
    page = f"{NAV}<div><div><h1>Harbour closed</h1>{PARAGRAPHS}</div>{comments}</div>"
    assert main_text(page).split("\n") == ["Harbour closed", *PROSE]


@pytest.mark.parametrize(
    "junk", ["<div>word ", "<a title=\"x ", "<a b='>", "</p></q>", "<!", "<p>text <b>", "<h2>Comments</h2><p>word", "<", "&amp;&", "<div><h2>Comments</h2>word"]
)
def test_time_grows_with_the_page_only(junk):
    start = time.time()
    main_text(f"<article>{PARAGRAPHS}</article>" + junk * (300_000 // len(junk)))
    assert time.time() - start < 10


def test_tables_of_pages(spark):
    rows = [(1, f"<article>{PARAGRAPHS}</article>", "old", "x"), (2, None, None, None), (None, "", "", ""), (1, "<p", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, parent string")
    found = extract_main_text(pages).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [(1, "\n".join(PROSE), len("\n".join(PROSE))), (2, "", 0), (None, "", 0), (1, "", 0)]
    assert extract_main_text(pages.limit(0)).collect() == []
