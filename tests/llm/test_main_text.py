"""Extraction from made-up pages of several layouts, and the boosted trees behind it."""

from __future__ import annotations

import random

import numpy as np

from seriesbay.llm.boosting import fit
from seriesbay.llm.main_text import Page, _made_up_page, extract_main_text, learn_layouts

STORY = ["A headline", "First paragraph, with a link &amp; more: it has several words.", "Short.", "Last   words\nof the story, which end here."]


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    assert ((fit(rows[:3000], labels[:3000]).chances(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_new_layouts():
    trees, pick = learn_layouts(), random.Random(77)
    right = 0
    for _ in range(200):
        page = Page(_made_up_page(pick))
        wanted = "\n\n".join(text for node, text in page.blocks if page.wanted[node])
        right += page.text(trees.chances(page.features())) == wanted
    assert right >= 190


def page(before: str, start: str, end: str, after: str) -> str:
    story = f"<h1>{STORY[0]}</h1><p>{STORY[1]}</p><p>{STORY[2]}<p><b>{STORY[3]}<br>"
    return f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>{before}{start}{story}{end}{after}</body></html>"


def test_table(spark):
    menu = "<nav><ul>" + "<li><a href='/'>Item</a></li>" * 6 + "</ul></nav>"
    comments = "<div class='comments'>" + "<div class='comment'><p>I agree with every word of this story.</p></div>" * 3 + "</div>"
    rows = [
        (1, "u", page(menu + "<script>var a='</p>';</script><!-- x -->", "<article>", "</article>", "<footer>Copyright, all of it.</footer>"), 0),
        (2, None, page(menu + "<div class='ad'>Buy this now, it is good.</div>", "<main>", "</main>", comments), 0),
        (3, "u", None, 0), (4, "u", "", 0), (5, "u", "<div>" * 3000 + "<div class=", 0), (1, "u", page("", "<article>", "</article>", ""), 0),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = [(r.page_id, r.url, r.text) for r in extract_main_text(pages).collect()]
    story = "\n\n".join([STORY[0], STORY[1].replace("&amp;", "&"), STORY[2], "Last words of the story, which end here."])
    assert found == [(1, "u", story), (2, None, story), (3, "u", ""), (4, "u", ""), (5, "u", ""), (1, "u", story)]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_heads_without_end_tag_and_self_closed_drawings():
    shown = lambda html: [text for _, text in Page(html).blocks]
    for start in ("<body>", "<p>", "<body class='x'><svg/>", "<svg viewBox='0 0 1 1'/>", "<svg><svg/><text>No</text></svg>", "<math/>", "</head><body>", ""):
        assert shown(f"<html><head><meta charset='utf-8'><title>No</title><style>p{{}}</style>\n{start}Story") == ["Story"]
