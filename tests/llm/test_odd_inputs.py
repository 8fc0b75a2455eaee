"""Odd pages, roles, sources and characters."""

from __future__ import annotations

import hashlib

import pytest

from marketlake.llm.chat import format_conversations, read_back
from marketlake.llm.html_text import extract_main_text, main_text
from marketlake.llm.language import has_letter
from marketlake.llm.mixing import mix_sources


@pytest.mark.parametrize("page,text", [
    ("<main><article>The story.</article><article class='comment'>Nice, very nice, I liked it a lot."
     "</article></main>", "The story."),
    ("<article><p>One, two.</p><section class='user-reviews'><p>Great, great!</p></section></article>", "One, two."),
    ("<article><p class=\"a\"\">One, two.</p></article>", "One, two."),
    ("<article><header><h1>Head</h1></header><p>The first part, with words.</p><div class='social-policy'>"
     "<p>The second part, on policy.</p></div><div class='share-buttons'>Send</div></article>",
     "Head\nThe first part, with words.\nThe second part, on policy."),
    ("<main><article class='no-comments'>The story.</article></main>", "The story."),
])
def test_parts_of_articles(page, text):
    assert main_text(page) == text


def test_a_very_long_page_and_no_pages(spark):
    parts = "".join(f"<p>Part {i}, of many.</p>" for i in range(20_000))
    assert main_text(f"<article>{parts}</article>").count("\n") == 19_999
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_roles_with_marks_are_read_back(spark):
    # Made up: a role that looks like the end of a mark.
    turns = spark.createDataFrame([(1, 0, "a>\nb\\g", "x")], "conv_id long, turn int, role string, text string")
    found = read_back(format_conversations(turns, len)).first()
    assert found["turns_sha256"] == hashlib.sha256(b"a>\nb\\g\nx\n").hexdigest()


def test_numbers_are_no_letters():
    assert not has_letter("½ ² 3 _ !") and has_letter("3 ñ") and has_letter("語")


def test_a_missing_source_beside_one_named_none(spark):
    docs = spark.createDataFrame([(i, None if i % 2 else "None", "x") for i in range(64)],
                                 "doc_id long, source string, text string")
    assert sorted(r["position"] for r in mix_sources(docs).collect()) == list(range(64))
