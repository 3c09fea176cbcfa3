"""Patterns on texts made to be slow to search, and benchmark items of very few words. All texts are made up for the test."""

import random
import re
import time

from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.personal_data import mail_addresses, regular_spans
from tidemark.llm.warc import page_title, plain_text

MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|head|noscript|template)\b.*?</\1\s*>", re.S | re.I)


def test_addresses_are_those_of_the_plain_patterns():
    draw = random.Random(3)
    for _ in range(4000):
        text = "".join(draw.choices("a1.@%- +2é", k=draw.randint(1, 40)))
        assert mail_addresses(text) == [m.span() for m in MAIL.finditer(text)]
        expected = [m.span() for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        assert [(a, b) for kind, a, b in regular_spans(text) if kind == "ip"] == expected


def test_hidden_parts_are_those_of_the_plain_pattern():
    draw = random.Random(5)
    for _ in range(4000):
        page = "".join(draw.choices(["<!--", "-->", "<script>", "</SCRIPT >", "<style ", "</style>", "<p>", "<b", ">", " x ", "y"], k=draw.randint(1, 14)))
        visible = re.sub(r"<[/!?a-zA-Z][^>]*>", "", re.sub(r"</?p\b[^>]*>", "\n", HIDDEN.sub(" ", page)))
        assert plain_text(page).split() == visible.split()
    assert page_title("<title>a</b") is None and page_title("<TITLE x='1'> a &amp;\n b</title>") == "a & b"


def test_a_megabyte_of_anything_takes_a_moment():
    for part in ("7", "a", "a.", "1.", "@", "a@", "+1", "+1(", "1-"):
        began = time.monotonic()
        regular_spans("@ " + part * (1_000_000 // len(part)))
        assert time.monotonic() - began < 5, part
    for part in ("<!--", "<script>", "<p ", "<b ", "<title>", "<title ", "</script ", "<"):
        began = time.monotonic()
        page = part * (1_000_000 // len(part))
        plain_text(page), page_title(page)
        assert time.monotonic() - began < 5, part


def test_very_short_items_count_only_on_their_own(spark):
    documents = spark.createDataFrame(
        [(1, "This is a text."), (2, "Some text.\nIs\nMore text"), (3, "is"), (4, "What is it? Nobody knows"), (5, "Guess what is it made of"), (6, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "is"), (2, "What is it?"), (3, ""), (4, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, items).collect()} == {(2, 1), (3, 1), (4, 2)}
