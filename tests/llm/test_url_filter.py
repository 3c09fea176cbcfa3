"""Address verdicts against a plain loop over all entries. The addresses and lists are made up for the test."""

import random
import re

from tidemark.llm.jobs import PAGE_VERDICTS_SQL, page_verdicts
from tidemark.llm.url_filter import judge_urls
from tests.compare import assert_matches_sql


def by_loop(url, entries):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in entries if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_a_loop_over_all_entries(spark):
    draw = random.Random(3)
    labels, folders = ["a", "b", "www", "shop", "com", "net"], ["", "/", "/x", "/x/", "/x/y", "/x/y/z.html"]

    def host():
        return ".".join(draw.choices(labels, k=draw.randint(1, 4)))

    listed = {(host(), draw.choice(folders)): draw.choice(["allow", "block"]) for _ in range(60)}
    entries = [(h, p, v) for (h, p), v in listed.items()]
    urls = [f"http{draw.choice(['', 's'])}://{host()}{draw.choice(folders)}{draw.choice(['', '?q=://x/', '#top'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "http://", "http:///x/", "HTTP://WWW.Com/X/", "http://a..com/x/", "http://É.com/x", "a\n://com/x"]
    urls += ["http://" + "a." * 200_000 + "com/x/", "http://com/" + "x/" * 200_000, urls[0], urls[0]]
    rows = [(None if i % 50 == 7 else i // 2, url, "x", 1) for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, salt int")
    table = spark.createDataFrame([(*e, 1) for e in entries] + [(None, "/x", "block", 1), ("a", "/", None, 1)], "host string, path string, verdict string, page_id int")
    expected = sorted((row[0] or -1, *by_loop(row[1], entries)) for row in rows)
    # With one block nearly every key passes the filter, and the exact join alone decides.
    for blocks in (1 << 18, 1):
        got = [(r.page_id or -1, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table, blocks=blocks).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_entries_with_both_verdicts_block_and_empty_tables_are_fine(spark):
    pages = spark.createDataFrame([(1, "http://com/x"), (2, "http://net/x")], "page_id long, url string")
    listed = spark.createDataFrame([("COM", None, "allow"), ("com", "", "block")], "host string, path string, verdict string")
    assert {(r.page_id, r.rule, r.verdict) for r in judge_urls(pages, listed).collect()} == {(1, "com", "block"), (2, None, "allow")}
    assert judge_urls(pages, listed.limit(0)).count() == 2
    assert judge_urls(pages.limit(0), listed).count() == 0


def test_page_verdicts_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_matches_sql(page_verdicts(spark, folder), PAGE_VERDICTS_SQL, folder)
