"""Personal data against the plain patterns; URL rules against a look at every rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from creditlens.llm.personal_data import KINDS, find_spans, fit_field, fit_personal_data, masked_text, pattern_spans, personal_spans
from creditlens.llm.url_rules import judge_urls
from tests.llm import plain


def test_patterns_on_random_text():
    draw = random.Random(4)
    for alphabet in ("0123456789.", "ab@.-_é ", "+0123() .-", "4111 -", "a1@.+ "):
        for _ in range(3000):
            text = "".join(draw.choice(alphabet) for _ in range(draw.randrange(45)))
            assert [(KINDS[k], a, b) for k, a, b in pattern_spans(text)] == plain.personal_data(text), text


def test_repeated_mention_gets_the_label():
    """Made-up numbers: the second mention lacks the country code, so no pattern finds it."""
    model = fit_field([f"call +49 30 555{i:05d} now" for i in range(40)])
    text = "é call +49 30 5550 1234, again: 30 5550 1234. Order 77 only."
    spans = find_spans([text, None, ""], model)
    assert [(KINDS[k], text[a:b], by) for k, a, b, by in spans[0]] == [("phone", "+49 30 5550 1234", True), ("phone", "30 5550 1234", False)]
    assert spans[1:] == [[], []]


def test_every_repeat_gets_the_label():
    """Made-up texts: the field knows order numbers that look like phone numbers, and repeats follow one another or lie far apart."""
    model = fit_field([f"call +49 30 555{i:05d} now. Order 77 {i % 89 + 10} {i * 7919 % 10**8:08d}, ref 20 {i * 104729 % 10**8:08d}" for i in range(200)])
    text = "call +49 30 5550 1234. Order 77 12 9876 5432. " + "again 30 5550 1234, ref 31 4444 0000; " * 30
    found = [(KINDS[k], text[a:b]) for k, a, b, by in find_spans([text], model)[0] if not by]
    assert found == [("phone", "30 5550 1234")] * 30


def test_repeats_alone_are_no_evidence():
    """Made-up numbers: the 16 digits fail the checksum, however often they come."""
    model = fit_field([f"card 4111 1111 1111 1111 or joe{i}@example.org, part {9890149938096989 + 10 * i if i % 9 == 0 else i}" for i in range(200)])
    assert all(by for *_, by in find_spans(["joe@example.org: " + "part 9890149938096989 " * 9], model)[0])


def test_masks_in_spark(spark):
    rows = [(1, "mail joe@example.org or joe@example.org"), (2, None), (3, ""), (None, "from 10.0.0.1 é")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    field = fit_personal_data(documents)
    assert [len(r.s) for r in documents.select(F.coalesce(personal_spans(field, "text"), F.array()).alias("s")).collect()] == [2, 0, 0, 1]
    assert [r.t for r in documents.select(masked_text(field, "text").alias("t")).collect()] == ["mail <email> or <email>", None, "", "from <ip> é"]


def test_longest_rule_decides(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("allow", "a.org", "/x/y"), ("block", "com", "/de/"), ("allow", "b.com", "/de/"), ("block", "b.com", "/de/")]
    draw = random.Random(2)
    urls = [None, "", "no scheme", "http://", "http://a.org", "HTTP://A.Org/x/?q#f", "x://a.org?/x/", "s://u://a.org/x/yz", "http://.org/", "http://a.org//x/"]
    urls += [f"http://{draw.choice(['', 'w.', 'za'])}{draw.choice(['a.org', 'b.com', 'org', 'net'])}{draw.choice(['', '/', '/x', '/x/', '/x/yy', '/de/', '/de'])}{draw.choice(['', '?a=/x/', '#b'])}" for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in judge_urls(pages, rules).collect():
        fits = [
            (len(host + path), verdict == "block", host + path) for verdict, host, path in rules
            if ("." + r.judged.host).endswith("." + host) and r.judged.path.startswith(path)
        ]
        _, blocked, rule = max(fits, default=(0, False, None))
        assert (r.judged.rule, r.judged.verdict) == (rule, "block" if blocked else "allow"), r.url
    assert judge_urls(pages, rules).where("page_id = 5").first().judged[:2] == ("a.org", "/x/")


def test_learns_from_the_end_of_long_texts(spark):
    """Made-up numbers that repeat without their country code only after a thousand other lines."""
    text = "page 1\n" * 1000 + "call +49 30 5550123 now, or 30 5550123\n"
    whole = fit_personal_data(spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string"))
    again = fit_field([text] * 3)
    assert abs(whole.traits - again.traits).max() < 1e-9 and abs(whole.pairs - again.pairs).max() < 1e-9
