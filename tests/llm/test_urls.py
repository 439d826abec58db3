"""URL filter: rules by plain Python, the character models by a plain recursion and by held-out hosts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.llm import urls
from emporium.llm.urls import BEGIN, CONTEXT, END, STRENGTH, Rule

RULES = [Rule("allow", "com", "/"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/"), Rule("block", "net", "/")]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule"),
    [
        ("http://WWW.A.com/en/1?x=/fr/", "www.a.com", "/en/1", "www.a.com/en/"),
        ("http://b.a.com/en/", "b.a.com", "/en/", "a.com/en/"),
        ("http://ba.com/en/#x", "ba.com", "/en/", "com/"),
        ("x://y://a.com/", "y:", "//a.com/", None),
        ("http://a.com", "a.com", "", None),
        ("http://a.com?q=/en/", "a.com", "", None),
        ("http://É.com/É", "É.com", "/É", "com/"),
        ("a.com/en/", "", "", None),
        ("line\nhttp://a.net/\nb", "a.net", "/\nb", "net/"),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_hosts_paths_and_rules(spark, url, host, path, rule):
    row = spark.createDataFrame([(url,)], "url string").select(
        urls.url_host(F.col("url")).alias("host"), urls.url_path(F.col("url")).alias("path")
    )
    row = row.withColumn("fit", urls.match_rule(F.col("host"), F.col("path"), RULES)).first()
    assert (row.host, row.path, row.fit and row.fit.rule) == (host, path, rule)


def test_ratios_match_a_plain_recursion(spark):
    draw = random.Random(2)
    texts = [("".join(draw.choices("abé/", weights=(5, 2, 1, 1), k=draw.randint(0, 12))), draw.random() < 0.4) for _ in range(60)]
    seen = {True: Counter(), False: Counter()}
    windows = Counter()
    for text, good in texts:
        text = BEGIN * CONTEXT + text + END
        for i in range(len(text) - CONTEXT):
            windows[text[i : i + CONTEXT + 1]] += 1
            for length in range(1, CONTEXT + 2):
                gram = text[i + CONTEXT + 1 - length : i + CONTEXT + 1]
                seen[good][gram] += 1
                seen[good][length, gram[:-1]] += 1

    def chance(good, gram):
        if not gram:
            return 1 / 256
        rest = chance(good, gram[1:]) if len(gram) > 1 else 1 / 256
        return (seen[good][gram] + STRENGTH * rest) / (seen[good][len(gram), gram[:-1]] + STRENGTH)

    frame = spark.createDataFrame(texts, "url string, accepted boolean")
    counts = frame.select("accepted", F.explode(urls.character_windows(F.col("url"))).alias("window")).groupBy("window")
    counts = counts.agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"), F.count("*").alias("all")
    )
    assert {r.window: r["all"] for r in counts.collect()} == windows
    got = {r.window: r.ratio for r in urls.likelihood_ratios(counts).collect()}
    assert got == pytest.approx({w: math.log10(chance(True, w) / chance(False, w)) for w in windows})
    scored = urls.score_urls(frame.select("url").distinct(), counts).collect()
    for row in scored:
        text = BEGIN * CONTEXT + row.url + END
        each = [got[text[i : i + CONTEXT + 1]] for i in range(len(text) - CONTEXT)]
        assert row.score == pytest.approx(sum(each) / len(each))


def test_models_carry_over_to_hosts_without_rules(spark):
    """Invented hosts: the rules block betting hosts and allow library hosts; others of both kinds have no rule."""
    draw = random.Random(4)

    def host(kind):
        return "".join(draw.choices(("bet", "win", "spin") if kind else ("book", "read", "page"), k=3)) + str(draw.randint(0, 99))

    rows = [(i, f"http://{host(i % 2)}.{('net', 'com')[i % 2 == 0]}/x{i}", "clash", 1) for i in range(800)]
    rows += [(i, f"http://{host(i % 2)}.org/x{i}", "clash", 2) for i in range(800, 1000)]
    rows += [(1000, None, None, 3), (1000, None, None, 3), (1001, "http://" + "win" * 30_000 + ".org/", None, 3)]
    frame = spark.createDataFrame(rows, "page_id long, url string, verdict string, other int")
    got = urls.judge_urls(frame, RULES).collect()
    assert len(got) == len(rows) and {r.other for r in got} == {1, 2, 3}
    right = [(r.verdict == "block") == (r.page_id % 2 == 1) for r in got if r.page_id < 1000 or r.page_id == 1001]
    assert sum(right) > 0.97 * len(right)
    assert all((r.score is None) == (r.rule is not None) for r in got)


def test_without_anything_to_learn(spark):
    frame = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(frame, RULES).collect()] == ["allow", "allow"]
    assert urls.judge_urls(frame, []).count() == 2
    assert urls.judge_urls(frame.limit(0), RULES).count() == 0
