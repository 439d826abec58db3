"""URL filter: host and path rules first, then two character language models learnt from what the rules decide."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.native import ascii_lower, save

CONTEXT = 4  # characters that a model looks back at most
STRENGTH = 2.0  # how many characters seen after a context weigh as much as the next shorter context
BEGIN, END = "\x02", "\x03"
COMMON = 10_000
MOST = 2_000  # bound of a normalised score, in hundredths


class Rule(NamedTuple):
    """Allow or block a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does.

    Of equally long rules the first in the list wins.
    """
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(
        F.lit(None).cast("struct<rule: string, verdict: string>"),
        *[
            F.when(
                ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in longest_first
        ],
    )


def character_windows(url: Column) -> Column:
    """Each character of a URL, and its end, behind the CONTEXT characters before it."""
    characters = F.concat(
        F.array_repeat(F.lit(BEGIN), CONTEXT), F.array_remove(F.split(url, ""), ""), F.array(F.lit(END))
    )
    return F.transform(
        F.array(characters),
        lambda all_: F.transform(
            F.sequence(F.lit(1), F.size(all_) - CONTEXT), lambda i: F.array_join(F.slice(all_, i, CONTEXT + 1), "")
        ),
    )[0]


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Per window its log10 probability ratio between two smoothed variable-order Markov models.

    ``counts`` holds each window once, with how often accepted and rejected
    URLs have it.  A character's probability after a context mixes what was
    seen there with its probability after the context without its first
    character, so that it rests on the longest context known.
    """
    shorter = None
    for length in range(1, CONTEXT + 2):
        tail = F.substring("window", -length, length)
        seen = counts.groupBy(tail.alias("tail")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        after = Window.partitionBy(F.substring("tail", 1, length - 1))
        if shorter is None:
            seen = seen.withColumns({"p_accepted": F.lit(1 / 256), "p_rejected": F.lit(1 / 256)})
        else:
            seen = seen.withColumn("rest", F.substring("tail", 2, length - 1)).join(shorter, "rest")
        shorter = seen.select(
            F.col("tail").alias("rest"),
            *[
                ((F.col(side) + STRENGTH * F.col(f"p_{side}")) / (F.sum(side).over(after) + STRENGTH)).alias(f"p_{side}")
                for side in ("accepted", "rejected")
            ],
        )
    return shorter.select(F.col("rest").alias("window"), F.log10(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Per distinct URL the mean log10 ratio of its characters; above 0 it reads like an accepted one.

    Windows that make up a ten-thousandth of all, of which there are ten
    thousand at most, are broadcast; the others meet their ratio in a shuffle,
    unless their table is small.  So no window fills a task.
    """
    total = counts.agg(F.sum("all")).first()[0] or 0
    ratios = save(likelihood_ratios(counts).join(counts.select("window", "all"), "window"), "url-ratios")
    common = ratios.where(F.col("all") * COMMON >= total).select("window", "ratio")
    rare = ratios.where(F.col("all") * COMMON < total).select("window", "ratio")
    windows = urls.select(
        F.xxhash64("url").alias("one"), F.hash("url").alias("two"), F.explode(character_windows(F.col("url"))).alias("window")
    )
    found = windows.join(F.broadcast(common), "window", "left")
    met = found.where("ratio IS NOT NULL").unionByName(found.where("ratio IS NULL").drop("ratio").join(rare, "window"))
    means = met.groupBy("one", "two").agg(F.avg("ratio").alias("score"))
    keyed = urls.withColumns({"one": F.xxhash64("url"), "two": F.hash("url")})
    return keyed.join(means, ["one", "two"]).drop("one", "two")


def best_cut(scored: DataFrame) -> float:
    """The score nearest to 0 from which on URLs are accepted so that the mean error rate of both sides is least.

    ``scored`` holds URLs that no model has learnt from.  Only counts per
    hundredth of the score reach the driver, 4,001 at most.  0 if a side is empty.
    """
    bins = F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(F.col("score") * 100))).cast("int")
    rows = scored.groupBy(bins.alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    counts = sorted((r["bin"], r["good"], r["bad"]) for r in rows.collect())
    good, bad = sum(c[1] for c in counts), sum(c[2] for c in counts)
    if not good or not bad:
        return 0.0
    lost, kept, before = 0, bad, -MOST
    cuts = []
    for at, more_good, more_bad in [*counts, (MOST + 1, 0, 0)]:
        cut = max(before, min(0, at))  # anywhere between two filled bins is as good
        cuts.append((lost / good + kept / bad, abs(cut), cut / 100))
        lost, kept, before = lost + more_good, kept - more_bad, at + 1
    return min(cuts)[2]


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add host, path, rule, verdict and score to pages by their ``url``.

    The rules decide first.  The URLs they allow and block teach two character
    models, and the length-normalised difference of a URL's log-likelihoods
    under these decides the rest: ``allow`` from the calibrated cut on, else
    ``block``.  The cut is set on a fifth of the decided hosts, which the models
    don't learn from.  ``score`` is the difference less the cut, null where a
    rule decides.

    Each different URL counts once, however many pages have it.  A null URL
    counts as an empty one; no rule fits these.  If the rules decide nothing, or
    all alike, there is nothing to learn and the rest is allowed.  Columns of
    these five names are replaced, others and repeated rows stay.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rest = pages.drop("host", "path", "rule", "verdict", "score")
    url = F.coalesce("url", F.lit(""))
    distinct = pages.select(url.alias("url")).distinct()
    rule = match_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    decided = save(
        distinct.select(
            "url",
            (rule["verdict"] == "allow").alias("accepted"),
            (F.pmod(F.xxhash64(url_host(F.col("url"))), F.lit(5)) == 0).alias("held_out"),
        ),
        "urls",
    )
    learnt = F.when(~F.col("held_out"), F.col("accepted"))
    counts = save(
        decided.select(learnt.alias("accepted"), F.explode(character_windows(F.col("url"))).alias("window"))
        .groupBy("window")
        .agg(
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.count(F.lit(1)).alias("all"),
        ),
        "url-windows",
    )
    scored = save(score_urls(decided.where("accepted IS NULL OR held_out"), counts), "url-scores")
    cut = best_cut(scored.where("accepted IS NOT NULL"))
    scores = scored.where("accepted IS NULL").select(F.col("url").alias("__url"), (F.col("score") - cut).alias("score"))
    fit = match_rule(F.col("host"), F.col("path"), rules)
    found = (
        rest.withColumns({"host": host, "path": path})
        .withColumn("__fit", fit)
        .join(scores, url == F.col("__url"), "left")
    )
    model = F.when(F.col("score") < 0, "block").otherwise("allow")
    return found.withColumns(
        {"rule": F.col("__fit")["rule"], "verdict": F.coalesce(F.col("__fit")["verdict"], model)}
    ).select(*rest.columns, "host", "path", "rule", "verdict", "score")
