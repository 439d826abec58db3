"""Property tests: text and path functions against plain Python definitions."""

from __future__ import annotations

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from emporium.functions.nested import category_path
from emporium.functions.text import ascii_tokens

# Printable text without surrogates, with the characters the rules care about made common.
TEXT = st.text(
    alphabet=st.one_of(
        st.sampled_from(list("ab Z9>-ãé ,.\t\n")),
        st.characters(blacklist_categories=("Cs", "Cc")),
    ),
    max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_tokens_are_ascii_runs(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d string")
    got = {r.i: r.t for r in df.select("i", ascii_tokens("d").alias("t")).collect()}
    for i, v in enumerate(values):
        want = None if v is None else [t.lower() for t in re.findall(r"[A-Za-z0-9]+", v)]
        assert got[i] == want, v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(TEXT, min_size=1, max_size=5), min_size=1, max_size=30))
def test_path_levels_are_split_and_trimmed(spark, paths):
    trees = [json.dumps([" >> ".join(levels)]) for levels in paths]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(trees)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", category_path("t").alias("p")).collect()}
    for i, levels in enumerate(paths):
        first = " >> ".join(levels)
        want = [part.strip(" \t\n\x0b\x0c\r") for part in first.split(">>")]
        assert got[i] == want, first
