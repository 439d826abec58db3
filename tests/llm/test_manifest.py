"""Hash trees against plain Python, on invented rows with null and repeated keys."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from emporium.llm import manifest

SCHEMA = "id long, part string, text string, path string, node string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, i):
    found = ""
    for level in levels[:-1]:
        run = i // 3 * 3
        found += "".join(level[run:i] + level[i + 1 : run + 3])
        i //= 3
    return found


def plain_manifest(rows):
    parts = {}
    for key, part, text, *_ in rows:
        leaf = sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)])
        parts.setdefault(part, []).append((-(1 << 63) if key is None else key, leaf, key))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: levels_of([leaf for _, leaf, _ in sorted(parts[p], key=lambda r: r[:2])]) for p in names}
    top = levels_of([trees[p][-1][0] for p in names])
    return sorted(
        (repr(row[2]), repr(p), row[1], trees[p][-1][0], top[-1][0], siblings(trees[p], i) + siblings(top, k))
        for k, p in enumerate(names)
        for i, row in enumerate(sorted(parts[p], key=lambda r: r[:2]))
    )


def build(frame):
    digest = manifest.row_digest([F.col("id"), F.col("text")])
    return manifest.build_manifest(frame, "part", "id", digest, again=digest)


@pytest.mark.parametrize("height", [1, 2, 6])
def test_trees_match_plain_python(spark, monkeypatch, height):
    """Low trees per stage give many stages; the full height gives one."""
    monkeypatch.setattr(manifest, "LEVELS", height)
    monkeypatch.setattr(manifest, "BLOCK", 3**height)
    draw = random.Random(height)
    rows = [(draw.choice([i, -i, i << 40]), draw.choice([None, "", "a", "É", "one"]), draw.choice([None, "", "é\n", str(i)]), "x", "y") for i in range(120)]
    rows += [(7, "a", "same", "", ""), (7, "a", "other", "", ""), (None, "a", "t", "", ""), (None, "a", None, "", "")]
    rows += [(3, "alone", "t" * 100_000, "", "")]
    got = build(spark.createDataFrame(rows, SCHEMA).repartition(4)).withColumn("top", manifest.fold(F.col("again"), F.col("path")))
    got = got.collect()
    assert all(r.top == r.root for r in got)
    paths = [(repr(r.id), repr(r.part), r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.path)) for r in got]
    assert sorted(paths) == plain_manifest(rows)


def test_equal_rows_and_single_rows(spark):
    rows = [(5, "a", "t", "", "")] * 5
    got = build(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and {r.root for r in got} == {levels_of([got[0].leaf] * 5)[-1][0]}
    alone = build(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert alone.leaf == alone.subroot == alone.root == sha("1:5", "1:t") and alone.path == []


def test_empty_table(spark):
    assert build(spark.createDataFrame([], SCHEMA)).collect() == []
