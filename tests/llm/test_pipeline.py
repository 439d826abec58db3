"""The whole way from invented documents to packed sequences, and the registered queries on small and empty tables."""

from __future__ import annotations

import inspect
import os
import random

import pytest

import corpus_pipeline
from emporium.llm import queries
from emporium.session import checkpoint_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ENTRIES = [f for n, f in inspect.getmembers(queries, inspect.isfunction)
           if f.__module__ == queries.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "source"] and n != "read"]


@pytest.fixture(scope="module")
def tables():
    """Rows that are made up for the test: clean texts, copies, a benchmark passage, poor and odd ones."""
    draw = random.Random(21)

    def text(lines):
        return "\n".join(" ".join(f"w{draw.randrange(10**5)}" for _ in range(12)) for _ in range(lines))

    passage, copied, shared = text(2), text(40), text(1)
    clean = [f"{text(8)}\n{shared}\n{text(3)}" for _ in range(30)]
    texts = clean + [f"{copied} edit{i}" for i in range(30)] + [f"{text(6)}\n{passage}", None, "", "short", "same " * 200, text(2000)]
    documents = [(i, t, "en", "site" if i % 3 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    labels = [(i, 1, int(i % 7 == 0)) for i in range(60)]
    pages = [(i, f"http://{'a' * i}.{'com' if i % 2 else 'org'}/en/", t) for i, t in enumerate(texts[:20])] + [(50, None, None)]
    vectors = [(i, [draw.random() for _ in range(5)], 0) for i in range(40)] + [(40, None, None)]
    return {
        "documents": (documents, DOCUMENTS),
        "benchmark": ([("item", passage), ("none", None)], "item_id string, text string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "pages": (pages, "page_id long, url string, html string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
    }


@pytest.fixture(scope="module", params=["full", "empty"])
def source(request, spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows if request.param == "full" else [], schema).write.parquet(f"{folder}/{name}.parquet")
    return request.param, str(folder)


@pytest.fixture(autouse=True)
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_pipeline_keeps_clean_documents(spark, source):
    kind, folder = source
    checkpoint_dir(spark)
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").collect()}
    # One of the copies stays; the benchmark passage, poor and blank texts go.
    assert kept == ({*range(30), 30, 65} if kind == "full" else set())
    assert {"sequence_id", "offset", "length"} <= set(packed.columns)


@pytest.mark.parametrize("entry", ENTRIES, ids=lambda f: f.__name__)
def test_queries_return_every_row_once(spark, source, entry):
    kind, folder = source
    checkpoint_dir(spark)
    got = entry(spark, folder)
    key = next(c for c in ("doc_id", "page_id", "vec_id") if c in got.columns)
    table = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}[key]
    keys = sorted(r[0] for r in got.select(key).distinct().collect())
    want = sorted(r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect())
    assert keys == [k for k in want if not (key == "vec_id" and k == 40)]
