"""Catalog star and feed profiles, checked against brute-force Python over the test feed."""

from __future__ import annotations

import json
from collections import Counter
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from emporium import queries
from emporium.functions.nested import SPEC_ATTRIBUTES
from emporium.plans.catalog import NOT_AVAILABLE, CatalogStar, all_pairs, seeded_sample
from emporium.sources.raw import read_raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def postings(spark, folder):
    return read_raw(spark, folder, "postings")


def test_attribute_keys_are_counted_and_ordered(spark, folder, feed):
    keys = Counter(k for t in feed.product_specifications for k, _ in (_pairs(t, lone_object=False) or []))
    want = [(k, n if k is not None else 0) for k, n in keys.items()]
    want.sort(key=lambda r: (-r[1], r[0] is None, (r[0] or "").encode()))
    assert [tuple(r) for r in queries.attribute_key_frequency(spark, folder).collect()] == want


def test_attribute_columns_hold_the_pair_of_their_key(spark, folder, feed):
    want = Counter()
    for row in feed.itertuples():
        for place, (key, value) in enumerate(_pairs(row.product_specifications, lone_object=False) or [], 1):
            want[row.unique_id, place, *[value if key == k else NOT_AVAILABLE for k in SPEC_ATTRIBUTES.values()]] += 1
    assert Counter(map(tuple, queries.attribute_columns(spark, folder).collect())) == want


def test_product_dimension_holds_each_product_once(spark, folder, feed):
    def images(text):
        try:
            found = json.loads(text or "")
        except ValueError:
            return None
        return tuple(found) if isinstance(found, list) else None

    columns = ["product_id", "product_url", "product_name", "description"]
    rows = feed[columns].astype(object).where(feed[columns].notna(), None)
    want = {(*values, images(text)) for values, text in zip(rows.itertuples(index=False, name=None), feed.image)}
    got = queries.dim_product(spark, folder).collect()
    assert sorted(r.id for r in got) == list(range(len(want)))
    assert {(*r[1:5], None if r.image is None else tuple(r.image)) for r in got} == want


@pytest.fixture(scope="module")
def feed(postings) -> pd.DataFrame:
    return postings.toPandas()


def _pairs(text, lone_object):
    if text is None:
        return None
    try:
        member = json.loads(text.replace("=>", ":"))["product_specification"]
    except (ValueError, KeyError, TypeError):
        return None
    if isinstance(member, dict):
        member = [member] if lone_object else None
    if not isinstance(member, list):
        return None
    return [(m.get("key"), m.get("value")) for m in member]


def test_specification_attributes_match_python(spark, folder, feed):
    got = {r.unique_id: r for r in queries.specification_attributes(spark, folder).collect()}
    texts = sorted({t for t in feed.product_specifications if t is not None}, key=lambda s: s.encode())
    rank = {t: i + 1 + int(feed.product_specifications.isna().any()) for i, t in enumerate(texts)}
    for row in feed.itertuples():
        text = row.product_specifications
        pairs = _pairs(text, lone_object=True) or []
        r = got[row.unique_id]
        assert r.specification_id == (rank[text] if text is not None else 1)
        for name, key in SPEC_ATTRIBUTES.items():
            want = next((v for k, v in pairs[:5] if k == key and v is not None), None)
            assert getattr(r, name) == want, (row.unique_id, name)


def test_attribute_pairs_match_python(spark, postings, feed):
    pairs = [p for t in feed.product_specifications for p in (_pairs(t, lone_object=False) or [])]
    got = all_pairs(postings).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("d"), F.count_if(F.col("key").isNull()).alias("z")
    ).first()
    assert (got.n, got.d, got.z) == (len(pairs), len({k for k, _ in pairs if k is not None}), sum(k is None for k, _ in pairs))


def test_fact_ids_resolve_in_dimensions(spark, postings):
    star = CatalogStar(postings)
    _ = star.ranks
    fact = star.fact_product_posting()
    assert fact.count() == postings.count()
    assert sorted(r.id for r in fact.select("id").collect()) == list(range(postings.count()))
    dims = {
        "brand_id": star.dim_brand().select("brand_id"),
        "main_category_id": star.dim_level("main_category").select("main_category_id"),
        "category_id": star.dim_level("category").select("category_id"),
        "sub_category_id": star.dim_level("sub_category").select("sub_category_id"),
        "specification_id": star.dim_specification().select("specification_id"),
        "crawl_date_id": star.dim_crawl_date().select(F.col("id").alias("crawl_date_id")),
    }
    for key, dim in dims.items():
        assert dim.count() == dim.distinct().count(), key
        missing = fact.where(F.col(key).isNotNull()).join(dim, key, "left_anti").count()
        assert missing == 0, key
        assert fact.where(F.col(key).isNull()).count() == 0, key


def test_seeded_sample_is_stable_and_binomial(spark, data_root):
    postings = read_raw(spark, f"{data_root}/sf0.1", "postings")
    n = postings.count()
    one = sorted(r.unique_id for r in seeded_sample(postings).select("unique_id").collect())
    two = sorted(r.unique_id for r in seeded_sample(postings.repartition(13)).select("unique_id").collect())
    assert one == two
    mean, sd = n * 0.0025, math.sqrt(n * 0.0025 * 0.9975)
    assert mean - 4 * sd <= len(one) <= mean + 4 * sd


def _list_key(pairs):
    return tuple((k is not None, k or "", v is not None, v or "") for k, v in pairs)


def test_nested_specification_rank_matches_python(spark, folder, feed):
    got = {r.unique_id: r.product_specification_id for r in queries.specification_rank_nested(spark, folder).collect()}
    parsed = {row.unique_id: _pairs(row.product_specifications, lone_object=False) for row in feed.itertuples()}
    distinct = sorted({_list_key(p) for p in parsed.values() if p is not None})
    offset = 1 if any(p is None for p in parsed.values()) else 0
    rank = {k: i + 1 + offset for i, k in enumerate(distinct)}
    for uid, p in parsed.items():
        assert got[uid] == (1 if p is None else rank[_list_key(p)]), uid


def test_order_lookup_returns_all_rows_of_one_order(spark, sf001):
    from emporium.sources.raw import read_raw

    items = read_raw(spark, sf001, "order_items")
    order_id = items.groupBy("order_id").count().orderBy(F.col("count").desc(), "order_id").first().order_id
    got = queries.order_lookup(spark, sf001, order_id).collect()
    n_items = items.where(F.col("order_id") == order_id).count()
    n_pay = read_raw(spark, sf001, "order_payments").where(F.col("order_id") == order_id).count()
    n_head = read_raw(spark, sf001, "order_headers").where(F.col("order_id") == order_id).count()
    want = Counter({"item": n_items, "payment": n_pay, "header": n_head})
    assert Counter(r.source for r in got) == +want
    assert queries.order_lookup(spark, sf001, order_id.upper()).count() == 0


def test_catalog_star_same_with_and_without_broadcast(spark, folder, monkeypatch):
    from emporium.operators import keys

    def build():
        star = CatalogStar(read_raw(spark, folder, "postings"))
        fact = star.fact_product_posting().drop("id")
        dims = [star.dim_brand(), star.dim_specification(), star.dim_crawl_date(), star.dim_level("category")]
        return [sorted(map(tuple, d.collect()), key=repr) for d in [fact, *dims]]

    small = build()
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 50)
    assert build() == small


def test_empty_feed_gives_empty_tables(spark, folder):
    star = CatalogStar(read_raw(spark, folder, "postings").limit(0))
    for frame in (star.dim_brand(), star.dim_specification(), star.dim_level("category"), star.fact_product_posting()):
        assert frame.count() == 0
