"""Column functions on small invented rows, including the edge cases of each rule."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from emporium.functions import temporal as T
from emporium.functions.geo import state_region
from emporium.functions.money import rounded_ratio
from emporium.functions.nested import attribute_lookup, category_path, specification_pairs
from emporium.functions.text import ascii_tokens, fold_accents, remove_stop_words
from emporium.plans.catalog import flag_to_boolean


def _ts(spark, values):
    rows = [(dt.datetime.fromisoformat(v) if v else None,) for v in values]
    return spark.createDataFrame(rows, "ts timestamp")


def test_time_of_day_bucket_edges(spark):
    cases = {
        "2018-01-02 00:00:59": None,
        "2018-01-02 00:01:00": "Dawn",
        "2018-01-02 05:00:59": "Dawn",
        "2018-01-02 05:01:00": "Morning",
        "2018-01-02 11:59:59": "Morning",
        "2018-01-02 12:00:00": "Afternoon",
        "2018-01-02 18:00:59": "Afternoon",
        "2018-01-02 18:01:00": "Night",
        "2018-01-02 23:59:59": "Night",
    }
    got = _ts(spark, list(cases)).select(T.time_of_day("ts").alias("b")).collect()
    assert [r.b for r in got] == list(cases.values())


def test_week_keys(spark):
    df = _ts(spark, ["2018-02-01 10:00:00", "2017-01-01 10:00:00", "2023-10-15 08:00:00",
                     "2023-10-12 09:01:09", "2018-12-31 01:00:00", None])
    got = df.select(
        T.calendar_year_week("ts").alias("yw"),
        T.sunday_week_start("ts").alias("ws"),
        T.iso_year_week("ts").alias("iyw"),
        T.iso_week_start("ts").alias("iws"),
        T.weekday_type("ts").alias("wt"),
    ).collect()
    assert [r.yw for r in got] == [20185, 201752, 202341, 202341, 20181, None]
    assert got[2].ws == dt.date(2023, 10, 16)  # a Sunday maps to the next Monday
    assert got[3].ws == dt.date(2023, 10, 9)
    assert [r.iyw for r in got] == [201805, 201652, 202341, 202341, 201901, None]
    assert got[2].iws == dt.date(2023, 10, 9)
    assert [r.wt for r in got] == ["weekday", "weekend", "weekend", "weekday", "weekday", "weekday"]


def test_crawl_time_parsing(spark):
    df = spark.createDataFrame(
        [("2016-06-22 20:21:10 +0000",), ("2016-06-22 20:21:10",), ("2016-06-32 20:21:10 +0000",), (None,)], "c string"
    )
    got = [r.t for r in df.select(T.parse_crawl_time("c").alias("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2016, 6, 22, 20, 21, 10)
    assert got[2] is None and got[3] is None


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 5000)) for _ in range(300)]
    pairs += [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (0, 3), (2675, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(rounded_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for (n, d), row in zip(pairs, got):
        exact = Fraction(n, d) * 100
        q = (2 * abs(exact.numerator) + exact.denominator) // (2 * exact.denominator)
        want = (q if n >= 0 else -q) / 100
        assert row.r == want, (n, d, row.r, want)
    assert df.select(rounded_ratio(F.col("n"), F.lit(0)).alias("r")).first().r is None


def test_region_and_accent_folding(spark):
    df = spark.createDataFrame([("SP", "são paulo"), ("sp", "SÃO PAULO "), ("XX", "Maceió"), (None, None)], "s string, c string")
    got = df.select(state_region("s").alias("r"), fold_accents("c").alias("f")).collect()
    assert [r.r for r in got] == ["Southeast", None, None, None]
    assert [r.f for r in got] == ["sao paulo", "SAO PAULO ", "Maceio", None]


def test_category_path_shapes(spark):
    df = spark.createDataFrame(
        [('["Home >> Kitchen>>Pans >>  Woks"]',), ('["Home "',), ("bare text",), ("[]",), (None,), ('["Solo"]',)], "t string"
    )
    got = df.select(
        category_path("t").alias("p"), category_path("t", trim=False).alias("raw")
    ).collect()
    assert got[0].p == ["Home", "Kitchen", "Pans", "Woks"]
    assert got[0].raw == ["Home ", " Kitchen", "Pans ", "  Woks"]
    assert [r.p for r in got[1:5]] == [None, None, None, None]
    assert got[5].p == ["Solo"]


def test_specification_pairs_and_lookup(spark):
    texts = [
        '{"product_specification"=>[{"key"=>"Color", "value"=>"Red"}, {"value"=>"no key"}]}',
        '{"product_specification"=>{"key"=>"Type", "value"=>"T"}}',
        '{"product_specification"=>[{"key"=>"A", "value"=>"1"}',
        '{"product_specification"=>[{"key"=>"A", "value"=>"a=>b"}, {"key"=>"B", "value"=>"2"}, '
        '{"key"=>"C", "value"=>"3"}, {"key"=>"D", "value"=>"4"}, {"key"=>"Color", "value"=>null}, '
        '{"key"=>"Color", "value"=>"sixth"}]}',
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        specification_pairs("t").alias("p"),
        specification_pairs("t", lone_object=False).alias("strict"),
        attribute_lookup(specification_pairs("t"), "Color").alias("color"),
        attribute_lookup(specification_pairs("t"), "Type").alias("type"),
    ).collect()
    assert [(x.key, x.value) for x in got[0].p] == [("Color", "Red"), (None, "no key")]
    assert [(x.key, x.value) for x in got[1].p] == [("Type", "T")]
    assert got[1].strict is None
    assert got[2].p is None
    assert got[3].p[0].value == "a:b"
    assert [r.color for r in got] == ["Red", None, None, None, None]
    assert [r.type for r in got] == [None, "T", None, None, None]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([(None,), ("",), ("¡Hola, mundo! ñandú 42x",), ("Key Features of the the Pan",)], "d string")
    got = df.select(ascii_tokens("d").alias("t"), remove_stop_words(ascii_tokens("d")).alias("s")).collect()
    assert got[0].t is None and got[0].s is None
    assert got[1].t == []
    assert got[2].t == ["hola", "mundo", "and", "42x"]
    assert got[3].t == ["key", "features", "of", "the", "the", "pan"]
    assert got[3].s == ["pan"]


def test_flag_texts(spark):
    df = spark.createDataFrame([(v,) for v in ["True", "FALSE", " yes", "1", "0", "", "maybe", None]], "f string")
    got = [r.b for r in df.select(flag_to_boolean("f").alias("b")).collect()]
    assert got == [True, False, True, True, False, None, None, None]


def test_stop_words_with_apostrophes_leave_no_pieces(spark):
    from emporium.functions.text import ascii_tokens, remove_stop_words

    df = spark.createDataFrame([("It doesn't fit, isn't blue; we'll see",)], "t string")
    assert df.select(remove_stop_words(ascii_tokens("t"))).first()[0] == ["fit", "blue", "see"]


@pytest.mark.parametrize("rest", [" junk", "]", "}", ', ["B"]', "],[[]", "}, {}", " 1"])
def test_text_beside_one_json_value_gives_null(spark, rest):
    path, pairs = '["A >> B"]', '{"product_specification"=>[{"key"=>"K", "value"=>"V"}]}'
    rows = spark.createDataFrame([(path, pairs), (path + rest, pairs + rest)], "path string, pairs string")
    got = rows.select(category_path("path").alias("path"), specification_pairs("pairs").alias("pairs")).collect()
    assert got[0].path == ["A", "B"] and len(got[0].pairs) == 1
    assert tuple(got[1]) == (None, None)
