"""Catalog star schema over the product posting feed: seven dimensions and one fact.

Every dimension id is a dense rank of the dimension's text by code point,
NULL first, so ids depend only on the text and a rebuild on the same feed
gives the same ids.  All text keys that need ranking (category levels, brand,
specification text, crawl time) are ranked in one distributed pass, and the
fact attaches each id with a join that is a broadcast only when the ranked
values are proven small.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import temporal as T
from emporium.functions.nested import (
    NOT_AVAILABLE,
    SPEC_ATTRIBUTES,
    attribute_lookup,
    category_path,
    json_string_array,
    path_level,
    specification_pairs,
)
from emporium.functions.text import ascii_tokens, remove_stop_words
from emporium.operators.keys import (
    RankedValues,
    attach_rank,
    attach_rank_by_kind,
    dense_rank_by_kind,
    dense_rank_values,
    dimension_from_ranks,
    with_row_index,
)

LEVELS = ("main_category", "category", "sub_category")
RANKED_KINDS = (*LEVELS, "brand", "specification", "crawl_date")
_POSTING_ROW = "__emporium_posting_row"

# Flag texts read as true or false after trimming and lower-casing; others are NULL.
TRUE_TEXTS = ("true", "t", "yes", "y", "1")
FALSE_TEXTS = ("false", "f", "no", "n", "0")


def flag_to_boolean(col: str | Column) -> Column:
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c.isin(*TRUE_TEXTS), F.lit(True)).when(c.isin(*FALSE_TEXTS), F.lit(False))


def with_levels(postings: DataFrame, *, trim: bool = True) -> DataFrame:
    """Postings with ``main_category``, ``category``, ``sub_category`` (path levels 1-3)."""
    path = category_path("product_category_tree", trim=trim)
    return postings.withColumn("_path", path).withColumns(
        {name: path_level("_path", i + 1) for i, name in enumerate(LEVELS)}
    ).drop("_path")


def level_rows(leveled: DataFrame) -> DataFrame:
    """``(kind, value)`` rows: one per posting and level."""
    pairs = F.array(*[F.struct(F.lit(n).alias("kind"), F.col(n).alias("value")) for n in LEVELS])
    return leveled.select(F.inline(pairs))


def with_specification_attributes(df: DataFrame, text: str, first_n: int = 5) -> DataFrame:
    """Add the five looked-up attributes of a specification text column.

    The text is parsed once into a column and every lookup reads that column.
    """
    parsed = df.withColumn("_pairs", specification_pairs(text))
    return parsed.withColumns(
        {name: attribute_lookup("_pairs", key, first_n=first_n) for name, key in SPEC_ATTRIBUTES.items()}
    ).drop("_pairs")


class CatalogStar:
    """Builds the catalog dimensions and fact from one posting feed.

    Rankings are computed once per object and shared by the dimensions and
    the fact, so every fact id resolves in the dimensions built with it.
    """

    def __init__(self, postings: DataFrame, *, trim_levels: bool = True, saved: bool = False):
        """``saved=True`` when ``postings`` comes straight from a reliable checkpoint.

        The fact's row ids are then numbered on the saved feed itself instead
        of on a second saved copy of the fact.
        """
        self.trim_levels = trim_levels
        self.saved = saved
        if saved:
            postings, _ = with_row_index(postings, _POSTING_ROW, saved=True)
        self.postings = postings

    @cached_property
    def leveled(self) -> DataFrame:
        return with_levels(self.postings, trim=self.trim_levels)

    def _ranks(self, kinds: tuple[str, ...]) -> dict[str, RankedValues]:
        """Rank the requested kinds of text that are not ranked yet, in one pass."""
        cache = self.__dict__.setdefault("_ranked", {})
        missing = tuple(k for k in kinds if k not in cache)
        if missing:
            frames = []
            levels = [k for k in missing if k in LEVELS]
            if levels:
                frames.append(level_rows(self.leveled).where(F.col("kind").isin(*levels)))
            sources = {"brand": "brand", "specification": "product_specifications", "crawl_date": "crawl_timestamp"}
            for k in missing:
                if k in sources:
                    frames.append(self.postings.select(F.lit(k).alias("kind"), F.col(sources[k]).alias("value")))
            rows = frames[0]
            for f in frames[1:]:
                rows = rows.unionByName(f)
            ranked = dense_rank_by_kind(rows, "kind", "value")
            for k in missing:
                cache[k] = ranked.get(k, _empty(rows))
        return {k: cache[k] for k in kinds}

    @property
    def ranks(self) -> dict[str, RankedValues]:
        """All six rankings of the star (computed together on first use)."""
        return self._ranks(RANKED_KINDS)

    def _rank(self, kind: str) -> RankedValues:
        return self._ranks((kind,))[kind]

    # -- dimensions --------------------------------------------------------
    def dim_level(self, level: str) -> DataFrame:
        return dimension_from_ranks(self._rank(level), f"{level}_id", "name")

    def dim_brand(self) -> DataFrame:
        return dimension_from_ranks(self._rank("brand"), "brand_id", "brand")

    def dim_specification(self) -> DataFrame:
        ranked = self._rank("specification")
        dim = ranked.values.select(
            (F.col("rank") - 1).cast("long").alias("id"), F.col("rank").alias("specification_id"), "value"
        )
        return with_specification_attributes(dim, "value").drop("value")

    def dim_crawl_date(self) -> DataFrame:
        ranked = self._rank("crawl_date")
        ts = T.parse_crawl_time("value")
        return ranked.values.withColumn("_ts", ts).select(
            F.col("rank").alias("id"),
            F.year("_ts").alias("year"),
            F.month("_ts").alias("month"),
            F.dayofmonth("_ts").alias("day"),
            F.hour("_ts").alias("hour"),
            F.minute("_ts").alias("minute"),
            T.zone_name("_ts").alias("timezone"),
            T.weekday_name("_ts").alias("day_name"),
            T.month_name("_ts").alias("month_name"),
            F.weekofyear("_ts").alias("year_week"),
            F.quarter("_ts").alias("quarter"),
        )

    def dim_product(self) -> DataFrame:
        tuples = self.postings.select(
            "product_id",
            "product_url",
            "product_name",
            "description",
            json_string_array("image").alias("image"),
        ).distinct()
        indexed, _ = with_row_index(tuples, "id")
        return indexed.select("id", "product_id", "product_url", "product_name", "description", "image")

    # -- per-posting views -------------------------------------------------
    def category_levels(self) -> DataFrame:
        self._ranks(LEVELS)
        out = self.leveled.select("unique_id", *LEVELS)
        for level in LEVELS:
            out = attach_rank(out, level, self._rank(level), f"{level}_id")
        return out.select("unique_id", *LEVELS, *[f"{level}_id" for level in LEVELS])

    def specification_attributes(self) -> DataFrame:
        base = self.postings.select("unique_id", "product_specifications")
        ranked = attach_rank(base, "product_specifications", self._rank("specification"), "specification_id")
        out = with_specification_attributes(ranked, "product_specifications")
        return out.select("unique_id", "specification_id", *SPEC_ATTRIBUTES)

    def fact_product_posting(self) -> DataFrame:
        self._ranks(RANKED_KINDS)
        row = [_POSTING_ROW] if self.saved else []
        out = self.leveled.select(
            *row, "unique_id", "brand", *LEVELS, "product_id", "product_specifications", "crawl_timestamp",
            "retail_price", "discounted_price", "is_fk_advantage_product", "product_rating", "overall_rating",
        )
        for col, kind, name in (
            ("brand", "brand", "brand_id"),
            ("main_category", "main_category", "main_category_id"),
            ("category", "category", "category_id"),
            ("sub_category", "sub_category", "sub_category_id"),
            ("product_specifications", "specification", "specification_id"),
            ("crawl_timestamp", "crawl_date", "crawl_date_id"),
        ):
            out = attach_rank(out, col, self._rank(kind), name)
        fact = out.select(
            *row, "unique_id", "brand_id", "main_category_id", "category_id", "sub_category_id", "product_id",
            "specification_id", "crawl_date_id",
            F.col("retail_price").cast("double").alias("retail_price"),
            F.col("discounted_price").cast("double").alias("discounted_price"),
            flag_to_boolean("is_fk_advantage_product").alias("is_fk_advantage_product"),
            "product_rating", "overall_rating",
        )
        if self.saved:
            return fact.withColumnRenamed(_POSTING_ROW, "id")
        indexed, _ = with_row_index(fact, "id")
        return indexed.select("id", *fact.columns)


def _empty(rows: DataFrame) -> RankedValues:
    frame = rows.where(F.lit(False)).select("value", F.lit(1).alias("rank"))
    return RankedValues(frame, 0, None, 0)


# -- profiling views of the catalog -----------------------------------------
def category_bridge(postings: DataFrame, levels_kept: int = 5) -> DataFrame:
    """Posting-to-category links; levels 3 and 4 both count as sub-categories."""
    path = F.slice(category_path("product_category_tree"), 1, levels_kept)
    links = F.array(
        F.struct(F.lit("main_category").alias("level"), path_level(path, 1).alias("name")),
        F.struct(F.lit("category").alias("level"), path_level(path, 2).alias("name")),
        F.struct(F.lit("sub_category").alias("level"), path_level(path, 3).alias("name")),
        F.struct(F.lit("sub_category").alias("level"), path_level(path, 4).alias("name")),
    )
    rows = postings.select("unique_id", F.inline(links)).distinct()
    ranked = dense_rank_by_kind(rows, "level", "name")
    out = attach_rank_by_kind(rows, "level", "name", ranked, "level_id")
    return out.select("level", "level_id", "unique_id", "name")


def specification_rank_nested(postings: DataFrame) -> DataFrame:
    """Dense ids of each posting's parsed specification list and raw category tree."""
    parsed = postings.select(
        "unique_id",
        specification_pairs("product_specifications", lone_object=False).alias("_pairs"),
        "product_category_tree",
    )
    spec = dense_rank_values(parsed, "_pairs")
    tree = dense_rank_values(parsed, "product_category_tree")
    out = attach_rank(parsed, "_pairs", spec, "product_specification_id")
    out = attach_rank(out, "product_category_tree", tree, "product_category_tree_id")
    return out.select("unique_id", "product_specification_id", "product_category_tree_id")


def all_pairs(postings: DataFrame) -> DataFrame:
    """Every specification pair of every posting: ``unique_id, position, key, value``.

    Only arrays count; a lone object or unparsable text gives no pairs.
    """
    pairs = specification_pairs("product_specifications", lone_object=False)
    return postings.select("unique_id", F.posexplode(pairs).alias("pos", "pair")).select(
        "unique_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.key").alias("key"),
        F.col("pair.value").alias("value"),
    )


def attribute_key_summary(postings: DataFrame) -> DataFrame:
    pairs = all_pairs(postings)
    return pairs.agg(
        F.count(F.lit(1)).alias("total_keys"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )


def attribute_key_frequency(postings: DataFrame) -> DataFrame:
    return all_pairs(postings).groupBy("key").agg(F.count("key").alias("cnt")).orderBy(
        F.col("cnt").desc(), F.col("key").asc_nulls_last()
    )


def attribute_columns(postings: DataFrame) -> DataFrame:
    pairs = all_pairs(postings)
    cols = [
        F.when(F.col("key") == F.lit(key), F.col("value")).otherwise(F.lit(NOT_AVAILABLE)).alias(f"specification_{name}")
        for name, key in SPEC_ATTRIBUTES.items()
    ]
    return pairs.select("unique_id", "position", *cols)


def hierarchy_depth(postings: DataFrame) -> DataFrame:
    path = category_path("product_category_tree", separator=" >> ", trim=False)
    return postings.agg(F.avg(F.array_size(path)).cast("double").alias("avg_depth"))


def profile_column_agreement(postings: DataFrame) -> DataFrame:
    return postings.agg(F.count_if(F.col("product_rating") == F.col("overall_rating")).alias("similar_ratings"))


def description_tokens(postings: DataFrame, *, drop_stop_words: bool = False) -> DataFrame:
    """Lower-case ASCII word tokens of each description; optionally without stop words."""
    tokens = ascii_tokens("description")
    if drop_stop_words:
        tokens = remove_stop_words(tokens)
    return postings.select("unique_id", tokens.alias("tokens"))


def seeded_sample(postings: DataFrame, fraction: float = 0.0025, seed: int = 99) -> DataFrame:
    """Bernoulli sample that does not depend on partitioning.

    Each row is kept when a hash of its key and the seed falls below
    ``fraction``, so the same rows come back whatever the file layout.
    """
    h = F.xxhash64(F.col("unique_id"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return postings.where(u < F.lit(fraction))
