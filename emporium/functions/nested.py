"""JSON-in-text fields of the posting feed: arrays, category paths and attribute pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_ARRAY = "array<string>"
PAIR_ARRAY = "array<struct<key:string,value:string>>"

# The five looked-up specification attributes: output column -> exact key text.
SPEC_ATTRIBUTES = {
    "type": "Type",
    "ideal_for": "Ideal For",
    "occasion": "Occasion",
    "color": "Color",
    "quantity": "Number of Contents in Sales Package",
}

# Value given to a pair whose key is not the attribute's key.
NOT_AVAILABLE = "Not Available"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _whole_value(text: Column, kind: str, empty: str) -> Column:
    """Read JSON text of type ``kind``; text that holds anything beside one value gives NULL.

    A parser stops after the first value it finds.  So the text is read as the
    first of two elements of an array, which fails unless it is one whole value.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f",{empty}]")), f"array<{kind}>")
    return F.when(F.size(pair) == 2, F.get(pair, 0))


def json_string_array(col: str | Column) -> Column:
    """JSON array text -> array of strings; NULL or malformed text -> NULL."""
    return _whole_value(_c(col), STRING_ARRAY, "[]")


def category_path(tree: str | Column, *, separator: str = ">>", trim: bool = True) -> Column:
    """Levels of the first path in a one-element JSON array of ``A >> B >> C`` text.

    NULL, malformed text or an empty array gives NULL.  With ``trim`` each
    level loses its surrounding white space; without it, ``"A "`` and ``"A"``
    stay different names.
    """
    first = F.get(json_string_array(tree), 0)
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in separator)
    levels = F.split(first, pattern)
    if trim:
        levels = F.transform(levels, lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")))
    return levels


def path_level(path: str | Column, level: int) -> Column:
    """Level ``level`` (1-based) of a path; NULL when the path is shorter or NULL."""
    return F.get(_c(path), level - 1)


def specification_member(text: str | Column) -> Column:
    """JSON text of member ``product_specification`` after ``=>`` becomes ``:``.

    The rewrite also touches ``=>`` inside values, as the feed's own reader does.
    """
    rewritten = F.replace(_c(text), F.lit("=>"), F.lit(":"))
    return _whole_value(rewritten, "struct<product_specification:string>", "{}")["product_specification"]


def specification_pairs(text: str | Column, *, lone_object: bool = True) -> Column:
    """Ordered (key, value) pairs of a specification text; keys may be NULL.

    An array of objects gives one pair per object.  A single object gives one
    pair when ``lone_object`` is set, otherwise NULL.  Unparsable text gives
    NULL.
    """
    member = specification_member(text)
    pairs = F.from_json(member, PAIR_ARRAY)
    if lone_object:
        return pairs
    return F.when(F.startswith(F.ltrim(member), F.lit("[")), pairs)


def attribute_lookup(pairs: str | Column, key: str, *, first_n: int = 5) -> Column:
    """First non-NULL value among the first ``first_n`` pairs whose key equals ``key`` exactly."""
    window = F.slice(_c(pairs), 1, first_n)
    hits = F.filter(window, lambda p: (p["key"] == F.lit(key)) & p["value"].isNotNull())
    return F.get(hits, 0)["value"]
