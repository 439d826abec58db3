"""Zip-prefix geolocation lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZIP = "geolocation_zip_code_prefix"


def zip_points(geolocations: DataFrame) -> DataFrame:
    """One point per zip prefix: the row with the greatest latitude, then longitude.

    Returns ``geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
    geolocation_state, geolocation_city`` of the chosen row.  ``max`` of a
    struct is combined map-side, so a zip holding a large share of all points
    costs no more than any other.
    """
    best = F.max(
        F.struct(
            F.col("geolocation_lat").alias("lat"),
            F.col("geolocation_lng").alias("lng"),
            F.col("geolocation_state").alias("state"),
            F.col("geolocation_city").alias("city"),
        )
    ).alias("p")
    return geolocations.groupBy(ZIP).agg(best).select(
        ZIP,
        F.col("p.lat").alias("geolocation_lat"),
        F.col("p.lng").alias("geolocation_lng"),
        F.col("p.state").alias("geolocation_state"),
        F.col("p.city").alias("geolocation_city"),
    )


def zip_text_to_int(col: str | Column) -> Column:
    """A zip prefix written as text, read as a whole decimal number.

    Surrounding white space is allowed and leading zeros are ignored; any
    other text (``0103-7``, empty, NULL) gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\s*[0-9]+\s*$"), F.trim(c).try_cast("int"))


def locate(df: DataFrame, zip_col: Column, points: DataFrame, lat: str, lng: str) -> DataFrame:
    """Left-join ``points`` on a zip expression and add ``lat``/``lng`` of the zip's point."""
    key = "__emporium_zip"
    located = df.withColumn(key, zip_col).join(
        points.select(
            F.col(ZIP).alias(key),
            F.col("geolocation_lat").alias(lat),
            F.col("geolocation_lng").alias(lng),
        ),
        on=key,
        how="left",
    )
    return located.drop(key)


EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance of two points given in degrees; NULL if a coordinate is missing."""
    lat, lng = F.radians(F.col(lat_b) - F.col(lat_a)), F.radians(F.col(lng_b) - F.col(lng_a))
    chord = F.sin(lat / 2) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(lng / 2) ** 2
    # Rounding may lift the square for opposite points just above 1; least() alone would skip a NULL.
    return F.when(chord.isNotNull(), F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM))
