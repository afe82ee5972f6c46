"""Clusters of map markers on the tiles of web maps, for every zoom level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ZOOM = 18
# Web maps end where the projected world is a square.
MAX_LATITUDE = 85.0511


def on_a_tile() -> Column:
    """Whether the point lies on the square world of web maps."""
    return F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE) & (F.col("longitude") >= -180) & (F.col("longitude") < 180)


def tile_clusters(markers: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Per zoom level and tile: its markers, their distinct partners and their mean point.

    ``markers`` has code, latitude and longitude; a null code counts as a marker but not as a partner. Markers are
    first added up on the finest tiles, so places with very many markers reach the coarser levels as one row per partner.
    """
    p, size = F.radians("latitude"), F.lit(float(1 << max_zoom))
    x = F.floor(size * (F.col("longitude") + 180) / 360)
    y = F.floor(size * (1 - F.log(F.tan(p) + 1 / F.cos(p)) / F.pi()) / 2)
    finest = markers.filter(on_a_tile()).groupBy(x.alias("fx"), y.alias("fy"), "code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))
    leveled = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    wide = F.pow(F.lit(2.0), max_zoom - F.col("zoom"))
    return (leveled.groupBy("zoom", F.floor(F.col("fx") / wide).cast("int").alias("x"), F.floor(F.col("fy") / wide).cast("int").alias("y"))
            .agg(F.sum("n").alias("markers"), F.count_distinct("code").alias("partners"),
                 (F.sum("lat") / F.sum("n")).alias("latitude"), (F.sum("lon") / F.sum("n")).alias("longitude")))
