"""The nearest other municipality of each one, by cells that widen until the answer is certain.

Places are points on a unit sphere in three dimensions, cut into cubes of one width. A place whose best neighbour in its
own and the surrounding cubes is no further than that width has its answer; the others look again in wider cubes. In
space, the poles and the 180th meridian are places like any other.

The work stays in proportion to the number of places: the first cubes hold few each, and places without an answer are
further apart than the last width, so only a limited number of them fits around any place in the next, wider cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.lineage import freeze

EARTH_KM = 6371
NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Possible widths, each a quarter of the one before. The widest makes all places neighbours.
STEP = 4.0
WIDTHS = [2.0 / STEP**k for k in range(12)]
# The search begins with the widest cubes that hold at most this many places each.
CROWD = 20
AXES = ["x", "y", "z"]


def degrees(text: str, limit: int) -> Column:
    """A coordinate with decimal point or comma; null if it is none or out of range."""
    bare = F.replace(F.trim(F.col(text)), F.lit(","), F.lit("."))
    value = F.when(bare.rlike(NUMBER), bare.try_cast("double"))
    return F.when(F.abs(value) <= limit, value + F.lit(0.0))


def located(municipalities: DataFrame) -> DataFrame:
    """Municipalities with an id and usable coordinates: (id, lat, lon).

    The 180th meridian and each pole get one notation, so that equal places have equal coordinates.
    """
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    found = municipalities.select(F.col("municipality_id").alias("id"), degrees("latitude", 90).alias("lat"), degrees("longitude", 180).alias("lon"))
    return found.dropna().withColumn("lon", lon)


def kilometres() -> Column:
    """Great-circle distance from a (lat, lon) to b (lat, lon) by the haversine formula, the same in both directions."""
    turn = F.abs(F.col("a.lon") - F.col("b.lon"))
    up, across = F.radians(F.abs(F.col("a.lat") - F.col("b.lat"))) / 2, F.radians(F.least(turn, 360 - turn)) / 2
    both = F.cos(F.radians(F.least("a.lat", "b.lat"))) * F.cos(F.radians(F.greatest("a.lat", "b.lat")))
    half_chord = F.sqrt(F.pow(F.sin(up), 2) + both * F.pow(F.sin(across), 2))
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_KM)


def cube(width: Column | float) -> list[Column]:
    return [F.floor(F.col(axis) / width).cast("int").alias(f"c{axis}") for axis in AXES]


def first_width(places: DataFrame) -> int:
    """Number of the width to begin with."""
    width = F.element_at(F.array(*map(F.lit, WIDTHS)), F.col("level") + 1)
    levels = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(WIDTHS) - 1))))
    held = levels.groupBy("level", *cube(width)).count().groupBy("level").agg(F.max("count").alias("most")).collect()
    return min([r["level"] for r in held if r["most"] <= CROWD], default=len(WIDTHS) - 1)


def nearest_places(municipalities: DataFrame) -> DataFrame:
    """(municipality_id, nearest_id, distance_km) for all municipalities with usable coordinates, if there are two.

    Of several at the least distance the smallest id counts. Those at the same place are at distance 0 and answer each
    other without a search; to all others such a place counts once.
    """
    found = located(municipalities)
    by_id = Window.partitionBy("lat", "lon").orderBy("id")
    first_two = found.withColumn("rank", F.row_number().over(by_id)).where("rank <= 2")
    lat, lon = F.radians("lat"), F.radians("lon")
    places = freeze(
        first_two.groupBy("lat", "lon")
        .agg(F.min("id").alias("id"), F.max("id").alias("other"), (F.count(F.lit(1)) > 1).alias("shared"))
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    )
    together = found.join(places.where("shared").select("lat", "lon", F.col("id").alias("one"), "other"), ["lat", "lon"]).select(
        "id", F.when(F.col("id") == F.col("one"), F.col("other")).otherwise(F.col("one")).alias("nearest_id"), F.lit(0.0).alias("distance_km")
    )
    answers, waiting = together, places.where("not shared").select("id", "lat", "lon", *AXES)
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    for level in range(first_width(places), -1, -1):
        width = WIDTHS[level]
        asked = waiting.select("id", "lat", "lon", *cube(width))
        for axis in AXES:
            asked = asked.withColumn("step", around).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("step")).drop("step")
        near = asked.alias("a").join(places.select("id", "lat", "lon", *cube(width)).alias("b"), [f"c{axis}" for axis in AXES])
        best = (
            near.where(F.col("a.id") != F.col("b.id"))
            .groupBy(F.col("a.id").alias("id"))
            .agg(F.min(F.struct(kilometres().alias("distance_km"), F.col("b.id").alias("nearest_id"))).alias("best"))
        )
        # Half the angle is below half the width as a chord; a hair less, for rounding.
        certain = F.sin(F.col("best.distance_km") / (2 * EARTH_KM)) * 2 <= width * (1 - 1e-9)
        tried = freeze(waiting.join(best, "id", "left").withColumn("done", F.coalesce(certain, F.lit(False)) | F.lit(level == 0)))
        done = tried.where(F.col("done") & F.col("best").isNotNull())
        answers = answers.unionByName(done.select("id", "best.nearest_id", "best.distance_km"))
        waiting = tried.where("not done").select("id", "lat", "lon", *AXES)
        if waiting.isEmpty():
            break
    return answers.withColumnRenamed("id", "municipality_id")
