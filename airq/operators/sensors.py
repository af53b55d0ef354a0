"""Sensors as such: one identity for all spellings of an id, and which sensors stand near each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.functions.text import clean_text
from airq.schema import UNKNOWN_SENSOR

#: The finest grid cells are 4 / 2^20 of the Earth's radius wide, about 24 m.
FINEST = 20


def sensor_identity(sensor_id: Column | str) -> Column:
    """What all spellings of a sensor id have in common: letters, marks and digits, A-Z in small letters.

    An id without any of them stands for itself.
    """
    c = F.col(sensor_id) if isinstance(sensor_id, str) else sensor_id
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    kept = F.translate(F.regexp_replace(c, r"[^\p{L}\p{M}\p{N}]+", ""), upper, upper.lower())
    return F.when(kept != "", kept).otherwise(c)


def sensor_register(sources: list[DataFrame]) -> DataFrame:
    """One row per sensor over several sources of (``sensor_id``, ``event_ts``) rows.

    ``sensor_id`` is the commonest cleaned spelling, ties the smallest. Rows
    without a sensor or a time don't count. Rows are first added up by spelling,
    so a sensor with a large share of all rows is no hot key.
    """
    rows = reduce(DataFrame.unionByName, [
        s.select(clean_text("sensor_id").alias("sensor_id"), "event_ts", F.lit(1 << i).cast("long").alias("source")) for i, s in enumerate(sources)
    ])
    known = rows.where((F.col("sensor_id") != UNKNOWN_SENSOR) & F.col("event_ts").isNotNull())
    spelled = known.groupBy("sensor_id").agg(
        F.count("*").alias("n"), F.bit_or("source").alias("source"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    return spelled.groupBy(sensor_identity("sensor_id").alias("identity")).agg(
        F.min(F.struct(-F.col("n"), "sensor_id"))["sensor_id"].alias("sensor_id"),
        F.count("*").alias("spellings"), F.sum("n").alias("readings"), F.bit_count(F.bit_or("source")).cast("int").alias("sources"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    ).drop("identity")


def _cell(level: Column) -> list[Column]:
    """The grid cell of a point at a level: cells of level 0 are 4 Earth radii wide, each further level halves them."""
    return [F.floor((F.col(c) + 1) * F.pow(F.lit(2.0), level - 2)) for c in "xyz"]


def nearest_sensors(positions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other sensors of each sensor, as (``sensor_id``, ``neighbour``) rows.

    ``positions`` holds one row per sensor with ``latitude`` and ``longitude`` in degrees.
    Distances are great-circle distances, ties go to the smaller id.

    The search is exact and compares near sensors only. Points lie on a sphere
    in a grid of cubes. The smallest cube around a place that holds ``k + 1``
    sensors bounds the distance to the farthest one wanted by its diagonal,
    which is less than two of its sides: the cubes of twice the size next to
    the place hold them all. Of sensors at one place only the first ``k + 1``
    ids can be anybody's neighbours, so a place shared by very many costs no more.
    """
    place = ["latitude", "longitude"]
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spherical = positions.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    first = F.row_number().over(Window.partitionBy(*place).orderBy("sensor_id"))
    shown = spherical.withColumn("nth", first).where(F.col("nth") <= k + 1)
    places = shown.where("nth = 1").drop("sensor_id", "nth")

    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    cell = [c.alias(n) for c, n in zip(_cell(F.col("level")), ("cx", "cy", "cz"))]
    at_levels = lambda df: df.select("*", levels).select("*", *cell)
    key = ["level", "cx", "cy", "cz"]
    filled = at_levels(shown).groupBy(key).count().where(F.col("count") > k).drop("count")
    # Without so many sensors in all, everyone is compared with everyone in the one cube of level 0.
    finest = at_levels(places).join(filled, key, "left_semi").groupBy(place).agg(F.max("level").alias("finest"))
    looking = places.join(finest, place, "left").withColumn("level", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0)))

    beside = F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)]))
    near = looking.select(*[F.col(c).alias(f"my_{c}") for c in place], "level", *cell)
    for c in ("cx", "cy", "cz"):
        near = near.withColumn("d", beside).withColumn(c, F.col(c) + F.col("d")).drop("d")
    used = near.select(key).distinct()
    candidates = at_levels(shown.select("sensor_id", *place, *"xyz")).drop(*"xyz").join(used, key, "left_semi")
    my_lat, my_lon = F.radians("my_latitude"), F.radians("my_longitude")
    half_chord = F.pow(F.sin((lat - my_lat) / 2), 2) + F.cos(lat) * F.cos(my_lat) * F.pow(F.sin((lon - my_lon) / 2), 2)
    pairs = near.join(candidates, key).select("my_latitude", "my_longitude", F.col("sensor_id").alias("neighbour"), half_chord.alias("apart"))
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy("apart", "neighbour"))
    nearest = pairs.withColumn("rank", rank("my_latitude", "my_longitude")).where(F.col("rank") <= k + 1)
    # A sensor is among the nearest of its own place, unless enough others there come first.
    lists = nearest.groupBy("my_latitude", "my_longitude").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour")))["neighbour"].alias("all"))
    own = positions.join(lists, (F.col("latitude") == F.col("my_latitude")) & (F.col("longitude") == F.col("my_longitude")))
    others = F.slice(F.array_remove("all", F.col("sensor_id")), 1, k)
    return own.select("sensor_id", F.explode(others).alias("neighbour"))


def neighbour_levels(readings: DataFrame, k: int = 5) -> DataFrame:
    """Each sensor's daily mean PM2.5 beside that of its ``k`` nearest sensors.

    ``readings`` are clean readings. Spellings of an id are joined; a sensor
    stands where its earliest reading with a valid position puts it, and one
    without any is left out. A row needs a level of the sensor and of at least one neighbour on that day.
    """
    r = readings.withColumn("identity", sensor_identity("sensor_id"))
    spelled = r.groupBy("identity", "sensor_id").count()
    names = spelled.groupBy("identity").agg(F.min(F.struct(-F.col("count"), "sensor_id"))["sensor_id"].alias("sensor_id"))
    placed = r.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    spots = placed.groupBy("identity").agg(F.min(F.struct("event_ts", "latitude", "longitude")).alias("p"))
    # -0.0 and 0.0 are one place.
    sensors = names.join(spots, "identity").select("identity", "sensor_id", *[(F.col(f"p.{c}") + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")])
    levels = r.where("pm25 is not null").groupBy("identity", "event_date").agg(F.avg("pm25").alias("level"))
    daily = levels.join(sensors.select("identity", "sensor_id"), "identity").select("sensor_id", "event_date", "level")
    around = (
        nearest_sensors(sensors.drop("identity"), k)
        .join(daily.withColumnRenamed("sensor_id", "neighbour"), "neighbour")
        .groupBy("sensor_id", "event_date").agg(F.count("*").cast("int").alias("neighbours"), F.avg("level").alias("neighbour_avg_pm25"))
    )
    return daily.join(around, ["sensor_id", "event_date"]).select(
        "sensor_id", "event_date", F.col("level").alias("avg_pm25"), "neighbours", "neighbour_avg_pm25"
    )
