"""What else may interest someone: topics with much the same audience, trending places nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwave.functions.pair_counts import count_pairs
from trendwave.sources.tables import use_small_batches
from trendwave.sources.workspace import new_folder

EARTH_KM = 6371.0
#: Events that a cell offers to its surroundings at first, and how many times more each next time.
OFFERED, MORE = 4, 8


def related(audience: DataFrame, item: str, member: str, k: int = 5) -> DataFrame:
    """The ``k`` other items whose members overlap most with an item's own.

    ``audience`` has a row per item and member; repeated rows and nulls don't count.
    ``overlap`` is the number of ``shared`` members divided by those of either item; ties go
    to the greater ``shared``, then to the name.  Items without a shared member aren't listed.

    Many members follow exactly the same items.  They are counted as one set with a weight
    before pairs are formed, so the pairs grow with the distinct sets.  The sets are dealt
    over all cores, since their pairs are far more work than their bytes suggest, and each
    task counts the pairs of many sets before it passes them on.
    """
    rows = audience.select(F.col(item).alias("item"), F.col(member).alias("member")).where("item IS NOT NULL AND member IS NOT NULL")
    sets = rows.groupBy("member").agg(F.sort_array(F.collect_set("item")).alias("items")).groupBy("items").agg(F.count("*").alias("members"))
    sizes = sets.select("members", F.explode("items").alias("item")).groupBy("item").agg(F.sum("members").alias("size"))
    use_small_batches(audience.sparkSession)
    dealt = sets.repartition(audience.sparkSession.sparkContext.defaultParallelism)
    kind = rows.schema["item"].dataType.simpleString()
    pairs = dealt.mapInArrow(count_pairs, f"item {kind}, other {kind}, shared long").groupBy("item", "other").agg(F.sum("shared").alias("shared"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("item"), F.col("item").alias("other"), "shared"))
    known = both.join(sizes, "item").join(sizes.select(F.col("item").alias("other"), F.col("size").alias("other_size")), "other")
    scored = known.withColumn("overlap", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("overlap"), F.desc("shared"), "other"))
    return (scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("other").alias(f"related_{item}"), "shared", "overlap"))


def _point(lat: str, lon: str) -> list[Column]:
    """Coordinates in km from the centre of the earth."""
    up, along = F.radians(lat), F.radians(lon)
    return [F.cos(up) * F.cos(along) * EARTH_KM, F.cos(up) * F.sin(along) * EARTH_KM, F.sin(up) * EARTH_KM]


def hottest_nearby(places: DataFrame, key: str = "event_id", k: int = 3, within_km: float = 25.0) -> DataFrame:
    """The ``k`` highest-scoring other rows within ``within_km`` of each row of ``places``.

    ``places`` has one row per ``key`` with ``lat``, ``lon`` and ``score``; none is null.  Ties go to
    the smaller key, and rows with fewer neighbours have fewer.

    Space is cut into cubes as wide as the distance, so everything near a point is in its own
    cube or a touching one, at the poles and across the 180th meridian too.  A cube first offers
    its few hottest rows.  That settles a row unless something not offered could still be
    among its ``k``; only such rows ask again, and are offered several times more.  A crowded city
    so costs a few rows per row, not all its pairs.
    """
    spark, folder = places.sparkSession, new_folder(places.sparkSession, "nearby")
    x, y, z = _point("lat", "lon")
    cube = lambda c: F.floor(F.col(c) / within_km)
    heat = F.struct((-F.col("score")).alias("colder"), F.col(key).alias("key"))
    points = places.select(F.col(key).alias("key"), heat.alias("heat"), x.alias("x"), y.alias("y"), z.alias("z")).withColumns({"i": cube("x"), "j": cube("y"), "l": cube("z")})
    same = Window.partitionBy("i", "j", "l")
    points.withColumns({"place": F.row_number().over(same.orderBy("heat")), "size": F.count("*").over(same)}).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    sides = lambda c: F.explode(F.array(*(F.col(c) + d for d in (-1, 0, 1))))
    asking, offered, turn, done = points.select("key", "x", "y", "z", "i", "j", "l"), max(OFFERED, k + 1), 0, []
    # The straight line through the earth is a little shorter than the way along its surface.
    line = F.sqrt(sum((F.col(f"own_{c}") - F.col(c)) ** 2 for c in "xyz"))
    distance = 2 * EARTH_KM * F.asin(F.least(line / (2 * EARTH_KM), F.lit(1.0)))
    while True:
        own = asking.select(F.col("key").alias("own"), *(F.col(c).alias(f"own_{c}") for c in "xyz"), "i", "j", "l")
        around = own.withColumn("i", sides("i")).withColumn("j", sides("j")).withColumn("l", sides("l"))
        met = around.join(points.where(F.col("place") <= offered), ["i", "j", "l"]).withColumn("km", distance)
        near = F.when((F.col("km") <= within_km) & (F.col("key") != F.col("own")), F.struct("heat", "km"))
        unseen = F.when((F.col("place") == offered) & (F.col("size") > offered), F.col("heat"))
        best = met.groupBy("own").agg(F.slice(F.sort_array(F.collect_list(near)), 1, k).alias("best"), F.min(unseen).alias("unseen"))
        settled = F.col("unseen").isNull() | F.coalesce(F.get("best", F.lit(k - 1))["heat"] <= F.col("unseen"), F.lit(False))
        best.withColumn("settled", settled).write.parquet(f"{folder}/turn-{turn}")
        found = spark.read.parquet(f"{folder}/turn-{turn}")
        done.append(found.where("settled"))
        left = found.where("NOT settled").select(F.col("own").alias("key"))
        if left.isEmpty():
            break
        asking, offered, turn = asking.join(left, "key", "left_semi"), offered * MORE, turn + 1
    everything = done[0]
    for part in done[1:]:
        everything = everything.unionByName(part)
    return everything.select(F.col("own").alias(key), F.posexplode("best").alias("rank", "near")).select(
        key, (F.col("rank") + 1).alias("rank"), F.col("near.heat.key").alias(f"nearby_{key}"), (-F.col("near.heat.colder")).alias("score"), F.col("near.km").alias("distance_km"))
