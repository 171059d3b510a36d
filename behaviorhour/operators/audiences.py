"""Which readers articles have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behaviorhour.workspace import staged

#: Logarithm of the hashes that a reader sketch holds; 2**16 keep nearly every overlap within 1% of both audiences together.
SKETCH_SIZE = 16
#: Levels between a user and one who reads twice as many articles.
LEVELS_PER_DOUBLING = 4
#: Groups in which articles are numbered apart from each other.
NUMBER_GROUPS = 1024
#: Parts in which meetings are counted, for each part of an ordinary shuffle.
PARTS_PER_SHUFFLE = 8


def _byte(count: Column) -> Column:
    """A count rounded down to one byte. The sum of two is never above that of the counts, unless it is negative."""
    return F.greatest(F.least(F.floor(count), F.lit(127)), F.lit(-128)).cast("tinyint")


def _numbered(articles: DataFrame) -> DataFrame:
    """Adds ``number``, an integer of four bytes that no other article has."""
    group = F.pmod(F.hash("aid"), F.lit(NUMBER_GROUPS))
    place = F.row_number().over(Window.partitionBy("number_group").orderBy("aid"))
    return articles.withColumn("number_group", group).withColumn("number", place * NUMBER_GROUPS + F.col("number_group")).drop("number_group")


def partner_lists(read: DataFrame, least: float) -> DataFrame:
    """For each article that a user reads, the larger ones that the user reads too, as arrays; one row instead of one per pair.

    Articles more than 1 / ``least`` times as large are left out.
    """
    lists = read.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("readers", "number", "part", "rest"))).alias("articles"))
    placed = lists.select(F.posexplode("articles").alias("place", "a"), "articles").withColumn("most", F.col("a.readers") / least + 1e-6)
    larger = F.filter(F.slice("articles", F.col("place") + 2, F.size("articles")), lambda b: b["readers"] <= F.col("most"))
    found = placed.select("a.number", "a.part", "a.rest", larger.alias("b")).where(F.size("b") > 0)
    return found.select(F.col("number").alias("number_a"), "part", "rest", *[F.col(f"b.{c}").alias(f"{c}_b") for c in ("number", "part", "rest")])


def similar_audiences(events: DataFrame, least: float = 0.1) -> DataFrame:
    """Pairs of articles whose common readers are at least the share ``least`` of all their readers.

    Readers are put in order by how much they read. Two similar audiences have
    more readers in common than fit among the busiest ``least`` of either, so
    they also share one of the others: the audience's prefix. Only
    articles that meet in a prefix are paired, if their sizes allow the share.
    What remains is to count the common readers among the few busiest ones.

    Prefixes end between levels of busyness, of which there are a few hundred at
    most, so no audience is ever sorted or held in one place.

    Articles that meet are by far the most data. Each article is sent the larger
    ones on a reader's list as arrays of short numbers, so a meeting takes a few
    bytes and is counted where it arrives.
    """
    readers = events.where("is_view = 1").select("aid", "uid").distinct()
    busy = readers.groupBy("uid").agg(F.floor(F.log2(F.count(F.lit(1))) * LEVELS_PER_DOUBLING).alias("level"))
    readers = staged(readers.join(busy, "uid"), "readers")

    down = Window.partitionBy("aid").orderBy(F.desc("level"))
    levels = readers.groupBy("aid", "level").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.withColumns({"busier": F.sum("n").over(down), "readers": F.sum("n").over(Window.partitionBy("aid"))})
    # The margin makes up for rounding in least * readers.
    spare = F.ceil(F.col("readers") * least - 1e-6) - 1
    articles = levels.groupBy("aid").agg(
        F.first("readers").alias("readers"),
        F.max(F.when(F.col("busier") > spare, F.col("level"))).alias("cut"),
        F.coalesce(F.max(F.when(F.col("busier") <= spare, F.col("busier"))), F.lit(0)).alias("busiest"),
    )
    # Two articles must share this much of both their sizes together. Readers that never meet are among the busiest of one of them.
    part = F.col("readers") * (least / (1 + least)) - 1e-6
    articles = staged(_numbered(articles).withColumns({"part": _byte(part), "rest": _byte(part - F.col("busiest"))}), "articles")
    placed = readers.join(articles, "aid")
    sent = partner_lists(placed.where("level <= cut"), least)
    # Small parts, as each counts its pairs in memory.
    parts = PARTS_PER_SHUFFLE * int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = sent.repartition(parts, "number_a").select("number_a", "part", "rest", F.inline(F.arrays_zip("number_b", "part_b", "rest_b")))
    enough = F.least(F.col("part").cast("int") + F.col("rest_b"), F.col("rest").cast("int") + F.col("part_b"))
    counted = met.groupBy("number_a", "number_b").agg(F.count(F.lit(1)).alias("met"), F.first(enough).alias("enough")).where("met >= enough")
    a, b = F.col("a"), F.col("b")
    for side in ("a", "b"):
        counted = counted.join(articles.select(F.col("number").alias(f"number_{side}"), F.struct("aid", "readers", "cut", "busiest").alias(side)), f"number_{side}")
    # Numbers say nothing of the order of ids.
    counted = counted.select("met", F.least(a["aid"], b["aid"]).alias("first"), "a", "b").select(
        "met", F.when(a["aid"] == F.col("first"), a).otherwise(b).alias("a"), F.when(a["aid"] == F.col("first"), b).otherwise(a).alias("b")
    )
    # Common readers up to the lower of both cuts are all found; the others are among the busiest of that article.
    counted = counted.withColumns({
        "lower": F.when(a["cut"] <= b["cut"], a).otherwise(b), "other": F.when(a["cut"] <= b["cut"], b["aid"]).otherwise(a["aid"]),
    })
    most = F.col("met") + F.col("lower.busiest")
    likely = staged(counted.where(most >= (a["readers"] + b["readers"] - most) * least - 1e-6), "likely-pairs")

    busiest = placed.where("level > cut").select(F.col("aid").alias("lower_aid"), "uid")
    more = (
        likely.select("a", "b", F.col("lower.aid").alias("lower_aid"), F.col("other").alias("aid")).join(busiest, "lower_aid")
        .join(readers.select("aid", "uid"), ["aid", "uid"]).groupBy(a["aid"].alias("aid_a"), b["aid"].alias("aid_b")).agg(F.count(F.lit(1)).alias("more"))
    )
    pairs = likely.select(a["aid"].alias("aid_a"), b["aid"].alias("aid_b"), "met", (a["readers"] + b["readers"]).alias("both"))
    shared = F.col("met") + F.coalesce("more", F.lit(0))
    found = pairs.join(more, ["aid_a", "aid_b"], "left").select("aid_a", "aid_b", shared.alias("shared_readers"), (F.col("both") - shared).alias("combined_readers"))
    return found.withColumn("share", F.col("shared_readers") / F.col("combined_readers")).where(F.col("share") >= least)


def store_audiences(events: DataFrame, path: str) -> None:
    """Write a summary of each article and hour: its views, and a sketch of who viewed it.

    Sketches can be merged over hours and intersected between articles. A small
    audience is kept exactly; a large one takes up to half a megabyte.
    """
    # A sketch takes no empty text, which is an id like any other.
    reader = F.concat(F.lit("="), F.col("uid"))
    summaries = events.where("is_view = 1").groupBy("aid", "hour_key").agg(
        F.count(F.lit(1)).alias("views"), F.theta_sketch_agg(reader, SKETCH_SIZE).alias("readers")
    )
    summaries.sortWithinPartitions("hour_key").write.mode("overwrite").parquet(path)


def audience_overlap(spark: SparkSession, path: str, start: int, stop: int, top: int = 20) -> DataFrame:
    """Estimated common readers of the ``top`` most viewed articles of a range of hours, ties included.

    ``start`` and ``stop`` are hour keys, the latter exclusive. Only the stored
    summaries are read.
    """
    stored = spark.read.schema("aid string, hour_key long, views long, readers binary").parquet(path)
    hours = stored.where((F.col("hour_key") >= start) & (F.col("hour_key") < stop))
    views = hours.groupBy("aid").agg(F.sum("views").alias("views"))
    first = views.withColumn("place", F.rank().over(Window.orderBy(F.desc("views")))).where(F.col("place") <= top).select("aid")
    merged = staged(hours.join(first, "aid", "left_semi").groupBy("aid").agg(F.theta_union_agg("readers", SKETCH_SIZE).alias("readers")), "audiences")
    a, b = merged.alias("a"), merged.alias("b")
    common = F.theta_sketch_estimate(F.theta_intersection("a.readers", "b.readers"))
    return a.join(b, F.col("a.aid") < F.col("b.aid")).select(F.col("a.aid").alias("aid_a"), F.col("b.aid").alias("aid_b"), common.alias("approx_shared"))
