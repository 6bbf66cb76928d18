"""Dashboard panels: headline counts, filter values, rankings and shop listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.functions.time import minus, ts
from pingwise.operators.sequences import with_running_totals

DIMENSIONS = ("user_id", "poi_name")
AGG_METRICS = ("count", "unique_users", "avg_distance")


def trailing(events: DataFrame, as_of, amount: int = 24, unit: str = "hours") -> DataFrame:
    """Rows with ``as_of - amount unit <= event_time <= as_of``."""
    return events.filter((F.col("event_time") >= minus(as_of, amount, unit)) & (F.col("event_time") <= ts(as_of)))


def ranked(df: DataFrame, order: list, k: int | None = None, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows in ``order`` (all when None) and number them from 1.

    With ``k`` the sort is a top-k (each task keeps only its best k rows) and the
    numbering runs over at most k rows; without it see :func:`global_row_number`.
    ``order`` must be a total order (end with a unique key).
    """
    if k is None:
        return global_row_number(df, order, name)
    return df.orderBy(*order).limit(k).withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order`` without gathering them into one task.

    See :func:`pingwise.operators.sequences.with_running_totals`: a row's number is one
    more than the count of rows before it. ``order`` must be a total order.
    """
    counted = with_running_totals(df, order, {"_before": F.lit(1)})
    return counted.withColumn(name, (F.col("_before") + 1).cast("long")).drop("_before")


def with_total(df: DataFrame, name: str) -> DataFrame:
    """Add the row count of ``df`` to every row (a scalar subquery evaluated once)."""
    return df.withColumn(name, df.agg(F.count(F.lit(1))).scalar())


def aggregate_by_dimensions(events: DataFrame, as_of, dimensions=("poi_name",), metric: str = "count",
                            hours: int = 24, filters: dict | None = None, k: int = 100) -> DataFrame:
    """Top ``k`` groups of the trailing window by the chosen dimensions.

    ``value`` is the row count, the exact distinct users or the mean shop distance;
    ``count`` is the row count. Ties break on the dimension values ascending.
    """
    dims = list(dimensions)
    if not dims or any(d not in DIMENSIONS for d in dims):
        raise ValueError(f"dimensions must be drawn from {DIMENSIONS}")
    if metric not in AGG_METRICS:
        raise ValueError(f"metric must be one of {AGG_METRICS}")
    df = trailing(events, as_of, hours, "hours")
    for col, value in (filters or {}).items():
        if col not in DIMENSIONS:
            raise ValueError(f"filters must use {DIMENSIONS}")
        df = df.filter(F.col(col) == F.lit(value))
    value = {"count": F.count(F.lit(1)), "unique_users": F.countDistinct("user_id"),
             "avg_distance": F.avg("poi_range")}[metric]
    return (df.groupBy(*dims).agg(value.cast("double").alias("value"), F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("value"), *[F.asc(d) for d in dims]).limit(k))


def overview_counts(events: DataFrame, shops: DataFrame, as_of) -> DataFrame:
    """Events and distinct users of the last day, and all catalogue rows, in one row.

    Both inputs are tagged and aggregated together, so one pass yields the row.
    """
    recent = trailing(events, as_of, 1, "days").select(F.lit(1).alias("_kind"), "user_id")
    catalogue = shops.select(F.lit(2).alias("_kind"), F.lit(None).cast("long").alias("user_id"))
    return (recent.unionByName(catalogue)
            .agg(F.count_if(F.col("_kind") == 1).alias("total_events"),
                 F.countDistinct(F.when(F.col("_kind") == 1, F.col("user_id"))).alias("active_users"),
                 F.count_if(F.col("_kind") == 2).alias("total_shops")))


def facet_values(users: DataFrame, shops: DataFrame) -> DataFrame:
    """Sorted filter values: distinct ages, professions, categories, and every shop name."""
    ages = (users.select("age").distinct().filter(F.col("age").isNotNull())
            .select(F.lit("age").alias("facet"), F.col("age").cast("string").alias("value"),
                    F.col("age").cast("long").alias("_num")))
    professions = (users.select(F.col("profession").alias("value")).distinct().filter(F.col("value").isNotNull())
                   .select(F.lit("profession").alias("facet"), "value", F.lit(None).cast("long").alias("_num")))
    categories = (shops.select(F.col("category").alias("value")).distinct().filter(F.col("value").isNotNull())
                  .select(F.lit("category").alias("facet"), "value", F.lit(None).cast("long").alias("_num")))
    names = (shops.filter(F.col("shop_name").isNotNull())
             .select(F.lit("shop_name").alias("facet"), F.col("shop_name").alias("value"),
                     F.lit(None).cast("long").alias("_num")))
    allv = ages.unionByName(professions).unionByName(categories).unionByName(names)
    # Equal names are counted where they are stored and numbered by their counts, so a very common one never meets in one task.
    counted = allv.withColumn("_part", F.spark_partition_id()).groupBy("facet", "_num", "value", "_part").agg(F.count(F.lit(1)).alias("_n"))
    numbered = with_running_totals(counted, ["facet", "_num", "value", "_part"], {"_before": F.col("_n")})
    first = numbered.groupBy("facet").agg(F.min("_before").alias("_start"))
    last = F.col("_before") - F.col("_start") + F.col("_n")
    return (numbered.join(F.broadcast(first), "facet")
            .select("facet", F.explode(F.sequence((last - F.col("_n") + 1).cast("int"), last.cast("int"))).alias("position"), "value"))


def shop_popularity(events: DataFrame) -> DataFrame:
    """Visits per shop name and a tier: high above 100, medium 20-100, else low."""
    return (events.filter(F.col("poi_name") != "").groupBy(F.col("poi_name").alias("shop_id"))
            .agg(F.count(F.lit(1)).alias("visits"))
            .withColumn("tier", F.when(F.col("visits") > 100, "high")
                        .when(F.col("visits") >= 20, "medium").otherwise("low")))


def top_shops(events: DataFrame, as_of, k: int = 10, names: list[str] | None = None) -> DataFrame:
    """The ``k`` names (the empty name included) with the most events in the last 24 hours."""
    df = trailing(events, as_of, 24, "hours")
    if names is not None:
        df = df.filter(F.col("poi_name").isin(list(names)))
    counts = df.groupBy("poi_name").agg(F.count(F.lit(1)).alias("total_visits"))
    return ranked(counts, [F.desc("total_visits"), F.asc("poi_name")], k).select(
        F.col("rank").cast("int"), "poi_name", "total_visits")


def recent_hourly_visits(events: DataFrame, as_of, k: int = 100, names: list[str] | None = None) -> DataFrame:
    """Events per (name, UTC hour) in the last 24 hours: newest hour first, then most visits."""
    df = trailing(events, as_of, 24, "hours")
    if names is not None:
        df = df.filter(F.col("poi_name").isin(list(names)))
    counts = (df.groupBy("poi_name", F.date_trunc("hour", "event_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("visits")))
    return ranked(counts, [F.desc("hour"), F.desc("visits"), F.asc("poi_name")], k).select(
        F.col("rank").cast("int"), "poi_name", "hour", "visits")


def shops_in_bbox(shops: DataFrame, south: float, west: float, north: float, east: float,
                  category: str | None = None) -> DataFrame:
    """Shops inside an inclusive latitude-longitude box, optionally of one exact category."""
    df = shops.filter(F.col("lat").between(south, north) & F.col("lon").between(west, east))
    if category is not None:
        df = df.filter(F.col("category") == F.lit(category))
    return with_total(df.select("shop_id", "shop_name", "category", "lat", "lon"), "matches")


def select_shops(shops: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Shops whose name is in ``names`` (exact match), or all shops; NULL names never match."""
    df = shops
    if names is not None:
        spark = shops.sparkSession
        wanted = spark.createDataFrame([(n,) for n in names], "shop_name string").distinct()
        df = df.join(wanted, "shop_name", "left_semi")
    return df.select("shop_id", "shop_name", "category", "lat", "lon")


def shop_points(shops: DataFrame) -> DataFrame:
    """Shops with a point, split into latitude and longitude for a map layer."""
    return (shops.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("shop_id", "shop_name", "category", "lat", "lon"))


def user_directory(users: DataFrame) -> DataFrame:
    """Every stored user row without credentials, for an admin table."""
    return users.select("user_id", "username", "full_name", "email", "phone_number", "user_type", "gender", "age",
                        "profession", "interests", "country", "city", "registration_time")


# Name keywords and the display category they suggest; the first rule that matches wins.
NAME_CATEGORY_RULES = [
    (("ristorante", "trattoria", "pizzeria"), "ristorante"),
    (("bar", "caffè", "cafe"), "bar"),
    (("super", "market"), "supermercato"),
    (("tech", "elettro"), "elettronica"),
    (("moda", "abbiglia"), "abbigliamento"),
]
DEFAULT_NAME_CATEGORY = "shopping"


def name_category(name_col) -> F.Column:
    lowered = F.lower(F.col(name_col) if isinstance(name_col, str) else name_col)
    expr = None
    for words, category in NAME_CATEGORY_RULES:
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else cond | c
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return F.coalesce(expr.otherwise(DEFAULT_NAME_CATEGORY), F.lit(DEFAULT_NAME_CATEGORY))


def categorize_by_name(shops: DataFrame) -> DataFrame:
    """A display category guessed from keywords in each shop's name."""
    return shops.select("shop_id", "shop_name", name_category("shop_name").alias("name_category"))
