"""Geography operators: selection, top-city cap, KPIs, map centre and points.

Inputs are curated geo rows (``salescope.sources.curate_geo``): one row per
city, month and language level with the country named and revenue added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import round_half_even
from salescope.operators.ranking import top_k

# The map shows at most this many cities once the selection has more rows.
MAP_CITY_CAP = 500
EARTH_RADIUS_KM = 6371.0
# Centre places that one town is compared with at a time.
PLACES_PER_BLOCK = 1000
# Map centre used when no country is chosen.
WORLD_CENTER = (30.0, 20.0)


def filter_geo(geo: DataFrame, country: str | None = None, level: str | None = None,
               source: str | None = None, month: str | None = None,
               mode: str = "static") -> DataFrame:
    """Optional exact equalities; the month applies in static mode only."""
    conds = []
    if country is not None:
        conds.append(F.col("country") == country)
    if level is not None:
        conds.append(F.col("language_level") == level)
    if source is not None:
        conds.append(F.col("top_source") == source)
    if month is not None and mode == "static":
        conds.append(F.col("created_month") == month)
    for cond in conds:
        geo = geo.filter(cond)
    return geo


def cap_top_cities(geo: DataFrame, k: int = MAP_CITY_CAP) -> DataFrame:
    """With more than ``k`` rows, keep every row of the ``k`` cities with most deals.

    The top list is a bounded top-k (at most ``k`` rows), so broadcasting it is
    safe at any input size; the row count is a scalar subquery evaluated once.
    Rows without a city only survive when the cap does not fire.
    """
    city_deals = (geo.filter(F.col("city").isNotNull()).groupBy("city")
                  .agg(F.sum("deal_count").alias("city_deals")))
    top = (city_deals.orderBy(F.col("city_deals").desc(), F.col("city").asc()).limit(k)
           .select("city", F.lit(True).alias("_in_top")))
    n_rows = geo.select(F.count(F.lit(1))).scalar()
    flagged = geo.join(F.broadcast(top), "city", "left")
    kept = flagged.filter((n_rows <= k) | F.coalesce(F.col("_in_top"), F.lit(False)))
    return kept.select(*geo.columns)


def _summary_aggs():
    return [
        F.count_distinct("city").alias("cities"),
        F.coalesce(F.sum("deal_count"), F.lit(0)).alias("deals"),
        F.coalesce(F.sum("success_count"), F.lit(0)).alias("successes"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    ]


def _conversion(df: DataFrame) -> DataFrame:
    conv = (F.when(F.col("deals") == 0, F.lit(0.0))
            .otherwise(F.col("successes") / F.col("deals") * 100.0))
    return df.withColumn("conversion_pct", conv)


def geo_kpis(geo: DataFrame) -> DataFrame:
    """One row: distinct cities, deals, successes, revenue and conversion."""
    return _conversion(geo.agg(*_summary_aggs()))


def summary_by(geo: DataFrame, key: str) -> DataFrame:
    """The KPI columns per value of ``key`` (NULL keys dropped)."""
    return _conversion(geo.filter(F.col(key).isNotNull()).groupBy(key).agg(*_summary_aggs()))


def geo_center(geo: DataFrame) -> DataFrame:
    """Unweighted mean coordinates of the rows (NULL without rows)."""
    return geo.agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def marker_size(geo: DataFrame, base: float = 8.0, span: float = 25.0,
                flat: float = 10.0) -> DataFrame:
    """Add ``size = base + deal_count / max * span`` (``flat`` unless max > 0)."""
    m = geo.select(F.max("deal_count")).scalar()
    size = (F.when(m > 0, F.lit(base) + F.col("deal_count") / m * span)
            .otherwise(F.lit(flat)))
    return geo.withColumn("size", size)


NOT_SPECIFIED = "Not specified"
ALL_MONTHS = "All months"


def point_label(month: str | None = None):
    """Hover text of a map point: city, country, period, deals, successes,
    conversion (1 decimal), revenue (whole euros), level and lead source.

    The period is the chosen month's row month, or 'All months' when no month
    is chosen. Numbers are formatted as text, never in exponent notation.
    """
    period = F.col("created_month") if month is not None else F.lit(ALL_MONTHS)
    rate = F.format_string("%.1f%%", round_half_even(F.col("success_rate"), 1))
    revenue = F.concat(F.lit("€"), F.format_number(F.coalesce("revenue", F.lit(0.0)), 0))

    def part(name, value):
        return F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"),
                                                        F.lit(NOT_SPECIFIED)))

    return F.concat_ws(
        " | ", part("City", F.col("city")), part("Country", F.col("country")),
        part("Period", period), part("Deals", F.col("deal_count")),
        part("Successes", F.col("success_count")), part("Conversion", rate),
        part("Revenue", revenue), part("Level", F.col("language_level")),
        part("Source", F.col("top_source")))


def geo_points(geo: DataFrame, mode: str = "static", label=None) -> DataFrame:
    """Map-ready rows; ``frame`` is the month in animated mode, else NULL.

    ``label`` (for example ``point_label()``) adds the hover text column.
    """
    sized = marker_size(geo)
    frame = F.col("created_month") if mode == "anim" else F.lit(None).cast("string")
    extra = [label.alias("label")] if label is not None else []
    return sized.select("city", "lat", "lng", "language_level", "deal_count",
                        "success_count", "success_rate", "revenue", "size",
                        frame.alias("frame"), *extra)


def animation_frames(geo: DataFrame) -> DataFrame:
    """Map points of every month, one frame per month."""
    sized = marker_size(geo)
    return sized.select(F.col("created_month").alias("frame"), "city", "country", "lat",
                        "lng", "deal_count", "success_count", "size")


def top_cities(geo: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cities with most deals, ranked."""
    cities = summary_by(geo, "city").drop("cities")
    return top_k(cities, "deals", "city", k)


def _unit_vector(lat: str, lng: str) -> list[Column]:
    """Coordinates of a place on the unit sphere."""
    north, east = F.radians(lat), F.radians(lng)
    return [(F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z")]


def nearest_centres(places: DataFrame, centres: DataFrame) -> DataFrame:
    """``lat, lng, centre, km``: the centre nearest to every place, ties by name.

    ``places`` has distinct ``lat, lng`` and ``centres`` distinct ``city, lat,
    lng``. Distances follow from straight lines between points on the sphere,
    so the date line and the poles need no special care. Centres are packed in
    blocks, and every place is compared with one block after another.
    """
    blocks = F.ceil(centres.agg(F.count("*")).scalar() / PLACES_PER_BLOCK).cast("long")
    packed = (centres.select(F.pmod(F.xxhash64("city", "lat", "lng"), F.greatest(blocks, F.lit(1))).alias("block"), "city",
                             *_unit_vector("lat", "lng"))
              .groupBy("block").agg(F.collect_list(F.struct("city", "x", "y", "z")).alias("known")))
    asked = places.select("lat", "lng", *_unit_vector("lat", "lng"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))

    def gap(own: Column) -> Column:
        return F.struct(sum((F.col(axis) - own[axis]) * (F.col(axis) - own[axis]) for axis in "xyz").alias("gap"), own["city"].alias("city"))

    best = (asked.join(packed, "block").select("lat", "lng", F.array_min(F.transform("known", gap)).alias("best"))
            .groupBy("lat", "lng").agg(F.min("best").alias("best")))
    angle = 2 * F.asin(F.least(F.sqrt("best.gap") / 2, F.lit(1.0)))
    return best.select("lat", "lng", F.col("best.city").alias("centre"), (EARTH_RADIUS_KM * angle).alias("km"))


def city_catchments(geo: DataFrame, k: int = MAP_CITY_CAP) -> DataFrame:
    """Deals, conversion and revenue of the ``k`` largest cities with all smaller towns around them.

    Every town counts for its nearest centre. Rows without usable coordinates
    that are in no centre form one row with a NULL centre.
    """
    sizes = geo.where("city IS NOT NULL").groupBy("city").agg(F.sum("deal_count").alias("size"))
    # At most k rows.
    largest = F.broadcast(sizes.orderBy(F.desc("size"), "city").limit(k).select("city", F.col("city").alias("own_centre")))
    rows = geo.join(largest, "city", "left")
    usable = rows.where("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    nearest = nearest_centres(usable.where("own_centre IS NULL").select("lat", "lng").distinct(),
                              usable.where("own_centre IS NOT NULL").select("city", "lat", "lng").distinct())
    placed = rows.join(nearest, ["lat", "lng"], "left").withColumn("km", F.when(F.col("own_centre").isNotNull(), 0.0).otherwise(F.col("km")))
    found = placed.groupBy(F.coalesce("own_centre", "centre").alias("centre")).agg(*_summary_aggs(), F.max("km").alias("farthest_km"))
    return _conversion(found.withColumnRenamed("cities", "towns")).select(
        "centre", "towns", "deals", "successes", "revenue", "conversion_pct", "farthest_km")
