"""Rental listings: extract cards from stored pages, clean them into typed
listings, locate them with a postcode gazetteer, group them into map tiles,
prepare model features and summarise rents.

Pages are parsed in Spark tasks, each page once (``tavola.sources.cards``).  Everything after
extraction is built-in expressions; repeats are removed by an aggregation
that keeps the first card per (zipcode, address), and the gazetteer is reduced
to its first hit per postcode before the join so a postcode with several hits
never multiplies listings.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.text import digits_to_int, split_into, strip_chars
from tavola.operators.relational import first_per_group, prefix_lookup
from tavola.session import table_location
from tavola.sources.cards import parsed_cards
from tavola.sources.tables import publish_csv, read_table, write_table

LISTING_COLUMNS = [
    "title", "type", "interior", "address", "zipcode", "city", "district",
    "area_square_meter", "room", "monthly_price_euro",
]
# Interior values that the rent model treats as unfurnished, and the label it uses (spelling kept).
UNFURNISHED_VALUES = ("Not Mentioned", "Shell")
UNFURNISHED_LABEL = "Unfernished"
# Listings kept for the rent model: area below 200 m2 and rent below 4500.
MAX_AREA = 200
MAX_PRICE = 4500
MAP_ZOOM = 12
EARTH_KM = 6371.0
#: Listings up to this far away are compared with each other.
NEARBY_KM = 0.5


def raw_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards of all stored pages; all jobs over ``base_dir`` together parse each page once."""
    return parsed_cards(read_table(spark, base_dir, "listing_pages"), table_location(spark, base_dir, "parsed_pages"))


def extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listing records from the stored pages, written as ``listings_raw``."""
    return write_table(raw_cards(spark, base_dir), table_location(spark, base_dir, "listings_raw"))


def clean_cards(raw: DataFrame) -> DataFrame:
    """Typed listings with address parts and numbers; one row per (zipcode, address)."""
    zip_num, zip_char, city, district = split_into("zipcode", " ", 4)
    type_, address = split_into("title", " ", 2)
    typed = raw.select(
        "page_id",
        "card_pos",
        "title",
        type_.alias("type"),
        "interior",
        address.alias("address"),
        F.concat(zip_num, zip_char).alias("zipcode"),
        city.alias("city"),
        strip_chars(district, "()").alias("district"),
        digits_to_int("area").alias("area_square_meter"),
        digits_to_int("room").alias("room"),
        digits_to_int("price").alias("monthly_price_euro"),
    )
    keys = ["zipcode", "address"]
    kept = first_per_group(
        typed, keys, [F.col("page_id"), F.col("card_pos")], [c for c in LISTING_COLUMNS if c not in keys]
    )
    return kept.select(*LISTING_COLUMNS)


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refined listings (not written)."""
    return clean_cards(raw_cards(spark, base_dir))


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refined listings, written as the ``listings`` table."""
    return write_table(listings(spark, base_dir), table_location(spark, base_dir, "listings"))


def first_hits(points: DataFrame, key: str = "postcode") -> DataFrame:
    """One gazetteer row per postcode: the smallest hit number, even with NULL coordinates."""
    return first_per_group(points, [key], [F.col("hit_no")], ["lat", "lon"])


def locate(listings: DataFrame, points: DataFrame) -> DataFrame:
    """Listings with lat/lon of their postcode's first gazetteer hit (NULL when unknown)."""
    hits = first_hits(points).withColumnRenamed("postcode", "zipcode")
    return listings.join(hits, "zipcode", "left").select(*LISTING_COLUMNS, "lat", "lon")


def geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located listings, written as ``listings_geo``."""
    located = locate(listings(spark, base_dir), read_table(spark, base_dir, "postcode_points"))
    return write_table(located, table_location(spark, base_dir, "listings_geo"))


def tile_xy(lat: Column | str, lon: Column | str, zoom: int = MAP_ZOOM) -> tuple[Column, Column]:
    """Web-Mercator tile coordinates of a point at ``zoom``."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    n = float(2 ** zoom)
    r = F.radians(lat)
    x = F.floor((lon + 180) / 360 * n).cast("int")
    y = F.floor((1 - F.log(F.tan(r) + 1 / F.cos(r)) / math.pi) / 2 * n).cast("int")
    return x, y


def map_tiles(located: DataFrame, zoom: int = MAP_ZOOM) -> DataFrame:
    """Listing counts, centre points and mean rent per map tile."""
    x, y = tile_xy("lat", "lon", zoom)
    return (
        located.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(x.alias("tile_x"), y.alias("tile_y"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("lat").alias("center_lat"),
            F.avg("lon").alias("center_lon"),
            F.avg("monthly_price_euro").alias("avg_price"),
        )
        .select(F.lit(zoom).alias("zoom"), "tile_x", "tile_y", "listings", "center_lat", "center_lon", "avg_price")
    )


def map_(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker-cluster tiles of located listings at zoom 12."""
    return map_tiles(locate(listings(spark, base_dir), read_table(spark, base_dir, "postcode_points")))


def priced_with_area(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Priced listings with their neighbourhood (by the first four postcode characters)."""
    return prefix_lookup(
        listings.filter(F.col("monthly_price_euro").isNotNull()), "zipcode", 4, areas, "zipcode_num", "neighborhood"
    )


def model_rows(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows the rent model sees, before outlier removal: neighbourhood added, interior recoded."""
    recoded = F.when(F.col("interior").isin(*UNFURNISHED_VALUES), F.lit(UNFURNISHED_LABEL)).otherwise(F.col("interior"))
    return priced_with_area(listings, areas).withColumn("interior", recoded)


def drop_outliers(df: DataFrame) -> DataFrame:
    return df.filter((F.col("area_square_meter") < MAX_AREA) & (F.col("monthly_price_euro") < MAX_PRICE))


def price_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings, mean, min and max rent per neighbourhood and room count."""
    rows = priced_with_area(listings(spark, base_dir), read_table(spark, base_dir, "postcode_areas"))
    return rows.groupBy("neighborhood", "room").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("monthly_price_euro").alias("avg_price"),
        F.min("monthly_price_euro").alias("min_price"),
        F.max("monthly_price_euro").alias("max_price"),
    )


def price_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate rent quartiles per neighbourhood."""
    rows = priced_with_area(listings(spark, base_dir), read_table(spark, base_dir, "postcode_areas"))
    q = F.percentile_approx("monthly_price_euro", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("listings"), q.alias("_q")).select(
        "neighborhood", "listings", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3")
    )


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings seen again at a different price: one row per listing and price change.

    Cards without a postcode or an address can't be recognised and are left out.

    Cards are ordered by (page_id, card_pos) within each (zipcode, address);
    a row is kept where the parsed price differs from the previous card's.
    The window runs over the cards of one listing, a handful of rows.
    """
    zip_num, zip_char, _, _ = split_into("zipcode", " ", 4)
    _, address = split_into("title", " ", 2)
    cards = raw_cards(spark, base_dir).select(
        F.concat(zip_num, zip_char).alias("zipcode"),
        address.alias("address"),
        "page_id",
        "card_pos",
        digits_to_int("price").alias("price"),
    ).filter("zipcode is not null and address is not null")
    w = Window.partitionBy("zipcode", "address").orderBy("page_id", "card_pos")
    with_prev = cards.select(
        "*",
        F.lag("price").over(w).alias("old_price"),
        F.lag("page_id").over(w).alias("old_page_id"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.filter((F.col("_n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        "zipcode", "address", "old_page_id", "page_id", "old_price", F.col("price").alias("new_price")
    )


def listing_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing (zipcode, address): sightings, first and last fetch time, days between, first and last price.

    Cards are joined to their page's fetch time on page_id and aggregated per
    listing with ``min_by`` / ``max_by`` (no window over cards).
    """
    pages = read_table(spark, base_dir, "listing_pages")
    zip_num, zip_char, _, _ = split_into("zipcode", " ", 4)
    _, address = split_into("title", " ", 2)
    cards = raw_cards(spark, base_dir).select(
        F.concat(zip_num, zip_char).alias("zipcode"),
        address.alias("address"),
        "page_id",
        "card_pos",
        digits_to_int("price").alias("price"),
    )
    seen = cards.join(pages.select("page_id", "fetched_at"), "page_id")
    order = F.struct("fetched_at", "page_id", "card_pos")
    return seen.groupBy("zipcode", "address").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.datediff(F.max("fetched_at"), F.min("fetched_at")).alias("days_listed"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
    )


def nearby_rent(located: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Each located listing's rent against the mean rent asked at most ``radius_km`` away.

    Listings are first summed up by point.  Points meet through cubes of the
    radius' size around the earth's centre: all points within the radius of
    another lie in its cube or in one that touches it.
    """
    placed = located.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    lat, lon = F.radians("lat"), F.radians("lon")
    corner = [F.floor(x * EARTH_KM / radius_km) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    points = placed.groupBy("lat", "lon").agg(F.count("monthly_price_euro").alias("n"), F.sum("monthly_price_euro").alias("total"))
    steps = F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)])
    around = points.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.explode(steps).alias("_step"), *[
        c.alias(f"_{i}") for i, c in enumerate(corner)
    ]).select("_lat", "_lon", F.array(*[F.col(f"_{i}") + F.col("_step")[i] for i in range(3)]).alias("cube"))
    priced = points.filter("n > 0").withColumn("cube", F.array(*corner))
    bend = F.pow(F.sin((lat - F.radians("_lat")) / 2), 2) + F.cos(lat) * F.cos(F.radians("_lat")) * F.pow(F.sin((lon - F.radians("_lon")) / 2), 2)
    near = (
        around.join(priced, "cube").filter(2 * EARTH_KM * F.asin(F.least(F.sqrt(bend), F.lit(1.0))) <= radius_km)
        .groupBy(F.col("_lat").alias("lat"), F.col("_lon").alias("lon")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    # A listing's own rent is part of its point's sum.
    own = F.coalesce("monthly_price_euro", F.lit(0))
    others = F.coalesce("n", F.lit(0)) - F.col("monthly_price_euro").isNotNull().cast("int")
    return (
        placed.join(near, ["lat", "lon"], "left")
        .select("zipcode", "address", "monthly_price_euro", others.cast("bigint").alias("neighbours"), (F.col("total") - own).alias("_sum"))
        .withColumn("avg_price_nearby", F.when(F.col("neighbours") > 0, F.col("_sum") / F.col("neighbours")))
        .withColumn("price_gap", F.col("monthly_price_euro") - F.col("avg_price_nearby")).drop("_sum")
    )


def compare_nearby(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rent of every located listing against the rents asked around it."""
    return nearby_rent(locate(listings(spark, base_dir), read_table(spark, base_dir, "postcode_points")))


def feature_prices(rows: DataFrame) -> DataFrame:
    """Number of listings and mean, least and highest rent for every value of each single feature.

    Areas are also told apart by the type of the listing.
    """
    rows = rows.withColumn("zipcode_num", F.substring("zipcode", 1, 4))
    features = ("area_square_meter", "room", "interior", "zipcode_num", "neighborhood")
    by_type = {"area_square_meter": F.col("type")}
    cells = [
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value"), by_type.get(name, F.lit(None).cast("string")).alias("type"))
        for name in features
    ]
    return rows.select("monthly_price_euro", F.inline(F.array(*cells))).groupBy("feature", "value", "type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("monthly_price_euro").alias("avg_price"),
        F.min("monthly_price_euro").alias("min_price"),
        F.max("monthly_price_euro").alias("max_price"),
    )


def price_by_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rents of all priced listings by each single feature."""
    return feature_prices(model_rows(listings(spark, base_dir), read_table(spark, base_dir, "postcode_areas")))


def matches(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """For each request the number of listings that meet it, their least and mean rent, and the cheapest one.

    ``type``, ``interior`` and ``neighborhood`` must be the wished ones, without
    regard to case and surrounding white space; ``room`` and
    ``area_square_meter`` are the least wanted.  A missing or blank wish is met
    by every listing, and a value that a listing lacks meets no other wish.

    Equal wishes are answered once.  Listings are summed up by what wishes can
    ask for, then by falling area, so that no request meets single listings.
    """
    texts, least = ["type", "interior", "neighborhood"], ["room", "area_square_meter"]
    key = [*texts, *least]

    def plain(name: str) -> Column:
        return F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")).alias(name)

    def same(left: str, right: str, names: list[str]) -> Column:
        found = F.lit(True)
        for name in names:
            found = found & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        return found

    # The least number stands for a missing one: only wishes without a number are at or below it.
    numbers = [F.coalesce(name, F.lit(-(2**31))).alias(name) for name in least]
    asked = requests.select("request_id", *[F.nullif(plain(name), F.lit("")).alias(name) for name in texts], *numbers)
    wishes = asked.select(*key).distinct()
    cheapest = F.struct(
        F.col("monthly_price_euro").alias("price"), F.col("zipcode").isNull().alias("_z"), "zipcode", F.col("address").isNull().alias("_a"), "address"
    )
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("best").alias("best")]
    cells = rows.select(*map(plain, texts), *numbers, "monthly_price_euro", cheapest.alias("best")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("monthly_price_euro").alias("total"), F.min("best").alias("best")
    )
    for name in texts:
        # Once under its own value and once under no wish.
        cells = cells.withColumn(name, F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), F.col(name)))))
    cells = cells.groupBy(*key).agg(*sums)
    rooms = wishes.select(*texts, "room").distinct()
    offered = (
        rooms.alias("r").join(cells.alias("c"), same("r", "c", texts) & (F.col("c.room") >= F.col("r.room")))
        .groupBy(*[F.col(f"r.{name}").alias(name) for name in [*texts, "room"]], F.col("c.area_square_meter").alias("area_square_meter")).agg(*sums)
    )
    larger = Window.partitionBy(*texts, "room").orderBy(F.desc("area_square_meter"))
    answers = (
        offered.withColumn("_wish", F.lit(False)).unionByName(wishes.withColumn("_wish", F.lit(True)), allowMissingColumns=True)
        .select(*key, "_wish", *[f(name).over(larger).alias(name) for f, name in ((F.sum, "n"), (F.sum, "total"), (F.min, "best"))])
        .filter("_wish")
    )
    return asked.alias("q").join(answers.alias("a"), same("q", "a", key), "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("matches"), F.col("best.price").alias("min_price"),
        (F.col("total") / F.col("n")).alias("avg_price"), F.col("best.zipcode").alias("zipcode"), F.col("best.address").alias("address"),
    )


def match_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many listings meet each rent request, what they cost and which is the cheapest."""
    rows = model_rows(listings(spark, base_dir), read_table(spark, base_dir, "postcode_areas"))
    return matches(read_table(spark, base_dir, "rent_requests"), rows)


def export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refined listings, exported as the CSV table ``listings_csv`` and loaded from it again."""
    return publish_csv(listings(spark, base_dir), table_location(spark, base_dir, "listings_csv"))
