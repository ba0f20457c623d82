"""Competitors, neighbours and geographic clusters of businesses.

Box and distance joins are grid equi-joins: a point's grid cell and its eight
neighbours are explicit join keys, so Spark plans a hash or sort-merge join
with a residual test instead of a nested loop over all pairs. Category
matches are keyed on a short prefix of the category text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.operators.box_counts import box_counts
from aspectlens.session import checkpointed

# Generic category entries that say nothing about what a business competes on.
GENERIC_CATEGORIES = ("Food", "Restaurants")
# Length of the category prefix used as an equi-join key.
PREFIX_KEY_LENGTH = 3
# Cells are a hair wider than the search radius so that pairs exactly on the
# boundary never fall two cells apart through floating-point error.
CELL_SLACK = 1.000001
# A nearest-neighbour search starts on a grid with at most this many points in any cell.
CELL_POINTS = 256
# Degrees below which a cell is not divided further, about a millimetre.
SMALLEST_CELL = 1e-8


def specific_category_list(categories: Column, generic=GENERIC_CATEGORIES) -> Column:
    """Pieces of the ', ' list in order, repeats kept, without empty pieces and
    the exact generic entries."""
    return F.filter(F.split(categories, ", "), lambda x: (x != "") & ~x.isin(*generic))


def _cells(lat: Column, lon: Column, size: float) -> tuple[Column, Column]:
    return (F.floor(lat / F.lit(size)).cast("long"), F.floor(lon / F.lit(size)).cast("long"))


def _neighbour_offsets() -> Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def located(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def competitor_pairs(businesses: DataFrame, degrees: float | None = 0.05,
                     generic=GENERIC_CATEGORIES) -> DataFrame:
    """(target_id, competitor_id, competitor_name, latitude, longitude) pairs.

    A competitor is another business with a different name whose categories
    string starts with one of the target's specific categories and, unless
    ``degrees`` is None, lies within ``degrees`` in both latitude and longitude
    (bounds included). The join key is (grid cell, category prefix): targets
    emit their nine neighbouring cells per specific category, candidates their
    own cell per prefix of length 1 to 3 of their categories string. A category
    that starts with another one of the target's adds nothing and is dropped
    first, so that no pair is found twice.
    """
    k = PREFIX_KEY_LENGTH
    pts = located(businesses) if degrees is not None else businesses
    targets = pts.select(
        F.col("business_id").alias("target_id"), F.col("name").alias("t_name"),
        F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"),
        F.array_distinct(specific_category_list(F.col("categories"), generic)).alias("cs"))
    shortest = F.filter("cs", lambda c: ~F.exists("cs", lambda o: (o != c) & c.startswith(o)))
    targets = targets.withColumn("t_cat", F.explode(shortest)).drop("cs")
    targets = targets.withColumn("key", F.substring("t_cat", 1, k))
    prefixes = F.array_distinct(F.array(*[F.substring("categories", 1, n) for n in range(1, k + 1)]))
    cands = pts.where(F.col("categories").isNotNull()).select(
        F.col("business_id").alias("competitor_id"), F.col("name").alias("competitor_name"),
        "latitude", "longitude", F.col("categories").alias("c_cats"),
        F.explode(prefixes).alias("key"))
    keys = ["key"]
    if degrees is not None:
        size = degrees * CELL_SLACK
        tx, ty = _cells(F.col("t_lat"), F.col("t_lon"), size)
        targets = (targets.withColumn("_o", F.explode(_neighbour_offsets()))
                   .withColumn("cx", tx + F.col("_o.dx")).withColumn("cy", ty + F.col("_o.dy"))
                   .drop("_o"))
        cx, cy = _cells(F.col("latitude"), F.col("longitude"), size)
        cands = cands.withColumn("cx", cx).withColumn("cy", cy)
        keys = ["cx", "cy", "key"]
    joined = targets.join(cands, keys)
    cond = (F.col("c_cats").startswith(F.col("t_cat")) & (F.col("competitor_name") != F.col("t_name"))
            & (F.col("competitor_id") != F.col("target_id")))
    if degrees is not None:
        cond = cond & (F.abs(F.col("latitude") - F.col("t_lat")) <= degrees) \
                    & (F.abs(F.col("longitude") - F.col("t_lon")) <= degrees)
    return (joined.where(cond)
            .select("target_id", "competitor_id", "competitor_name", "latitude", "longitude"))


#: Parts that the businesses of one category in one cell are dealt over.
CATEGORY_PARTS = 8


def overlap_pairs(businesses: DataFrame, degrees: float = 0.05, generic=GENERIC_CATEGORIES) -> DataFrame:
    """(target_id, competitor_id, competitor_name, latitude, longitude, n_shared) pairs.

    A competitor has another name, lies within ``degrees`` in both latitude and longitude and
    shares at least one specific category, wherever it stands in either list. Found through an
    index of cell and category, in which a common category is split over several keys. A pair meets
    once for each category it shares and is kept at the smallest one, so pairs are never grouped.
    """
    cats = F.array_distinct(specific_category_list(F.col("categories"), generic))
    cx, cy = _cells(F.col("latitude"), F.col("longitude"), degrees * CELL_SLACK)
    pts = located(businesses).select("business_id", "name", "latitude", "longitude", cx.alias("cx"), cy.alias("cy"),
                                     cats.alias("cats")).withColumn("category", F.explode("cats"))
    part = F.pmod(F.xxhash64("business_id"), F.lit(CATEGORY_PARTS)).alias("part")
    index = pts.select(F.col("business_id").alias("competitor_id"), F.col("name").alias("competitor_name"),
                       "latitude", "longitude", "cx", "cy", "category", "cats", part)
    to = F.explode(_neighbour_offsets()).alias("to")
    targets = (pts.select(F.col("business_id").alias("target_id"), F.col("name").alias("own_name"),
                          F.col("latitude").alias("own_lat"), F.col("longitude").alias("own_lon"), F.col("cats").alias("own_cats"), "cx", "cy", "category", to)
               .withColumns({"cx": F.col("cx") + F.col("to.dx"), "cy": F.col("cy") + F.col("to.dy")}).drop("to")
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CATEGORY_PARTS - 1).cast("long")))))
    shared = F.array_intersect("own_cats", "cats")
    return (targets.join(index, ["cx", "cy", "category", "part"])
            .where((F.col("competitor_id") != F.col("target_id")) & (F.col("competitor_name") != F.col("own_name"))
                   & (F.abs(F.col("latitude") - F.col("own_lat")) <= degrees)
                   & (F.abs(F.col("longitude") - F.col("own_lon")) <= degrees) & (F.array_min(shared) == F.col("category")))
            .select("target_id", "competitor_id", "competitor_name", "latitude", "longitude", F.size(shared).alias("n_shared")))


def competitor_geojson(pairs: DataFrame) -> DataFrame:
    """Per target: competitor count and a GeoJSON FeatureCollection string,
    features ordered by competitor_id. Names are JSON-escaped, never altered."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("competitor_name").alias("message")).alias("properties"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("longitude"), F.col("latitude")).alias("coordinates")).alias("geometry"))
    grouped = pairs.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_competitors"),
        F.array_sort(F.collect_list(F.struct("competitor_id", feature.alias("f")))).alias("fs"))
    collection = F.struct(F.lit("FeatureCollection").alias("type"),
                          F.transform("fs", lambda x: x["f"]).alias("features"))
    return grouped.select("target_id", "n_competitors", F.to_json(collection).alias("features"))


def similar_counts(businesses: DataFrame, generic=GENERIC_CATEGORIES) -> DataFrame:
    """Per business: distinct differently named businesses whose categories
    string starts with one of its specific categories (no distance limit).

    Counted without forming pairs. Prefixes of one string form a chain, so
    after dropping any target category that has another of its categories as a
    prefix, every candidate matches at most one remaining category; the count
    is a sum over those categories of (businesses starting with it) minus
    (those sharing the target's name). Both terms come from aggregates keyed by
    distinct category strings, joined on a short prefix key.
    """
    k = PREFIX_KEY_LENGTH
    cats = (businesses.select("business_id", "name",
                              F.array_distinct(specific_category_list(F.col("categories"), generic))
                              .alias("cs")))
    minimal = F.filter("cs", lambda c: ~F.exists("cs", lambda o: (o != c) & c.startswith(o)))
    wanted = cats.select("business_id", "name", F.explode(minimal).alias("cat"))
    # How many businesses (and per name) start with each wanted category.
    strings = (businesses.where(F.col("categories").isNotNull())
               .groupBy("categories", "name").agg(F.count(F.lit(1)).alias("n")))
    prefixes = F.array_distinct(F.array(*[F.substring("categories", 1, n) for n in range(1, k + 1)]))
    strings = strings.select("categories", "name", "n", F.explode(prefixes).alias("key"))
    distinct_cats = wanted.select("cat").distinct().withColumn("key", F.substring("cat", 1, k))
    hits = (distinct_cats.join(strings, "key").where(F.col("categories").startswith(F.col("cat")))
            .select("cat", "name", "n"))
    per_cat = hits.groupBy("cat").agg(F.sum("n").alias("n_cat"))
    per_cat_name = hits.groupBy("cat", "name").agg(F.sum("n").alias("n_same"))
    counted = (wanted.join(per_cat, "cat", "left").join(per_cat_name, ["cat", "name"], "left")
               .groupBy("business_id")
               .agg(F.sum(F.coalesce("n_cat", F.lit(0)) - F.coalesce("n_same", F.lit(0))).alias("n")))
    return (businesses.select("business_id").join(counted, "business_id", "left")
            .select("business_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_similar")))


def nearby_counts(businesses: DataFrame, degrees: float = 0.05) -> DataFrame:
    """Per located business: other located businesses within ``degrees`` in both
    latitude and longitude (bounds included).

    Businesses at identical coordinates are first folded into one weighted
    point, so a crowd at one address costs one point; see ``box_counts``.
    """
    pts = located(businesses)
    spots = pts.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w"))
    within = box_counts(spots, degrees)
    return (pts.join(within, ["latitude", "longitude"])
            .select("business_id", (F.col("n") - 1).cast("long").alias("n_nearby")))


def _uncrowded_cell(points: DataFrame, cell: float, growth: float) -> float:
    """``cell``, divided by ``growth`` until no grid cell holds more than ``CELL_POINTS`` points."""
    while cell > SMALLEST_CELL:
        cx, cy = _cells(F.col("latitude"), F.col("longitude"), cell)
        fullest = points.groupBy(cx.alias("cx"), cy.alias("cy")).count().agg(F.max("count")).first()[0]
        if fullest is None or fullest <= CELL_POINTS:
            break
        cell /= growth
    return cell


def nearest_neighbours(businesses: DataFrame, k: int = 5, cell: float = 0.01,
                       growth: float = 4.0) -> DataFrame:
    """The ``k`` closest other businesses of each business (Euclidean degrees,
    ties by neighbour_id): (business_id, rank, neighbour_id, distance).

    The search runs per distinct location ("spot"), not per business, so a
    crowd of businesses at one address costs one search. Every business at a
    spot is equally far from any point, and ties go to the smaller id, so only
    the ``k + 1`` smallest ids of a spot can ever be anyone's neighbours: the
    candidates are thinned to those (a per-task top-k before the shuffle).
    Each spot then keeps its ``k + 1`` nearest candidates, and each business
    takes the first ``k`` of its spot's list other than itself.

    Each round searches the 3 x 3 block of grid cells around every unresolved
    spot. A candidate outside that block is more than one cell width away, so a
    spot whose (k+1)-th distance found is below the cell width is final, as is
    a spot that saw every candidate. The rest repeat on a grid ``growth`` times
    coarser, which ends once a cell spans all points. Finished rounds are
    checkpointed so the loop's lineage stays short.

    The first grid is so fine that no cell is crowded. Spots in a dense district
    are final there. A spot left for a coarser grid has fewer than ``k + 1``
    candidates within the finer width, so only a few such spots fit in a cell,
    and no round compares all pairs of a crowded cell.
    """
    keep = k + 1
    pts = businesses.select("business_id", "latitude", "longitude")
    by_id = Window.partitionBy("latitude", "longitude").orderBy("business_id")
    cands = (pts.withColumn("_r", F.row_number().over(by_id)).where(F.col("_r") <= keep)
             .drop("_r").transform(checkpointed))
    n_cands = cands.count()
    empty = pts.sparkSession.createDataFrame(
        [], "business_id string, rank int, neighbour_id string, distance double")
    if n_cands <= 1:
        return empty
    spots = pts.select("latitude", "longitude").distinct()
    spot_results = pts.sparkSession.createDataFrame(
        [], "s_lat double, s_lon double, rank int, neighbour_id string, distance double")
    pending = spots
    size = _uncrowded_cell(cands, cell, growth)
    while True:
        cx, cy = _cells(F.col("latitude"), F.col("longitude"), size)
        here = (pending.select(F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
                               cx.alias("_x"), cy.alias("_y"),
                               F.explode(_neighbour_offsets()).alias("_o"))
                .select("s_lat", "s_lon", (F.col("_x") + F.col("_o.dx")).alias("cx"),
                        (F.col("_y") + F.col("_o.dy")).alias("cy")))
        there = cands.select(F.col("business_id").alias("neighbour_id"), "latitude", "longitude",
                             cx.alias("cx"), cy.alias("cy"))
        pairs = (here.join(there, ["cx", "cy"])
                 .withColumn("distance", F.sqrt((F.col("latitude") - F.col("s_lat")) ** 2
                                                + (F.col("longitude") - F.col("s_lon")) ** 2)))
        spot_key = ["s_lat", "s_lon"]
        w = Window.partitionBy(*spot_key).orderBy("distance", "neighbour_id")
        found = F.count(F.lit(1)).over(Window.partitionBy(*spot_key))
        top = (pairs.withColumn("rank", F.row_number().over(w))
               .withColumn("found", found)
               .where(F.col("rank") <= keep)
               .select(*spot_key, F.col("rank").cast("int"), "neighbour_id", "distance", "found")
               ).transform(checkpointed)
        status = top.groupBy(*spot_key).agg(F.max("found").alias("found"),
                                            F.max("distance").alias("kth"))
        done = status.where(
            (F.col("found") >= n_cands)
            | ((F.col("found") >= keep) & (F.col("kth") < F.lit(size / CELL_SLACK)))
        ).select(*spot_key)
        spot_results = spot_results.unionByName(top.join(done, spot_key, "left_semi").drop("found"))
        pending = (pending.join(done.select(F.col("s_lat").alias("latitude"),
                                            F.col("s_lon").alias("longitude")),
                                ["latitude", "longitude"], "left_anti")
                   .transform(checkpointed))
        if pending.isEmpty():
            break
        size *= growth
    mine = Window.partitionBy("business_id").orderBy("rank")
    members = pts.select("business_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    return (members.join(spot_results, ["s_lat", "s_lon"])
            .where(F.col("neighbour_id") != F.col("business_id"))
            .withColumn("rank", F.row_number().over(mine).cast("int"))
            .where(F.col("rank") <= k)
            .select("business_id", "rank", "neighbour_id", "distance"))


def lookup_by_name(scorecard: DataFrame, name: str) -> DataFrame:
    """Dashboard figures of the scorecard business with exactly this name.

    The name is a bound literal value, never spliced into SQL text, so quotes
    match literally. Several matches resolve to the lowest business_id.
    """
    hits = scorecard.where(F.col("name") == F.lit(name)).orderBy("business_id").limit(1)
    v = F.col("v_composite")
    return hits.select(
        "business_id", "name", "stars", "review_count",
        (F.col("p_positive") + F.col("p_neutral") + F.col("p_negative")).alias("reviews_analysed"),
        F.when(v.isNotNull(), F.format_string("%.2f", v)).alias("overall_sentiment"),
        "f_positive", "f_neutral", "f_negative", "p_positive", "p_neutral", "p_negative",
        "s_positive", "s_neutral", "s_negative")


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared distance, ties to the lower index."""
    lat, lon = F.col("latitude"), F.col("longitude")
    cands = [F.struct((((lat - F.lit(a)) ** 2) + ((lon - F.lit(b)) ** 2)).alias("d"),
                      F.lit(i).alias("i"))
             for i, (a, b) in enumerate(centres)]
    return F.array_min(F.array(*cands))["i"]


def geo_clusters(points: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Partition points into at most ``k`` clusters that are a Lloyd fixed point:
    every centre is the mean of its members and every point sits with its
    nearest centre (ties to the lower cluster id).

    MLlib's k-means|| gives the starting centres; exact Lloyd steps follow
    until no assignment changes. Each step is one pass over the points with
    the (at most ``k``) centres as literals; only those centres reach the
    driver, and empty clusters are dropped with ids renumbered in order.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = points.select("business_id", "latitude", "longitude").transform(checkpointed)
    n = pts.count()
    if n == 0:
        return pts.sparkSession.createDataFrame(
            [], "business_id string, cluster_id int, center_lat double, center_lon double")
    feats = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(pts)
    model = KMeans(k=min(k, n), seed=seed, maxIter=20).fit(feats)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]

    def means(cs):
        rows = (pts.groupBy(_nearest_centre(cs).alias("c"))
                .agg(F.avg("latitude").alias("a"), F.avg("longitude").alias("b"))
                .orderBy("c").collect())
        return [(r["a"], r["b"]) for r in rows]

    stable = False
    while not stable:
        new = means(centres)
        stable = len(new) == len(centres) and \
            pts.where(_nearest_centre(centres) != _nearest_centre(new)).isEmpty()
        centres = new
    assigned = pts.withColumn("cluster_id", _nearest_centre(centres).cast("int"))
    table = pts.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(centres)],
        "cluster_id int, center_lat double, center_lon double")
    return assigned.join(F.broadcast(table), "cluster_id").select(
        "business_id", "cluster_id", "center_lat", "center_lon")
