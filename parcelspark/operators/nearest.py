"""The nearest items of each query, however far away, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import stored

# Side of the smallest cells, in the unit of the coordinates; each level doubles it.
SMALLEST_CELL = 500.0
# The largest cells are wider than any coordinate of a county in feet.
LEVELS = 16


def _size(level: Column, cell: float) -> Column:
    return F.pow(F.lit(2.0), level) * cell


def _at(place: str, cell: float) -> Column:
    return F.floor(F.col(place) / _size(F.col("level"), cell))


def nearest_items(points: DataFrame, items: DataFrame, k: int, cell: float = SMALLEST_CELL) -> DataFrame:
    """The ``k`` nearest items of each query among those of its group.

    ``points`` has columns query, group, x and y, ``items`` has item, group, x and y.
    Queries and items may have several places; the smallest distance between two of
    them counts.  Returns query, group, item, distance in whole units (``cell`` must be
    2 or more) and rank, by distance, then item; all items if a group has fewer.

    Items are counted in nested cells of growing size.  The smallest cell around a
    point that holds ``k`` items bounds how far its nearest ones can lie, and only
    cells within that reach are searched.  Of the items at one place only the ``k``
    smallest can rank, so a place shared by very many items stays cheap.  Groups that
    hold ``k`` items in no cell have few items, and those are all compared.
    """
    at_place = Window.partitionBy("group", "x", "y").orderBy("item")
    items = stored(items.select("item", "group", "x", "y").distinct().withColumn("_n", F.row_number().over(at_place))
                   .filter(F.col("_n") <= k).drop("_n"), "nearest-items")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    cells = items.select("*", levels).withColumns({"cx": _at("x", cell), "cy": _at("y", cell)})
    full = cells.groupBy("group", "level", "cx", "cy").agg(F.count_distinct("item").alias("_n")).filter(
        F.col("_n") >= k).drop("_n")

    points = points.select("query", "group", "x", "y").distinct()
    reached = (points.select("*", levels).withColumns({"cx": _at("x", cell), "cy": _at("y", cell)})
               .join(full, ["group", "level", "cx", "cy"], "left_semi")
               .groupBy("query", "group", "x", "y").agg(F.min("level").alias("level")))
    points = stored(points.join(reached, ["query", "group", "x", "y"], "left")
                    .withColumnsRenamed({"x": "px", "y": "py"}), "nearest-points")

    # The k items lie within the diagonal of the point's cell; one unit more covers rounded ties.
    size = _size(F.col("level"), cell)
    around = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    search = (points.filter("level IS NOT NULL").withColumn("dx", around).withColumn("dy", around)
              .withColumn("cx", F.floor(F.col("px") / size) + F.col("dx")).withColumn("cy", F.floor(F.col("py") / size) + F.col("dy")))

    def gap(p, c):
        return F.greatest(F.col(c) * size - F.col(p), F.col(p) - (F.col(c) + 1) * size, F.lit(0.0))
    search = search.filter(F.hypot(gap("px", "cx"), gap("py", "cy")) <= size * 2 ** 0.5 + 1)
    columns = ("query", "group", "item", "px", "py", "x", "y")
    pairs = search.join(cells, ["group", "level", "cx", "cy"]).select(*columns).unionByName(
        points.filter("level IS NULL").join(items, "group").select(*columns))

    distance = F.round(F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py"))).cast("long")
    ranked = Window.partitionBy("query", "group").orderBy("distance", "item")
    return (pairs.groupBy("query", "group", "item").agg(F.min(distance).alias("distance"))
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k))
