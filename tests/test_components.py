from pyspark.sql import functions as F

from parcelspark.operators.components import connected_components


def test_long_chain_in_descending_order(spark):
    chain = spark.range(999).select((1000 - F.col("id")).alias("src"), (999 - F.col("id")).alias("dst"))
    found = connected_components(spark.range(1, 1003), chain).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [(1, 1000), (1001, 1), (1002, 1)]


def test_hub_with_many_neighbours(spark):
    star = spark.range(5000).select(F.lit(7000).cast("long").alias("src"), F.col("id").alias("dst"))
    found = connected_components(spark.range(7001), star).filter("id < 5000 OR id = 7000")
    assert [r[0] for r in found.select("component").distinct().collect()] == [0]
