"""Test the shuffle cost of finding adjacent city groups."""

from pyspark.sql.functions import col, lit, rand

from garoa.functions.geo import distance_km, geo_point
from garoa.spatial import linking
from tests.support import (
    count_shuffled_rows,
    collect_sorted_tuples,
    capture_parquet_writes,
)


def test_grid_cells_are_not_replicated_to_every_neighbour(spark, monkeypatch):
    random_point = geo_point(rand(1) * 12 - 6, (rand(2) * 12 + 354) % 360 - 180)
    cities_df = spark.range(400).select(
        col("id").alias("group"), random_point.alias("site")
    )
    cells_df = linking.with_cube(
        cities_df.withColumn("hour", lit(0)), 50
    ).dropDuplicates(["cube"])
    cells_df = cells_df.checkpoint()
    written_dfs = capture_parquet_writes(monkeypatch)

    sites_df = cells_df.select("group", "site")
    pairs_df = sites_df.toDF("one", "here").crossJoin(sites_df.toDF("other", "there"))
    expected = collect_sorted_tuples(
        pairs_df.filter(distance_km("here", "there") <= 50), "one", "other"
    )
    assert (
        collect_sorted_tuples(linking.find_adjacent_groups(cells_df, cells_df, 50))
        == expected
    )
    assert count_shuffled_rows(written_dfs[0]) < 10 * 400
