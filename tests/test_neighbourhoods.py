"""Tests for summing values within a radius."""

import pytest
from pyspark.sql.functions import col, lit

from garoa.functions.geo import geo_point
from garoa.operators import neighbourhoods
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("rows_per_shard", [5, 1000])
def test_sum_within_radius_skips_cells_without_nearby_values(
    spark, monkeypatch, rows_per_shard
):
    call_count = spark.sparkContext.accumulator(0)
    original_in_reach = neighbourhoods._in_reach

    def count_calls(*args):
        call_count.add(1)
        return original_in_reach(*args)

    monkeypatch.setattr(neighbourhoods, "_in_reach", count_calls)
    # A ring of sites around the equator, 33 km apart.
    sites_df = spark.range(1200).withColumn(
        "site", geo_point(lit(0.0), col("id") * 0.3 - 180)
    )
    values_df = sites_df.filter("id IN (0, 2, 700)").selectExpr(
        "site", "id > 9 AS day", "id + 1 AS x"
    )
    sums_df = neighbourhoods.sum_within_radius(
        sites_df, values_df, 50.0, "day", 2, rows_per_shard
    )
    expected_first_day = [
        (0, False, 1),
        (1, False, 4),
        (2, False, 3),
        (3, False, 3),
        (1199, False, 1),
    ]
    assert collect_sorted_tuples(sums_df) == sorted(
        expected_first_day + [(n, True, 701) for n in (699, 700, 701)]
    )
    assert 0 < call_count.value < 20
