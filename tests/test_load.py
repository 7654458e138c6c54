import pytest
from pyspark.sql.functions import lit

from garoa.plans import load
from tests.support import at, make_observations_df, collect_sorted_tuples

NOON = at("2018-11-19 12:00")
EVENING = at("2018-11-19 20:00")


def make_staged_df(spark, *rows):
    return (
        make_observations_df(spark, rows)
        .withColumnRenamed("id", "stage_id")
        .drop("carregado_em")
    )


def test_load_stage_assigns_sequential_ids_and_is_idempotent(spark, warehouse):
    silver = warehouse.table(load.SILVER)
    staged_df = make_staged_df(
        spark, {"coletado_em": EVENING}, {"coletado_em": NOON}, {}
    )
    assert [
        load.load_stage(silver, staged_df, "stage_id", label) for label in "aab"
    ] == [3, 3, 6]
    timestamps = [EVENING, NOON, None] * 2
    assert collect_sorted_tuples(silver.read(), "id", "coletado_em") == list(
        enumerate(timestamps, 1)
    )


def test_load_stage_rejects_unknown_column(spark, warehouse):
    silver = warehouse.table(load.SILVER)
    with pytest.raises(ValueError, match="uv"):
        load.load_stage(
            silver, make_staged_df(spark, {}).withColumn("uv", lit(9)), "stage_id", "a"
        )
    assert silver.is_empty()


def test_first_readings_are_preserved_across_repeated_loads(spark, warehouse):
    table = warehouse.table(load.FIRST_READINGS)
    staged_df = make_staged_df(
        spark, {"coletado_em": NOON}, {"coletado_em": NOON, "pressure": 1000}
    )
    for source in ("first", "second"):
        load.load_first_readings(table, staged_df, source, "stage_id")
    assert collect_sorted_tuples(table.read(), "source", "source_id", "pressure") == [
        ("first", 1, None)
    ]


def test_current_conditions_ignore_late_readings(spark, warehouse):
    table = warehouse.table(load.CURRENT_CONDITIONS)

    def merge(timestamp, pressure):
        staged_df = make_staged_df(
            spark, {"coletado_em": timestamp, "pressure": pressure}
        )
        return collect_sorted_tuples(
            load.merge_current_conditions(table, staged_df, "stage_id"),
            "action",
            "pressure",
        )

    assert merge(EVENING, 1000) == [("inserted", 1000)]
    assert merge(NOON, 1001) == [("stale", 1000)]
    assert merge(EVENING, None) == merge(EVENING, None) == [("updated", None)]


def test_deduplicate_history_is_idempotent(spark):
    deduplicated_df = load.deduplicate_history(
        make_observations_df(spark, [{}, {"humidity": 1}, {}])
    )
    assert collect_sorted_tuples(deduplicated_df, "id", "copies") == [(1, 2), (2, 1)]
    assert collect_sorted_tuples(
        load.deduplicate_history(deduplicated_df)
    ) == collect_sorted_tuples(deduplicated_df)
