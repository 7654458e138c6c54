from garoa.plans import gold
from garoa.quality import audit, names, payloads, readings
from garoa.sources.dataset import TABLES
from tests.support import at, make_df, make_observations_df, collect_sorted_tuples

NOON = at("2018-11-01 12:00")
ON_TIME_TIMESTAMPS = {"coletado_em": NOON, "carregado_em": NOON}


def test_each_reading_is_stored_once_as_clean_or_quarantined(spark, warehouse):
    rows = [
        ON_TIME_TIMESTAMPS,
        {**ON_TIME_TIMESTAMPS, "humidity": 95},
        {**ON_TIME_TIMESTAMPS, "pressure": 0, "city_nome": " "},
    ]
    for _ in range(2):
        quarantined_df = readings.split_by_range(
            warehouse, make_observations_df(spark, rows), limits={"humidity": (0, 90)}
        )
    assert collect_sorted_tuples(
        warehouse.read(readings.CLEAN_TABLE)
    ) == collect_sorted_tuples(make_observations_df(spark, rows[:1]))
    assert collect_sorted_tuples(quarantined_df.select("id", "broken_rules.rule")) == [
        (2, ["humidity"]),
        (3, ["missing_city", "pressure"]),
    ]


def test_names_use_unicode_case_folding_and_preserve_accents_and_tabs(spark):
    spellings = ["ΟΔΟΣ", "οδος", "Zé", "ZÉ ", "Ze", "Zé\t"]
    conflicts_df = names.find_name_conflicts(
        make_observations_df(spark, [{"city_nome": s} for s in spellings])
    )
    assert collect_sorted_tuples(conflicts_df, "name_key", "spellings") == [
        ("zé", 2),
        ("οδος", 2),
    ]


def test_schema_drift_handles_ambiguous_json_keys(spark):
    # Synthetic response bodies with deliberately ambiguous keys.
    bodies = [
        '{"a": 1, "b": 2}',
        '{"a: BIGINT, b": 2}',
        '{"a": "x", "a": 1}',
        '{"\\ud800": []}',
    ]
    rows = [
        {
            "response_id": response_id,
            "received_at": NOON,
            "status_code": 200,
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    drift_df = payloads.detect_schema_drift(
        make_df(spark, TABLES["api_responses"], rows)
    )
    assert collect_sorted_tuples(drift_df, "field", "json_type", "responses") == [
        ("?", "array", 1),
        ("a", "number", 2),
        ("a: BIGINT, b", "number", 1),
        ("b", "number", 1),
    ]


def test_audit_finds_stale_missing_and_orphaned_rows(spark, warehouse):
    def make_history_df(temperatures):
        by_timestamp = {
            at(f"2018-11-0{day}"): value for day, value in temperatures.items()
        }
        return make_observations_df(
            spark,
            [{"coletado_em": t, "temperatura": v} for t, v in by_timestamp.items()],
        )

    gold.refresh(warehouse, make_history_df({1: None, 2: 20.0, 3: 20.0, 4: 20.0}))
    audit_rows = collect_sorted_tuples(
        audit.audit_gold(
            warehouse, make_history_df({1: None, 2: 20.0, 3: None, 5: 20.0})
        )
    )
    assert (gold.DAILY_TEMPERATURE.name, 2, 1, 1, 1) in audit_rows
