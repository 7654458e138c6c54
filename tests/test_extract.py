import json
from datetime import timedelta
from pathlib import Path

import pytest

from garoa.plans import extract, recovery
from garoa.plans.load import SILVER
from garoa.plans.transform import stage_delivery, to_readings
from garoa.sources.dataset import TABLES
from garoa.sources.documents import upsert_latest_documents, read_documents
from garoa.sources.location import Location
from tests.support import (
    at,
    fail_next_write,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

NOON = at("2018-11-25 12:00")

# Dummy API key for tests.
API_KEY = "k3y+made/up"


def requests(spark, *locations):
    rows = [
        {
            "request_id": request_id,
            "scheduled_at": NOON,
            "q": location,
            "units": "metric",
        }
        for request_id, location in enumerate(locations)
    ]
    return make_df(spark, TABLES["api_requests"], rows)


def responses(spark, *bodies):
    rows = [
        {
            "response_id": response_id,
            "received_at": NOON,
            "status_code": 200,
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    return make_df(spark, TABLES["api_responses"], rows)


@pytest.fixture
def calls(tmp_path):
    """Return the path of the call log, which has one line per call to ``flaky_service``."""
    return tmp_path / "calls"


def test_classifies_response_bodies(spark):
    # Synthetic response bodies, deliberately malformed or unusual.
    expected = {
        '\n{"dt": 1, "rain": {"1h": 1}, "name": [1]}': "accepted",
        '{"dt": 1, "main": {"temp": 18}, "wind": null}': "accepted",
        '{"dt": 2, "dt": 1}': "accepted",
        '{"dt": 1, "_mistyped": "x"}': "accepted",
        '{"DT": 1}': "missing_dt",
        " [ ] ": "empty",
        "-0.0e5": "empty",
        '" "': "malformed",
        '{"dt": 1},"x":2': "malformed",
        '{"dt": 1, "cod": ""}': "malformed",
        '{"dt": 1, "wind": ""}': "malformed",
        '{"dt": 1, "wind": []}': "malformed",
        '{"dt": 1, "main": {"temp": "NaN"}}': "malformed",
        '{"dt": 1, "main": {"pressure": 1013.0}}': "malformed",
        '{"dt": 1, "weather": [{"id": 1}, [], {"id": 2}]}': "malformed",
        '{"dt": 9223372036854775808}': "malformed",
    }
    validated_df = extract.with_verdict(responses(spark, *expected))
    assert dict(collect_sorted_tuples(validated_df, "body", "verdict")) == expected


def test_routes_each_response_exactly_once_after_write_failure(
    spark, warehouse, monkeypatch
):
    bodies = ['{\r\n "dt": 1,\n "uv": "alto\\n"}', "<html>", '{"dt": 2}']
    fail_next_write(monkeypatch, extract.QUARANTINE.name)
    with pytest.raises(OSError, match="made-up"):
        extract.route(warehouse, responses(spark, *bodies[:2]), "first")
    extract.route(warehouse, responses(spark, *bodies[:2]), "first")
    extract.route(warehouse, responses(spark, *bodies), "second")

    files = Path(extract.get_landing(warehouse).location.path).glob("*/part-*")
    landed_payloads = [
        json.loads(line)["payload"] for file in sorted(files) for line in file.open()
    ]
    assert landed_payloads == [{"dt": 1, "uv": "alto\n"}, {"dt": 2}]
    quarantine_df = warehouse.read(extract.QUARANTINE.name)
    assert collect_sorted_tuples(quarantine_df, "response_id", "reason", "body") == [
        (1, "malformed", "<html>")
    ]


def test_each_delivery_overwrites_staging_table(spark, warehouse):
    landing = extract.get_landing(warehouse)
    with pytest.raises(FileNotFoundError, match="Landing folder"):
        stage_delivery(warehouse, landing)
    for count, delivery in enumerate(["first", "second"], 1):
        extract.route(warehouse, responses(spark, *['{"dt": 1}'] * count), delivery)
        staging_table = stage_delivery(warehouse, landing, delivery)
        assert collect_sorted_tuples(staging_table.read(), "payload_id") == [
            (count - 1,)
        ]


def test_upsert_replaces_document_only_with_newer_payload(spark, tmp_path):
    def make_payload_df(payload_id, minutes, name):
        row = {
            "payload_id": payload_id,
            "landed_at": NOON + timedelta(minutes=minutes),
            "name": name,
        }
        return make_df(spark, TABLES["raw_payloads"], [{**row, "id": 7}, row])

    path = tmp_path / "últimas 100%"
    location = Location(spark, path)
    with pytest.raises(FileNotFoundError, match="Document folder"):
        read_documents(location)
    payload_dfs = [
        make_payload_df(1, 0, "first"),
        make_payload_df(2, 9, 'São "Zé"\n'),
        make_payload_df(3, 5, "late"),
    ]
    assert [upsert_latest_documents(df, location) for df in payload_dfs] == [1, 1, 0]
    assert [file.name for file in path.iterdir()] == ["7.json"]
    assert '\n    "name": "São \\"Zé\\"\\n",\n' in (path / "7.json").read_text()
    assert collect_sorted_tuples(read_documents(location), "id", "name") == [
        (7, 'São "Zé"\n')
    ]


def test_converts_multiline_json_document_to_reading(spark, tmp_path):
    document = {
        "weather": [{"id": 803, "description": "nublado", "icon": "04n"}, {"id": 701}],
        "main": {"temp": 18},
        "wind": {"speed": 2.5},
        "clouds": {"all": 75},
        "dt": 1773885600,
        "cod": 200,
    }
    (tmp_path / "now.json").write_text(json.dumps(document, indent=4))
    (reading,) = collect_dicts(
        to_readings(read_documents(Location(spark, tmp_path / "now.json")))
    )
    assert len(reading) == 31
    assert {name: value for name, value in reading.items() if value is not None} == {
        "weather_id": 803,
        "weather_description": "nublado",
        "coletado_em": at("2026-03-19 02:00"),
        "temperatura": 18.0,
        "vento_velocidade": 2.5,
        "nuvens_cobertura": 75,
        "condicao_nuvens": "nublado",
        "http_status": 200,
        "status_descricao": "sucesso",
    }


@pytest.mark.parametrize("stop_at", [SILVER.name, extract.QUARANTINE.name])
def test_quarantine_replay_recovers_each_reading_exactly_once(
    spark, warehouse, monkeypatch, stop_at
):
    # Synthetic response bodies with type mismatches.
    bodies = [
        '{"dt": "60", "weather": [{"id": "500", "main": "Rain"}]}',
        '{"dt": "x"}',
        "<html>",
    ]
    extract.route(warehouse, responses(spark, *bodies), "first")
    fail_next_write(monkeypatch, stop_at)
    with pytest.raises(OSError, match="made-up"):
        recovery.replay_quarantine(warehouse)
    extract.route(warehouse, responses(spark, *bodies, '{"dt": 120.0}'), "second")
    for _ in range(2):
        recovery.replay_quarantine(warehouse)

    assert collect_sorted_tuples(
        warehouse.read(SILVER.name), "coletado_em", "weather_id", "weather_main"
    ) == [
        (at("1970-01-01 00:01"), 500, "Rain"),
        (at("1970-01-01 00:02"), None, None),
    ]
    assert collect_sorted_tuples(
        warehouse.read(extract.QUARANTINE.name), "response_id"
    ) == [(1,), (2,)]
