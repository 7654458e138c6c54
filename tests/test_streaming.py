"""Tests for streaming job output after each micro-batch, including replayed batches."""

from datetime import timedelta
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from garoa.plans import extract
from garoa.plans.load import SILVER
from garoa.plans.sql import SILVER_OBSERVATIONS
from garoa.sources.dataset import TABLES
from garoa.sources.inbox import Inbox
from garoa.sources.table import Table
from garoa.streaming import alerts, boards, deadlines, episodes, ingest, queries
from tests.support import at, fail_next_write, make_df, collect_sorted_tuples

MIDNIGHT = at("2018-11-22")


def hour(offset):
    return MIDNIGHT + timedelta(hours=offset)


class StreamSource:
    """An inbox-backed streaming source for one table that tests can send rows to."""

    def __init__(self, warehouse, table):
        self.inbox = Inbox(warehouse.root / table, TABLES[table])
        self.stream = self.inbox.stream()
        self.numbers = count()

    def send(self, *rows):
        rows = make_df(self.stream.sparkSession, self.inbox.columns, rows)
        self.inbox.deliver(rows, f"delivery-{next(self.numbers)}")


@pytest.fixture
def payloads(warehouse):
    return StreamSource(warehouse, "raw_payloads")


def payload(payload_id, offset_hours, condition=None, **measurements):
    epoch_seconds = int(hour(offset_hours).timestamp())
    weather = [{"main": condition}]
    return {
        "payload_id": payload_id,
        "id": 1,
        "dt": epoch_seconds,
        "main": measurements,
        "weather": weather,
    }


@pytest.fixture
def run_twice(monkeypatch):
    """Return a helper that fails a job right after a table write, then reruns it to replay the batch."""

    def run_with_replay(job, layout):
        fail_next_write(monkeypatch, layout.name, after_writing=True)
        with pytest.raises(StreamingQueryException, match="made-up"):
            job.run_once()
        job.run_once()

    return run_with_replay


def test_silver_ids_increase_across_batches_and_replay_is_idempotent(
    warehouse, payloads, run_twice
):
    job = ingest.ingest_silver(warehouse, payloads.stream)
    for payload_id in range(3):
        payloads.send(payload(payload_id, -30 * payload_id))
        run_twice(job, SILVER)
    ids = [
        row[1]
        for row in collect_sorted_tuples(
            warehouse.read(SILVER.name), "payload_id", "id"
        )
    ]
    assert len(ids) == 3 and all(
        prev_id < next_id for prev_id, next_id in pairwise(ids)
    )


def test_started_job_keeps_processing_new_batches(warehouse, payloads):
    query = ingest.ingest_silver(warehouse, payloads.stream).start(
        every="100 milliseconds"
    )
    try:
        for payload_id in (1, 2):
            payloads.send(payload(payload_id, 0))
            query.processAllAvailable()
            assert warehouse.read(SILVER.name).count() == payload_id
    finally:
        query.stop()


def test_duplicate_responses_are_routed_once(warehouse, run_twice):
    responses = StreamSource(warehouse, "api_responses")
    job = ingest.route_responses(warehouse, responses.stream)
    valid_response = {
        "response_id": 1,
        "received_at": hour(0),
        "status_code": 200,
        "body": '{"dt": 1}',
    }
    invalid_response = {"response_id": 2, "received_at": hour(0)}
    for _ in range(2):
        responses.send(valid_response, invalid_response, valid_response)
        run_twice(job, extract.RESPONSES)
    assert collect_sorted_tuples(
        extract.read_routed_responses(warehouse), "verdict"
    ) == [("accepted",), ("http_status",)]


def test_deduplication_drops_duplicates_and_keeps_revisions(
    warehouse, payloads, run_twice
):
    job = ingest.deduplicate_readings(warehouse, payloads.stream)
    payloads.send(payload(1, 0), payload(2, 0))
    job.run_once()
    assert warehouse.read(ingest.DISTINCT_READINGS.name).count() == 1
    payloads.send(payload(3, 0), payload(4, 0, pressure=1000))
    run_twice(job, ingest.DISTINCT_READINGS)
    assert collect_sorted_tuples(
        warehouse.read(ingest.DISTINCT_READINGS.name), "pressure"
    ) == [(1000,), (None,)]


def test_late_reading_is_counted_without_replacing_current_conditions(
    spark, warehouse, payloads, run_twice
):
    cities_df = make_df(spark, TABLES["cities"], [{"city_id": 1, "altitude": 700}])
    job = boards.current_conditions(warehouse, payloads.stream, cities_df)
    for payload_id, offset_hours in enumerate([5, -900], 1):
        payloads.send(payload(payload_id, offset_hours, temp=float(offset_hours)))
        run_twice(job, boards.CURRENT_CONDITIONS)
        conditions_df = warehouse.read(boards.CURRENT_CONDITIONS.name)
        assert collect_sorted_tuples(
            conditions_df, "altitude", "temperatura", "payloads"
        ) == [(700, 5.0, payload_id)]


def test_late_reading_updates_old_windows(warehouse, payloads, run_twice):
    job = boards.sliding_weather(warehouse, payloads.stream)
    payloads.send(payload(1, 0, temp=10.0), payload(2, 900, temp=0.0))
    job.run_once()
    payloads.send(payload(3, 18, temp=20.0))
    run_twice(job, boards.SLIDING_WINDOWS)
    windows = collect_sorted_tuples(
        warehouse.read(boards.SLIDING_WINDOWS.name),
        "window_start",
        "readings",
        "temp_mean",
    )
    assert len(windows) == 11
    assert windows[2:5] == [(hour(-6), 1, 10.0), (hour(0), 2, 15.0), (hour(6), 1, 20.0)]
    assert "state" not in (warehouse.root / "streams/sliding_weather").children()
    rewritten_partitions = warehouse.table(boards.SLIDING_WINDOWS).periods(
        written_by="sliding_weather-1"
    )
    assert rewritten_partitions == {"2018-11-22"}


def test_late_readings_correct_and_retract_alert_weeks_later(
    warehouse, payloads, run_twice
):
    job = alerts.pressure_alerts(warehouse, payloads.stream)

    def send_and_collect_alerts(*rows):
        payloads.send(*rows)
        run_twice(job, alerts.PRESSURES)
        return collect_sorted_tuples(
            warehouse.read(alerts.ALERTS.name), "coletado_em", "previous_at", "variacao"
        )

    first_batch = [payload(5, 0, pressure=1010), payload(6, 900, pressure=1006)]
    assert send_and_collect_alerts(*first_batch) == [(hour(900), hour(0), -4)]
    assert send_and_collect_alerts(payload(7, 300, pressure=1009)) == [
        (hour(900), hour(300), -3)
    ]
    assert send_and_collect_alerts(payload(1, 300, pressure=1008)) == []


def test_alert_looks_back_months_without_scanning_old_daily_partitions(
    warehouse, payloads, monkeypatch
):
    job = alerts.pressure_alerts(warehouse, payloads.stream)
    payloads.send(payload(1, -1500, pressure=1000), payload(2, -1400, pressure=1010))
    job.run_once()

    original_scan = Table._scan
    scanned_partitions = set()

    def scan_spy(table, folders):
        scanned_partitions.update(
            (table.layout.name, folder.partition("=")[2]) for folder in folders
        )
        return original_scan(table, folders)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    payloads.send(payload(3, 0, pressure=1004))
    job.run_once()
    old_partitions = {
        (table_name, day) for table_name, day in scanned_partitions if day < "2018-11"
    }
    assert old_partitions == {(alerts.MONTHLY_LAST_READINGS.name, "2018-09-01")}
    alerts_df = warehouse.read(alerts.ALERTS.name)
    assert collect_sorted_tuples(
        alerts_df, "coletado_em", "previous_at", "variacao"
    ) == [(hour(0), hour(-1400), -6)]


def test_late_reading_merges_two_rain_episodes(warehouse, payloads, run_twice):
    job = episodes.rain_sessions(warehouse, payloads.stream)
    payloads.send(
        payload(1, -99, "Rain"), payload(2, -1, "Rain"), payload(3, 3, "Thunderstorm")
    )
    job.run_once()
    assert warehouse.read(episodes.EPISODES.name).count() == 3
    payloads.send(payload(4, 1, "Drizzle"), payload(5, 2, "Clear"))
    run_twice(job, episodes.EPISODES)
    assert collect_sorted_tuples(warehouse.read(episodes.EPISODES.name)) == [
        (1, hour(-99), hour(-99), 1, False),
        (1, hour(-1), hour(3), 3, True),
    ]


def test_requests_and_responses_match_in_either_order_across_midnight(
    warehouse, run_twice
):
    requests = StreamSource(warehouse, "api_requests")
    responses = StreamSource(warehouse, "api_responses")
    job = deadlines.request_deadlines(warehouse, requests.stream, responses.stream)

    def make_response(request_id):
        success_fields = {"received_at": hour(0.1), "status_code": 200}
        return {"response_id": request_id, "request_id": request_id, **success_fields}

    def collect_outcomes():
        return collect_sorted_tuples(
            warehouse.read(deadlines.DEADLINES.name), "request_id", "on_time"
        )

    responses.send(make_response(1))
    job.run_once()
    requests.send(
        *(
            {"request_id": request_id, "scheduled_at": hour(-0.1)}
            for request_id in (1, 2)
        )
    )
    job.run_once()
    assert collect_outcomes() == [(1, True), (2, False)]
    responses.send(make_response(2))
    run_twice(job, deadlines.POLL_EVENTS)
    assert collect_outcomes() == [(1, True), (2, True)]
