"""Match request and response streams to find polls with no successful response by the deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    min_by,
    timestamp_seconds,
    unix_seconds,
)

from garoa.functions.clock import date_of, seconds_between
from garoa.functions.limits import all_not_null
from garoa.operators.columns import union_by_name
from garoa.operators.groups import first_per_key
from garoa.sources.table import Layout, Warehouse, collect_date_partitions
from garoa.streaming.job import StreamJob

# Requests and successful responses. Only response rows have a response_id.
POLL_EVENTS = Layout(
    "poll_events",
    {
        "request_id": "bigint",
        "at": "timestamp",
        "response_id": "bigint",
        "attempt": "int",
    },
    dated_by="at",
)
DEADLINES = Layout(
    "request_deadlines",
    {
        "request_id": "bigint",
        "scheduled_at": "timestamp",
        "on_time": "boolean",
        "response_id": "bigint",
        "attempt": "int",
    },
    dated_by="scheduled_at",
)


def _match_requests_to_responses(events: DataFrame, deadline: timedelta) -> DataFrame:
    requests = events.filter(isnull("response_id")).selectExpr(
        "request_id", "at AS scheduled_at"
    )
    responses = events.filter(all_not_null("response_id"))
    deduplicated = first_per_key(responses, ["request_id", "at"], "response_id")
    is_on_time = seconds_between("scheduled_at", "at").between(
        0, deadline.total_seconds()
    )
    # Spark can split skewed partitions on the response side of an inner join, but not a left join.
    on_time_matches = requests.join(deduplicated, "request_id").filter(is_on_time)
    return (
        union_by_name([requests, on_time_matches])
        .groupBy("request_id", "scheduled_at")
        .agg(
            (count("at") > 0).alias("on_time"),
            min_by("response_id", "at").alias("response_id"),
            min_by("attempt", "at").alias("attempt"),
        )
    )


def request_deadlines(
    warehouse: Warehouse,
    requests: DataFrame,
    responses: DataFrame,
    deadline: timedelta = timedelta(minutes=15),
) -> StreamJob:
    """Build a job that records each request's first successful response within ``deadline``.

    Either side may arrive first. A request is recorded as missed until a matching response arrives.
    """
    events = warehouse.table(POLL_EVENTS)
    matches = warehouse.table(DEADLINES)
    deadline_seconds = deadline.total_seconds()

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        events.append(batch, batch_label)
        # Recompute matches for every request date that this batch could affect.
        start_date = date_of(timestamp_seconds(unix_seconds("at") - deadline_seconds))
        affected_dates = collect_date_partitions(batch, start_date, until=date_of("at"))
        event_dates = collect_date_partitions(
            batch, start_date, until=date_of("at") + deadline.days + 1
        )
        recomputed = _match_requests_to_responses(events.read(event_dates), deadline)
        matches.overwrite(
            DEADLINES.within(recomputed, affected_dates), affected_dates, batch_label
        )

    response_events = responses.filter(col("status_code") == 200).selectExpr(
        "request_id", "received_at AS at", "response_id", "attempt"
    )
    request_events = requests.selectExpr("request_id", "scheduled_at AS at")
    event_stream = response_events.unionByName(request_events, allowMissingColumns=True)
    return StreamJob(warehouse, "request_deadlines", event_stream, write_batch)
