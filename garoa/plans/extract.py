"""Extract task: call the API, validate responses, land the valid ones and quarantine the rest."""

from datetime import datetime, timedelta
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    from_json,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from garoa.functions.clock import HOUR
from garoa.functions.json_values import (
    STRICT_JSON_OPTIONS,
    is_empty_json,
    is_json,
    is_json_object,
)
from garoa.operators.numbering import number_rows
from garoa.schemas import PAYLOAD_SCHEMA, to_ddl
from garoa.session import checkpoint_reliably, run_concurrently
from garoa.sources.dataset import TABLES
from garoa.sources.keyed import filter_new_keys
from garoa.sources.landing import Landing
from garoa.sources.service import ANSWER, WeatherService
from garoa.sources.table import Layout, Warehouse

# Retry policy for API calls and tasks.
MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)

# Batches spanning at most this many days are written without a shuffle, one file per task and day.
_FEW_DAYS_THRESHOLD = 7

ACCEPTED = "accepted"
MALFORMED = "malformed"

_REQUEST_SCHEMA = TABLES["api_requests"]
_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "received_at": "timestamp",
    "status_code": "int",
    "body": "string",
}

ATTEMPTS = Layout(
    "fetch_attempts",
    {**_REQUEST_SCHEMA, "attempt": "int", **ANSWER, "answered": "boolean"},
    keys=("request_id", "attempt"),
    dated_by="scheduled_at",
)
RESPONSES = Layout(
    "checked_responses",
    {**_RESPONSE_SCHEMA, "verdict": "string"},
    keys=("response_id",),
    dated_by="received_at",
)
QUARANTINE = Layout(
    "response_quarantine",
    {**_RESPONSE_SCHEMA, "reason": "string"},
    dated_by="received_at",
)


def get_landing(warehouse: Warehouse) -> Landing:
    return Landing(warehouse.root / "landing")


def plan_requests(
    locations: DataFrame, run_hour: datetime, units: str = "metric", lang: str = "pt_br"
) -> DataFrame:
    """Build one request per distinct location ``q``, such as "Vila Nova,BR", for ``run_hour``.

    Request ids are deterministic for the same locations and hour, and increase with the hour.
    """
    epoch_hour = int(run_hour.timestamp()) // HOUR
    distinct_locations = locations.select("q", xxhash64("q").alias("lot")).distinct()
    return number_rows(
        distinct_locations, ["lot", "q"], "request_id", start=epoch_hour << 32
    ).select(
        "request_id",
        timestamp_seconds(lit(epoch_hour * HOUR)).alias("scheduled_at"),
        "q",
        lit(units).alias("units"),
        lit(lang).alias("lang"),
    )


def fetch(
    warehouse: Warehouse,
    requests: DataFrame,
    service: WeatherService,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Send each request to the service and return its final attempt.

    An attempt is ``answered`` if it returns any status code and valid JSON; otherwise it is retried.
    Each retry round waits once on the driver, so no task sleeps. Attempts are persisted before use,
    so neither a downstream job nor a rerun resends a completed one. If no requests are pending,
    nothing is written.
    """
    attempts = warehouse.table(ATTEMPTS)
    periods = ATTEMPTS.periods_of(requests)
    max_attempts = MAX_RETRIES + 1

    def read_attempts() -> DataFrame:
        return attempts.read(periods).join(requests, "request_id", "left_semi")

    pending = requests
    for attempt in range(1, max_attempts + 1):
        calls = filter_new_keys(
            attempts,
            pending.select(*_REQUEST_SCHEMA, lit(attempt).alias("attempt")),
            periods,
        )
        if not attempts.periods().isdisjoint(periods):
            calls = checkpoint_reliably(calls)
        if not calls.isEmpty():
            if attempt > 1 and retry_delay:
                sleep(retry_delay.total_seconds())
            # A literal attempt number lets a recorded service prune other attempts from its log.
            responses = service.answer(calls.withColumn("attempt", lit(attempt)))
            is_answered = isnotnull("status_code") & is_json("body")
            results = responses.withColumn("answered", is_answered)
            attempts.append(results, arranged=len(periods) <= _FEW_DAYS_THRESHOLD)
        pending = read_attempts().filter((col("attempt") == attempt) & ~col("answered"))
    return read_attempts().filter(col("answered") | (col("attempt") == max_attempts))


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add ``payload`` (the parsed body) and ``verdict`` (``accepted`` or a rejection reason).

    The reasons are ``http_status`` for any status other than 200, ``empty`` for an empty JSON
    value, ``malformed`` for anything else that is not a single JSON object matching the schema,
    and ``missing_dt`` for a payload without a timestamp.
    """
    parsed = from_json(
        "body",
        to_ddl({**PAYLOAD_SCHEMA, "_mistyped": "string"}),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_mistyped"},
    )
    verdict = (
        when(~col("status_code").eqNullSafe(200), "http_status")
        .when(is_empty_json("body"), "empty")
        .when(isnotnull("payload._mistyped") | ~is_json_object("body"), MALFORMED)
        .when(isnull("payload.dt"), "missing_dt")
        .otherwise(ACCEPTED)
    )
    # Explode to parse once: Spark would inline a plain projection into each filter and field using it.
    return responses.withColumn("payload", explode_outer(array(parsed))).withColumns(
        {"verdict": verdict, "payload": col("payload").dropFields("_mistyped")}
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once response log by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def validate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add ``payload`` and ``verdict``."""
    return with_verdict(deduplicate_responses(responses))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the responses with a valid payload."""
    return validated.filter(col("verdict") == ACCEPTED)


def to_landing_documents(validated: DataFrame) -> DataFrame:
    """Return the accepted responses in the schema that ``Landing.deliver`` expects."""
    return filter_accepted(validated).selectExpr(
        "response_id AS payload_id", "received_at AS landed_at", "body"
    )


def to_quarantine_records(validated: DataFrame) -> DataFrame:
    """Return the rejected responses in the quarantine table's schema."""
    rejected = validated.filter(col("verdict") != ACCEPTED)
    return rejected.select(*_RESPONSE_SCHEMA, col("verdict").alias("reason"))


def route(warehouse: Warehouse, responses: DataFrame, batch_label: str) -> None:
    """Route each new response to the landing directory or the quarantine table.

    Verdicts are persisted first, in a single write, and both outputs are derived from it. Each
    response is therefore parsed and processed once, and an interrupted call completes on rerun.
    """
    response_table = warehouse.table(RESPONSES)
    quarantine = warehouse.table(QUARANTINE)
    if not response_table.has(batch_label):
        periods = RESPONSES.periods_of(responses)
        new_responses = filter_new_keys(
            response_table,
            deduplicate_responses(responses.select(*_RESPONSE_SCHEMA)),
            periods,
        )
        validated = with_verdict(new_responses).drop("payload")
        response_table.append(
            validated, batch_label, arranged=len(periods) <= _FEW_DAYS_THRESHOLD
        )
    batch = response_table.written_by(batch_label)
    run_concurrently(
        warehouse.spark,
        lambda: get_landing(warehouse).deliver(
            to_landing_documents(batch), batch_label
        ),
        lambda: quarantine.append(to_quarantine_records(batch), batch_label),
    )


def read_routed_responses(warehouse: Warehouse) -> DataFrame:
    """Union both outputs of ``route``, including the payload fields of the landed responses."""
    landed = get_landing(warehouse).read().withColumn("verdict", lit(ACCEPTED))
    landed = landed.withColumnsRenamed(
        {"payload_id": "response_id", "landed_at": "received_at"}
    )
    rejected = warehouse.table(QUARANTINE).read().withColumnRenamed("reason", "verdict")
    return landed.unionByName(rejected, allowMissingColumns=True)
