"""Recover data that the fixed payload schema excludes from silver: mistyped and new fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, isnotnull
from pyspark.sql.types import StructType

from garoa.functions.json_values import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    json_number,
    try_cast_variant,
    get_variant_field,
)
from garoa.plans import extract
from garoa.plans.load import SILVER, get_silver_table
from garoa.plans.transform import to_readings
from garoa.schemas import LABELLED_READING_SCHEMA, PAYLOAD_SCHEMA, to_ddl
from garoa.session import checkpoint_reliably
from garoa.sources.keyed import insert_if_absent
from garoa.sources.table import Layout, Warehouse

PRECIPITATION = {"rain_1h": "double", "snow_1h": "double"}

RECOVERED = Layout(
    "recovered_readings",
    {"response_id": "bigint", **LABELLED_READING_SCHEMA},
    keys=("response_id",),
)


def _fields_as_variants(*names: str) -> Column:
    return from_json(
        "body", to_ddl(dict.fromkeys(names, "variant")), STRICT_JSON_OPTIONS
    )


def reparse_leniently(quarantine: DataFrame) -> DataFrame:
    """Reparse JSON object bodies quarantined for type mismatches, using lenient casts.

    Returns one reading per body, with ``recovered`` set to true if it has a timestamp.
    """
    mistyped = quarantine.filter(
        (col("reason") == extract.MALFORMED) & is_json_object("body")
    )
    fields = [
        try_cast_variant(col("fields")[field.name], field.dataType).alias(field.name)
        for field in StructType.fromDDL(to_ddl(PAYLOAD_SCHEMA))
    ]
    payloads = mistyped.withColumn(
        "fields", _fields_as_variants(*PAYLOAD_SCHEMA)
    ).select("response_id", "received_at", *fields)
    return to_readings(payloads).withColumn("recovered", isnotnull("coletado_em"))


def replay_quarantine(
    warehouse: Warehouse, silver_name: str = SILVER.name
) -> DataFrame:
    """Move recoverable readings from quarantine to silver and return all reparsed rows.

    Silver has no natural key, so recovered readings are first inserted into a separate table keyed
    by response id. Retrying after a failure at any of the three writes creates no duplicates.
    """
    quarantine = warehouse.table(extract.QUARANTINE)
    silver = get_silver_table(warehouse, silver_name)
    recovered_table = warehouse.table(RECOVERED)
    reparsed = checkpoint_reliably(reparse_leniently(quarantine.read()))
    recovered = reparsed.filter("recovered")
    periods = quarantine.layout.periods_of(recovered)
    if periods:
        replay_label = f"replay-{quarantine.latest().number}"
        insert_if_absent(
            recovered_table, recovered.select(*RECOVERED.columns), label=replay_label
        )
        for label in sorted(recovered_table.labels() - silver.labels()):
            silver.append(recovered_table.written_by(label).drop("response_id"), label)
        remaining = quarantine.read(periods).join(recovered, "response_id", "left_anti")
        quarantine.overwrite(remaining, periods)
    return reparsed


def readings_with_precipitation(
    responses: DataFrame, spans: Sequence[str] = ("1h",)
) -> DataFrame:
    """Return one reading per accepted response, with rain and snow in mm for each of ``spans``."""
    accepted = extract.filter_accepted(extract.validate_responses(responses))
    amount_cols = [
        json_number(get_variant_field(f"fields.{kind}", span)).alias(f"{kind}_{span}")
        for span in spans
        for kind in ("rain", "snow")
    ]
    parsed = accepted.withColumn("fields", _fields_as_variants("rain", "snow"))
    return to_readings(parsed.select("response_id", *amount_cols, "payload.*"))
