"""Checks that compare actual API payloads with the expected payload schema."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_except,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    schema_of_variant,
    try_parse_json,
    udf,
    when,
)
from pyspark.sql.types import StructType

from garoa.functions.json_values import is_json_object
from garoa.functions.limits import all_not_null
from garoa.functions.numeric import percent
from garoa.operators.columns import flattened_column_names
from garoa.operators.groups import group_total
from garoa.plans.extract import deduplicate_responses
from garoa.schemas import PAYLOAD_SCHEMA, to_ddl

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}


def _iter_field_types(document: dict) -> Iterator[tuple[str, str]]:
    stack = list(document.items())
    while stack:
        name, value = stack.pop()
        if isinstance(value, dict):
            stack.extend((f"{name}.{key}", child) for key, child in value.items())
        else:
            yield name, _JSON_TYPES[type(value)]


def _extract_field_types(body: str) -> list[tuple[str, str]]:
    fields = _iter_field_types(json.loads(body, parse_int=float))
    # JSON can encode unpaired surrogates, which are not valid in a Spark string.
    return list(
        {
            (name.encode(errors="replace").decode(), json_type)
            for name, json_type in fields
        }
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count successful responses per flattened field and JSON type, with first and last seen times.

    ``known`` indicates whether the field is in the payload schema. Bodies are first grouped by
    inferred schema. There are few distinct schemas, and the Python UDF flattens one sample of each.
    """
    successful_df = deduplicate_responses(responses.filter(col("status_code") == 200))
    # An object with duplicate keys cannot be parsed as a variant, so group it by its raw body.
    schema_key = coalesce(schema_of_variant(try_parse_json("body")), "body")
    schemas_df = (
        successful_df.filter(is_json_object("body"))
        .groupBy(schema_key)
        .agg(
            any_value("body").alias("example"),
            count("*").alias("responses"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    field_types_udf = udf(
        _extract_field_types,
        "array<struct<field:string,json_type:string>>",
        useArrow=True,
    )
    return (
        schemas_df.select("*", inline(field_types_udf("example")))
        .groupBy("field", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "known",
            col("field").isin(
                flattened_column_names(StructType.fromDDL(to_ddl(PAYLOAD_SCHEMA)))
            ),
        )
    )


def count_secondary_conditions(payloads: DataFrame) -> DataFrame:
    """Count secondary conditions, which are not stored, per country and primary condition."""
    primary = get("weather.main", 0)
    secondary = array_except("weather.main", array(primary, lit(None)))
    # Add a null sentinel per payload to compute pair counts and payload totals in a single pass.
    with_sentinel = array_append(secondary, lit(None).cast("string"))
    group_keys = ["pais", "leading_condition"]
    counts_df = (
        payloads.filter(primary.isNotNull())
        .select(
            col("sys.country").alias("pais"),
            primary.alias("leading_condition"),
            explode(with_sentinel).alias("secondary_condition"),
        )
        .groupBy(*group_keys, "secondary_condition")
        .agg(count("*").alias("payloads"))
    )
    sentinel_count = when(isnull("secondary_condition"), col("payloads"))
    return (
        counts_df.withColumn(
            "leading_payloads", group_total(sentinel_count, group_keys)
        )
        .withColumn("percentual", percent("payloads", "leading_payloads"))
        .filter(all_not_null("secondary_condition"))
    )
