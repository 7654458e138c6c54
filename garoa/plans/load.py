"""Load task and alternative write strategies: insert-if-absent, upsert and compaction."""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, min_by, when

from garoa.functions.limits import all_not_null
from garoa.operators.columns import validate_columns, conform_to_schema
from garoa.operators.groups import first_per_key, last_per_key
from garoa.operators.numbering import number_rows
from garoa.schemas import LABELLED_READING_SCHEMA, READING_SCHEMA
from garoa.sources.keyed import insert_if_absent, upsert
from garoa.sources.table import Layout, Table, Warehouse

log = logging.getLogger(__name__)

# Lineage columns: the source name and the row's id in that source.
LINEAGE = {"source": "string", "source_id": "bigint"}

SILVER = Layout(
    "silver",
    {"id": "bigint", **LABELLED_READING_SCHEMA},
    dated_by="coletado_em",
    numbered=True,
    counted=True,
)
FIRST_READINGS = Layout(
    "first_readings",
    {**LINEAGE, **READING_SCHEMA},
    keys=("city_nome", "coletado_em"),
    dated_by="coletado_em",
)
CURRENT_CONDITIONS = Layout("current_conditions", READING_SCHEMA, keys=("city_id",))


def get_silver_table(warehouse: Warehouse, name: str = SILVER.name) -> Table:
    """Return the silver table of historical readings, optionally under a custom name."""
    return warehouse.table(replace(SILVER, name=name))


def import_history(silver: Table, history: DataFrame) -> None:
    """Backfill externally collected readings, preserving their ids. Run before the first load."""
    common_cols = [name for name in history.columns if name in silver.latest().columns]
    if not silver.has("history"):
        conformed = conform_to_schema(
            history.select(*common_cols), silver.latest().columns
        )
        silver.append(
            conformed, "history", arranged=silver.layout.is_arranged(conformed)
        )


def load_stage(silver: Table, stage: DataFrame, order_col: str, label: str) -> int:
    """Append staged readings by column name, and return the table's row count.

    New ids continue from the highest stored id, ordered by the unique column ``order_col``, which
    is not stored. No data cleaning is applied. The load is idempotent per ``label``.
    """
    if not silver.has(label):
        validate_columns(stage.drop(order_col), silver.latest().columns)
        numbered = number_rows(stage, [order_col], "id", start=silver.highest_id() + 1)
        silver.append(numbered.drop(order_col), label)
    row_count = silver.count()
    log.info("%s holds %d rows", silver.layout.name, row_count)
    return row_count


def with_lineage(readings: DataFrame, source: str, source_id_col: str) -> DataFrame:
    """Add the ``LINEAGE`` columns from the ``source`` name and the column ``source_id_col``."""
    return readings.withColumns(
        {"source": lit(source), "source_id": col(source_id_col)}
    )


def load_first_readings(
    table: Table, readings: DataFrame, source: str, order_col: str
) -> None:
    """Insert the reading with the lowest ``order_col`` per city and timestamp, if the key is absent."""
    timestamped = readings.filter(all_not_null("coletado_em"))
    candidates = with_lineage(timestamped, source, order_col).select(
        *table.layout.columns
    )
    periods = () if table.is_empty() else table.layout.periods_of(timestamped)
    first_readings = first_per_key(candidates, table.layout.keys, "source_id")
    insert_if_absent(table, first_readings, periods=periods)


def merge_current_conditions(
    table: Table, readings: DataFrame, order_col: str
) -> DataFrame:
    """Upsert each city's latest reading, unless a newer one is stored. ``order_col`` breaks ties.

    Returns the table with an ``action`` per city: inserted, updated, stale or untouched.
    """
    valid_readings = readings.filter(all_not_null("city_id", "coletado_em")).select(
        order_col, *READING_SCHEMA
    )
    latest = last_per_key(valid_readings, ["city_id"], "coletado_em", order_col).drop(
        order_col
    )
    existing = table.read().select("city_id", col("coletado_em").alias("stored_at"))
    upsert(table, latest, only_if=col("new.coletado_em") >= col("old.coletado_em"))

    incoming = valid_readings.groupBy("city_id").agg(
        F.max("coletado_em").alias("offered_at")
    )
    action = (
        when(isnull("stored_at"), "inserted")
        .when(isnull("offered_at"), "untouched")
        .when(col("offered_at") >= col("stored_at"), "updated")
        .otherwise("stale")
    )
    actions = existing.join(incoming, "city_id", "full").select(
        "city_id", action.alias("action")
    )
    return actions.join(table.read(), "city_id")


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate on the reading columns, keeping the lowest id and the row count in ``copies``.

    Revised readings differ in some value, so they are kept. Counts from an earlier pass are summed.
    """
    extra_cols = [
        name
        for name in history.columns
        if name not in READING_SCHEMA and name != "copies"
    ]
    copy_count = F.sum("copies") if "copies" in history.columns else count("*")
    deduplicated = history.groupBy(*READING_SCHEMA).agg(
        *(min_by(name, "id").alias(name) for name in extra_cols),
        copy_count.alias("copies")
    )
    return deduplicated.select(*dict.fromkeys([*history.columns, "copies"]))


def compact(silver: Table, periods: Collection[str] | None = None) -> None:
    """Rewrite the silver table, or the given date partitions, without duplicates.

    Readers see the old rows until the overwrite commits.
    """
    deduplicated = deduplicate_history(silver.read(periods))
    silver.overwrite(deduplicated.select(*silver.latest().columns), periods)
