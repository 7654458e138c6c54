"""Quality checks for city names, which are gold table keys but are neither unique nor stable."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    greatest,
    lag,
    lead,
    pandas_udf,
    when,
)

from garoa.functions.clock import date_of
from garoa.functions.limits import all_not_null
from garoa.operators.groups import most_frequent, most_frequent_non_null


def build_name_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city's name, with ``valid_from`` and ``valid_to`` dates.

    Each day uses its most frequent name, so an occasional misspelling does not create a version.
    """
    daily_names = (
        readings.filter(all_not_null("city_id", "city_nome", "coletado_em"))
        .groupBy("city_id", date_of("coletado_em").alias("data"), "city_nome")
        .count()
        .groupBy("city_id", "data")
        .agg(most_frequent("city_nome", "count").alias("city_nome"))
    )
    date_window = Window.partitionBy("city_id").orderBy("data")
    version_window = Window.partitionBy("city_id").orderBy("version")
    return (
        daily_names.withColumn(
            "renamed", ~equal_null("city_nome", lag("city_nome").over(date_window))
        )
        .withColumn("version", count_if("renamed").over(date_window).cast("int"))
        .groupBy("city_id", "version", "city_nome")
        .agg(F.min("data").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "city_id", "version", "city_nome", "valid_from", "valid_to", "days_seen"
        )
    )


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.strip(" ").str.lower()


def find_name_conflicts(readings: DataFrame) -> DataFrame:
    """Find names that are shared by multiple cities or have multiple spellings.

    Names are matched ignoring case, leading and trailing spaces, and Unicode form. Spark has no
    built-in Unicode normalization, so a pandas UDF normalizes each city and spelling pair once.
    """
    spelling_counts = (
        readings.filter(all_not_null("city_nome"))
        .groupBy("city_nome", "city_id")
        .count()
        .withColumn("name_key", pandas_udf(_normalize_names, "string")("city_nome"))
    )
    # Count each key's readings by spelling and by city; the column outside a grouping set is null.
    grouped_counts = spelling_counts.groupingSets(
        [["name_key", "city_nome"], ["name_key", "city_id"]],
        "name_key",
        "city_nome",
        "city_id",
    ).agg(F.sum("count").alias("count"))
    name_stats = grouped_counts.groupBy("name_key").agg(
        count("city_nome").alias("spellings"),
        count("city_id").alias("city_ids"),
        F.sum(when(all_not_null("city_nome"), col("count"))).alias("readings"),
        most_frequent_non_null("city_nome", "count").alias("main_spelling"),
    )
    # A separate filter on empty keys would be pushed down, running the UDF on every reading.
    variant_count = when(col("name_key") != "", greatest("spellings", "city_ids"))
    return name_stats.filter(variant_count > 1)
