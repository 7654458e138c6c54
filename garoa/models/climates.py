"""Cluster cities into climate types by mean temperature, humidity and wind speed."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
)

from garoa.functions.limits import all_not_null, is_within_limits
from garoa.session import checkpoint_reliably

_FEATURE_SOURCES = {
    "temp_mean": "temperatura",
    "humidity_mean": "humidity",
    "wind_mean": "vento_velocidade",
}

_MIN_PARTITIONS = 4
_CITIES_PER_PARTITION = 100_000
_NUM_RESTARTS = 10
# Means are rounded to this many decimals because further digits depend on summation order.
_DECIMALS = 9


def cluster_climates(
    readings: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each city's means and ``cluster``, using k-means on means scaled to unit variance.

    Clusters are numbered in order of their lowest ``city_id``. K-means samples initial centroids
    per partition, so cities are partitioned and sorted by ID alone to make results reproducible.
    """
    measures = _FEATURE_SOURCES.values()
    city_means = checkpoint_reliably(
        readings.filter(all_not_null("city_id") & is_within_limits(*measures))
        .groupBy("city_id")
        .agg(*(avg(measure).alias(name) for name, measure in _FEATURE_SOURCES.items()))
    )
    means = [F.round(name, _DECIMALS) for name in _FEATURE_SOURCES]
    stddev_exprs = [F.round(stddev_pop(mean), _DECIMALS) for mean in means]
    stats = city_means.agg(count_distinct(*means), count("*"), *stddev_exprs)
    num_distinct, num_cities, *stddevs = stats.first()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        return city_means.withColumn("cluster", lit(1))

    scaled_means = array(
        *(mean / stddev for mean, stddev in zip(means, stddevs) if stddev)
    )
    city_features = (
        city_means.repartition(
            _MIN_PARTITIONS + num_cities // _CITIES_PER_PARTITION, "city_id"
        )
        .sortWithinPartitions("city_id")
        .withColumn("features", array_to_vector(scaled_means))
    )
    # Retry with a new seed in the rare case that initialisation leads to an empty cluster.
    for attempt in range(_NUM_RESTARTS):
        model = KMeans(k=num_clusters, seed=seed + attempt, maxIter=100, tol=1e-3).fit(
            city_features
        )
        predictions = model.transform(city_features)
        min_city_ids = dict(
            predictions.groupBy("prediction").agg(F.min("city_id")).collect()
        )
        if len(min_city_ids) == num_clusters:
            break
    sorted_labels = sorted(min_city_ids, key=min_city_ids.get)
    cluster = array_position(lit(sorted_labels), col("prediction")).cast("int")
    return predictions.select(*city_means.columns, cluster.alias("cluster"))
