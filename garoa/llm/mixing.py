"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its weight. Each
document's copy count is drawn from a Poisson distribution with that mean, by inverse transform
sampling on a hash of its id. Sampling is deterministic and needs no coordination across documents.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    isnull,
    length,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from garoa.llm.storage import materialise

_NUM_SALTS = 64


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    The PMF is computed in log space to avoid underflow for large means. The sum is truncated where
    the remaining tail mass is below double precision.
    """

    def make_state(log_mass: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), cdf.alias("reached"), count.alias("count")
        )

    def update_state(acc: Column, next_count: Column) -> Column:
        cdf = acc["reached"] + exp(acc["log_mass"])
        count = when(cdf <= probability, next_count).otherwise(acc["count"])
        return make_state(acc["log_mass"] + log(mean / next_count), cdf, count)

    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))
    quantile = aggregate(counts, make_state(-mean, lit(0.0), lit(0)), update_state)[
        "count"
    ]
    return when(mean > 0, quantile).otherwise(0)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, ``target_weight`` and sampling ``rate`` of each ``source``.

    Size is the character count plus one end marker per document. ``weights`` need not sum to 1;
    unlisted sources get zero weight, and entries for sources not in ``docs`` are ignored. By
    default, a source's weight is its size to the power ``1 / temperature``. The expected output
    size is ``epochs`` times the corpus size.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights not negative"
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        named_weights = {
            source: float(value)
            for source, value in weights.items()
            if source is not None
        }
        weight_map = create_map(
            *(lit(item) for pair in named_weights.items() for item in pair)
        )
        source_weight = try_element_at(
            weight_map.cast("map<string,double>"), col("source")
        )
        null_weight = lit(float(weights.get(None, 0)))
        weight = when(isnull("source"), null_weight).otherwise(
            coalesce(source_weight, lit(0.0))
        )

    size = F.sum(coalesce(length("text"), lit(0)) + 1).alias("size")
    sources = materialise(docs.groupBy("source").agg(size).withColumn("weight", weight))
    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = target_weight * float(epochs * (corpus_size or 0)) / col("size")
    return sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` by its sampled count and sort globally by ``shuffle_key``.

    Adds the source's ``target_weight`` and ``rate`` (see ``compute_sampling_rates``) and a
    zero-based ``copy`` index. Null is treated as a separate source, and null text as empty.
    Duplicate rows get the same count; rows with a null id are sampled by a hash of their text. The
    result is empty if all sources have zero weight.
    """
    # Spark broadcasts the rates if their files are small. Otherwise, salting mitigates source skew.
    rate_row = col("rate")
    salted_rates = (
        compute_sampling_rates(docs, weights, temperature, epochs)
        .withColumn("salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
        .select(struct("*").alias("rate"))
    )
    doc_key = coalesce("doc_id", xxhash64("text"))
    salt = pmod(F.hash(doc_key), lit(_NUM_SALTS))
    uniform_sample = shiftrightunsigned(xxhash64(lit(seed), doc_key), 11) / float(2**53)
    copy_indices = sequence(lit(0), col("copy") - 1)
    return (
        docs.drop("rate")
        .join(
            salted_rates,
            [col("source").eqNullSafe(rate_row["source"]), salt == rate_row["salt"]],
        )
        .withColumns(
            {"target_weight": rate_row["target_weight"], "rate": rate_row["rate"]}
        )
        .withColumn("copy", poisson_quantile(col("rate"), uniform_sample))
        .withColumn("copy", explode(when(col("copy") > 0, copy_indices)))
        .withColumn("shuffle_key", xxhash64(lit(seed), doc_key, "copy"))
        .orderBy("shuffle_key")
    )
