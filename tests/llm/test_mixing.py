import math
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from garoa.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.support import make_documents_df
from tests.support import assert_rows_equal, collect_sorted_tuples


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 8 + ["books", None]
    return make_documents_df(
        spark, [(n, "x" * 9, None, sources[n % 10]) for n in range(5000)]
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(mean, prob):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(9999)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > prob)

    cases = [
        (mean, prob)
        for mean in (0.01, 1.0, 7.5, 5000.0)
        for prob in (1e-6, 0.4, 0.99999)
    ]
    cases_df = spark.createDataFrame([*cases, (0.0, 0.9)], "mean double, chance double")
    quantiles_df = cases_df.select("*", poisson_quantile(col("mean"), col("chance")))
    assert_rows_equal(
        collect_sorted_tuples(quantiles_df),
        [(*case, compute_quantile(*case)) for case in cases] + [(0.0, 0.9, 0)],
    )


def test_mix_matches_weights_and_shuffles_deterministically(docs):
    weights = {"web": 1, "books": 2, None: 1, "absent": 9}
    mixed_rows = (
        mix_sources(docs, weights, epochs=2)
        .select("doc_id", "copy", "source", "salt")
        .collect()
    )
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 2500, "books": 5000, None: 2500}, rel=0.06
    )
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row.salt for row in mixed_rows
    } == {"mine"}
    assert sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(mixed_rows)) < 30

    n_distinct_web_docs = len({row.doc_id for row in mixed_rows if row.source == "web"})
    assert n_distinct_web_docs == pytest.approx(
        4000 * (1 - math.exp(-2500 / 4000)), rel=0.06
    )
    rerun_df = mix_sources(docs.repartition(5), weights, epochs=2)
    assert rerun_df.select("doc_id", "copy", "source", "salt").collect() == mixed_rows


def test_temperature_flattens_source_distribution(docs):
    target_weights = dict(
        collect_sorted_tuples(
            compute_sampling_rates(docs, temperature=3), "source", "target_weight"
        )
    )
    assert target_weights == pytest.approx({"web": 0.5, "books": 0.25, None: 0.25})


def test_samples_edge_case_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, None, None, "a"),
        (1, None, None, "a"),
        (None, "", None, "a"),
        (2, "x", None, "b"),
    ]
    sample_counts = Counter(
        collect_sorted_tuples(
            mix_sources(make_documents_df(spark, rows), {"a": 1}, epochs=30), "doc_id"
        )
    )
    assert set(sample_counts) == {(1,), (None,)} and sample_counts[(1,)] % 2 == 0
    assert mix_sources(make_documents_df(spark, rows), {}).isEmpty()
