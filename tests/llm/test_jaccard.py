import random
import re
from itertools import combinations

import pytest

from garoa.llm.jaccard.join import (
    TaskLimits,
    find_similarity_links,
    find_near_duplicates,
)
from garoa.llm.queries import near_duplicate_clusters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    tokenize_words,
)
from tests.support import (
    assert_rows_equal,
    find_connected_components,
    collect_sorted_tuples,
)


def cluster_by_brute_force(texts, width, percent):
    def make_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    def is_similar(left, right):
        sizes = sorted((len(left), len(right)))
        if not left or 100 * sizes[0] < percent * sizes[1]:
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (sum(sizes) - overlap)

    shingle_sets = {
        doc_id: set(map(hash, make_shingles(tokenize_words(text))))
        for doc_id, text in texts.items()
    }
    links = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(members),
            sum(doc_id in link for link in links),
        )
        for members in find_connected_components(shingle_sets, links)
        for doc_id in members
    ]


def make_near_duplicate_texts():
    """Generate near-threshold clusters, an edit chain, shared-passage and tiny-vocabulary texts."""
    rng = random.Random(7)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *(replace_random_words(rng, base, rng.randrange(4)) for _ in range(90)),
        *(f"{passage} {generate_text(rng, rng.randrange(14))}" for _ in range(60)),
        *(generate_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(60)),
        base.upper().replace(" ", "\n\t"),
    ]


def test_clusters_and_link_counts_match_brute_force(spark, corpus, corpus_texts):
    expected = cluster_by_brute_force(corpus_texts, width=4, percent=85)
    assert_rows_equal(
        collect_sorted_tuples(near_duplicate_clusters(spark, corpus)), expected
    )


@pytest.mark.parametrize(
    ("width", "percent", "limits", "fan_out"),
    [
        (5, 80, TaskLimits(), 64),
        (4, 85, TaskLimits(hot_holders=20, block_sets=16, block_atoms=700), 3),
    ],
    indirect=["fan_out"],
)
def test_partitioning_does_not_drop_or_duplicate_links(
    spark, width, percent, limits, fan_out
):
    texts = dict(enumerate(make_near_duplicate_texts(), -20))
    result_df = find_near_duplicates(
        make_documents_df(spark, texts.items()), width, percent, limits
    )
    assert_rows_equal(
        collect_sorted_tuples(result_df), cluster_by_brute_force(texts, width, percent)
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_linked(spark):
    words = [f"w{i}" for i in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:17], words[4:])
    )
    rows = [
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, at_threshold),
        (4, "a b"),
        (4, "a b"),
        (5, None),
    ]
    assert_rows_equal(
        collect_sorted_tuples(
            find_near_duplicates(
                make_documents_df(spark, rows), shingle_words=1, min_percent=85
            )
        ),
        [(1, 20, 1, 2), (2, 17, 1, 2), (None, 17, 1, 2), (3, 16, 3, 0), (5, 0, 5, 0)]
        + [(4, 2, 4, 1)] * 2,
    )


def test_similarity_join_partitions_by_bucket_and_block_pair(spark, capsys):
    array_exprs = (f"array(id) AS {name}" for name in ("atoms", "weights", "homes"))
    candidates_df = spark.range(9).selectExpr(
        "id AS set_id", "id AS size", "id AS copies", *array_exprs
    )
    find_similarity_links(candidates_df, 80, TaskLimits()).explain()
    assert re.search(
        r"hashpartitioning\(home\S+ low_block\S+ high_block", capsys.readouterr().out
    )


@pytest.fixture
def large_joins(spark):
    """Disable auto-broadcast and lower the skew thresholds to simulate joins on large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_skew_join_splits_hot_bucket_across_tasks(spark, large_joins, capsys):
    array_exprs = (
        "array(id DIV 2) AS atoms",
        "array(1L) AS weights",
        "array(0L) AS homes",
    )
    ids_df = spark.range(600, numPartitions=4)
    candidates_df = ids_df.selectExpr(
        "id AS set_id", "1L AS size", "1L AS copies", *array_exprs
    )
    links_df = find_similarity_links(candidates_df, 80, TaskLimits())
    assert [row.n_links for row in links_df.collect()] == [1] * 600
    links_df.explain()
    assert "skew=true" in capsys.readouterr().out
