import random

import pyarrow.parquet as pq

from garoa.llm import sql
from garoa.llm.quality import (
    RULES,
    Document,
    RuleProfile,
    Rule,
    evaluate_quality,
    order_rules,
    profile_rules,
    run_cascade,
)
from garoa.llm.queries import quality_filter_results
from tests.llm.support import assert_matches_sql, make_documents_df, generate_text
from tests.support import collect_sorted_tuples


def test_metrics_match_sql_and_filter_decisions_match_labels(spark, corpus, dataset):
    result_df = quality_filter_results(spark, corpus)
    assert_matches_sql(result_df.drop("kept"), corpus, sql.QUALITY_METRICS)
    labels = dict(
        collect_sorted_tuples(
            pq.read_table(f"{dataset}/labels.parquet"), "doc_id", "quality"
        )
    )
    rows = result_df.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    matches = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches) > 100


def test_each_rule_rejects_only_its_own_example():
    rng = random.Random(2)
    lines = [generate_text(rng, 12).replace("w", "word") for _ in range(8)]
    examples = {
        None: "\n".join(lines),
        "too_few_words": "nine words are just one too few for this",
        "odd_word_length": " ".join("abcdefghijkl"),
        "repeated_passages": " ".join([*lines, lines[0]]),
        "repeated_lines": "\n".join([lines[0], *["again"] * 4]),
        "symbols": lines[0].replace(" ", "## "),
        "few_letters": " ".join([lines[0], *map(str, range(100, 113))]),
        "capitals": lines[0].upper(),
        "bullets": "\n".join(f"- {line}" for line in lines),
        "ellipses": "…\n".join(lines),
    }
    for name, text in examples.items():
        failed_rules = [
            rule.name for rule in RULES if rule.rejects(Document(text.encode()))
        ]
        assert failed_rules == ([name] if name else [])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 100, "cheap": 10, "shadowed": 12, "idle": 1}
    outcomes = {
        frozenset({"cheap", "shadowed"}): 30,
        frozenset({"dear"}): 50,
        frozenset(): 20,
    }
    cascade = order_rules(
        [Rule(name, bool) for name in costs], RuleProfile(costs, outcomes)
    )
    assert [rule.name for rule in cascade] == ["cheap", "dear", "idle", "shadowed"]


def test_profiling_estimates_cost_and_selectivity_from_sample(spark):
    rules = [
        Rule("slow", lambda doc: sum(range(100_000)) > 0 and doc.n_words == 1),
        Rule("quick", lambda doc: doc.n_words == 1),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(1000)]
    )
    profile = profile_rules(docs_df, rules, sample_size=100)
    assert 70 < sum(profile.outcomes.values()) < 130
    assert 35 < profile.outcomes[frozenset({"slow", "quick"})] < 65
    assert order_rules(rules, profile)[0].name == "quick"


def test_cascade_stops_at_first_rejection(spark):
    cascade = [
        Rule("empty", lambda d: not d.words),
        Rule("ratio", lambda d: 1 / d.n_words < 1),
    ]
    result_df = run_cascade(
        make_documents_df(spark, [(1, ""), (2, "a b"), (3, "a")]), cascade
    )
    assert collect_sorted_tuples(result_df, "doc_id", "rejected_by") == [
        (1, "empty"),
        (2, "ratio"),
        (3, None),
    ]


def test_evaluates_each_row_independently(spark):
    clean_text = generate_text(random.Random(1), 20)
    result_df = evaluate_quality(
        make_documents_df(
            spark, [(1, clean_text), (1, clean_text), (None, clean_text), (2, None)]
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (1, True),
        (1, True),
        (2, False),
        (None, True),
    ]
