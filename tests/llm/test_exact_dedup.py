from garoa.llm import sql
from garoa.llm.exact_dedup import find_exact_duplicates
from garoa.llm.queries import exact_duplicates
from tests.llm.support import assert_matches_sql, make_documents_df
from tests.support import assert_rows_equal, collect_sorted_tuples


def test_duplicate_groups_match_sql(spark, corpus):
    assert_matches_sql(exact_duplicates(spark, corpus), corpus, sql.EXACT_DUPLICATES)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [
        (doc_id, f"text {doc_id % 3}" + " " * (doc_id == 50)) for doc_id in range(90)
    ]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows).repartition(9), salts=4, digest=lambda _: b"same"
    )
    canonical_ids = {0: 0, 1: 1, 2: 50}
    expected = [
        (doc_id, canonical_ids[doc_id % 3], 30, doc_id in canonical_ids.values())
        for doc_id in range(90)
    ]
    assert_rows_equal(collect_sorted_tuples(result_df.drop("digest")), expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "ab "),
        (1, "ab"),
        (None, "c"),
        (3, None),
        (4, " "),
    ]
    assert_rows_equal(
        collect_sorted_tuples(
            find_exact_duplicates(make_documents_df(spark, rows).repartition(3)).drop(
                "digest"
            )
        ),
        [(2, 2, 4, True), (2, 2, 4, False), (None, 2, 4, False), (1, 2, 4, False)]
        + [(None, None, 1, True), (3, 4, 2, False), (4, 4, 2, True)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
