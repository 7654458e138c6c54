import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garoa.llm import sql
from garoa.llm.line_dedup import (
    apply_bitmaps,
    encode_bitmap,
    build_keep_bitmaps,
    bitmap_to_ranges,
)
from garoa.llm.queries import line_dedup_results
from tests.llm.support import assert_matches_sql, make_documents_df
from tests.support import assert_rows_equal, collect_sorted_tuples


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 999)))
def test_bitmap_decodes_to_retained_lines(dropped_lines):
    ranges = bitmap_to_ranges(encode_bitmap(1000, sorted(dropped_lines)))
    assert {line for bounds in ranges for line in range(*bounds)} == {
        *range(1000)
    } - dropped_lines


def test_deduplicated_texts_match_sql(spark, corpus):
    assert_matches_sql(
        line_dedup_results(spark, corpus), corpus, sql.LINE_DEDUP_RESULTS
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_keys_spanning_partitions_are_counted_globally(spark, keep_first):
    rng = random.Random(3)
    lines_by_doc = {doc_id: ["hot"] * rng.randrange(3) for doc_id in range(60)}
    for key_id, n_docs in enumerate([8, 9, 9, 9, 10, 10, 10, 11, 12]):
        for doc_id in rng.sample(range(60), n_docs):
            lines_by_doc[doc_id] += [f"key {key_id}"] * rng.randrange(1, 4)
    occurrences = defaultdict(list)
    for doc_id, lines in lines_by_doc.items():
        for position, line in enumerate(lines):
            occurrences[line].append((doc_id, position))

    def should_keep(line, occurrence):
        return (
            len(dict(occurrences[line])) < 10
            or keep_first
            and occurrence == occurrences[line][0]
        )

    docs_df = make_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    deduped_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, keep_first=keep_first)
    )
    expected = [
        (
            doc_id,
            "\n".join(
                line for i, line in enumerate(lines) if should_keep(line, (doc_id, i))
            ),
        )
        for doc_id, lines in lines_by_doc.items()
    ]
    assert_rows_equal(collect_sorted_tuples(deduped_df, "doc_id", "text"), expected)


def test_counts_duplicate_rows_once_and_preserves_other_columns(spark):
    rows = [(1, "twice\n Menu\r")] * 2 + [(1, "menu\nother"), (None, "\nMENU"), (2,)]
    docs_df = make_documents_df(spark, rows)
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_documents=2))
    assert sorted(deduped_df.columns) == sorted(docs_df.columns)
    assert_rows_equal(
        collect_sorted_tuples(
            deduped_df, "doc_id", "text", "n_lines", "n_dropped", "key"
        ),
        [(1, "twice", 2, 1, "mine")] * 2
        + [(1, "other", 2, 1, "mine"), (None, "", 2, 1, "mine"), (2, "", 1, 0, "mine")],
    )
