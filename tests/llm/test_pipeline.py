import random

import pytest

import corpus_pipeline
from garoa.llm import bpe
from garoa.llm.storage import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_tuples


def test_each_stage_removes_its_injected_defects(spark):
    rng = random.Random(9)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(40)}
    input_texts = {
        **{doc_id: f"{text}\nRead our terms." for doc_id, text in clean_texts.items()},
        100: "too short",
        101: generate_text(rng, 50).replace(" ", " | "),
        102: replace_random_words(rng, clean_texts[1], 1),
        103: clean_texts[2].replace(" ", "  "),
        **dict.fromkeys(range(200, 215), clean_texts[3]),
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}", len(text))
        for doc_id, text in input_texts.items()
    ]
    results = [make_documents_df(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], "unused")))
    input_df, filtered_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = (
        results
    )

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert set(input_texts) - {row.doc_id for row in filtered_df.collect()} == {
        100,
        101,
    }
    expected_texts = {**clean_texts, 0: input_texts[0]}
    with_near_duplicates = {
        **expected_texts,
        102: input_texts[102],
        103: input_texts[103],
    }
    assert collect_sorted_tuples(line_deduped_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in with_near_duplicates.items()
    ]
    assert (
        dict(collect_sorted_tuples(doc_deduped_df, "doc_id", "text")) == expected_texts
    )
    sampled_rows = collect_sorted_tuples(mixed_df, "doc_id", "text")
    assert (
        set(sampled_rows) <= expected_texts.items()
        and len(sampled_rows) > len(set(sampled_rows)) > 15
    )
    decoded_col = bpe.decode("token_ids", bpe.load_tokenizer()).cast("string")
    assert (
        collect_sorted_tuples(encoded_df.select("doc_id", decoded_col)) == sampled_rows
    )
    assert encoded_df.filter("NOT lossless").isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    clean_text = generate_text(random.Random(1), 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, clean_text),
        (50, clean_text),
        (None, clean_text),
        (None, None),
    ]
    ids = [
        row.doc_id
        for row in stage(spark, make_documents_df(spark, rows), "unused").collect()
    ]
    assert ids and set(ids) <= {row[0] for row in rows}
    if name != "source_mixing":
        assert ids.count(50) == 2 and None in ids
    assert stage(spark, make_documents_df(spark, []), "unused").isEmpty()
