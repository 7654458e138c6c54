import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garoa.llm.language_model.elias_fano import EliasFano
from garoa.llm.language_model.model import Model
from garoa.llm.language_model.scoring import score
from garoa.llm.language_model.training import train
from garoa.llm.language_model.trie import QUANTISATION_STEP, Trie
from garoa.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    tokenize_words,
)


class ReferenceModel:
    """Counter-based reference implementation of the model's smoothing, without quantisation."""

    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter(
            longest_ngram[start:]
            for text in texts
            for longest_ngram in self.longest_ngrams(text)
            for start in range(len(longest_ngram))
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def longest_ngrams(self, text):
        tokens = (None, *tokenize_words(text), None)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        count, context = self.counts[ngram], ngram[:-1]
        total = self.totals[context]
        n_successors = self.followers[context]
        if len(ngram) == 1:
            return (count + 0.1) / (total + 0.1 * (n_successors + 1))
        backoff_prob = self.chance(ngram[1:])
        return (
            (max(count - 1, 0) + n_successors * backoff_prob) / total
            if total
            else backoff_prob
        )

    def check(self, row, text):
        ngrams = self.longest_ngrams(text)
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(ngram[-1:] in self.counts for ngram in ngrams)
        assert row.base_score == pytest.approx(
            sum(math.log10(self.chance(n[-1:])) for n in ngrams)
        )
        exact_score = sum(math.log10(self.chance(ngram)) for ngram in ngrams)
        assert row.score == pytest.approx(
            exact_score, abs=len(ngrams) * (self.order + 1) * QUANTISATION_STEP / 2
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 70) | st.integers(0, 2**45), min_size=1, max_size=300))
def test_elias_fano_lookup_and_search_match_sorted_array(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano.of(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 2**55]]
    )
    indices, is_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_scores_match_reference_and_beat_unigram_baseline_on_holdout(
    spark, corpus, corpus_texts
):
    held_out_ids = {
        doc_id for doc_id in corpus_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        text for doc_id, text in corpus_texts.items() if doc_id not in held_out_ids
    )
    rows = language_model_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.totals[()],
        )
        reference.check(row, corpus_texts[row.doc_id])
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)


@pytest.mark.parametrize(
    ("order", "fan_out"), [(2, 4096), (4, 5)], indirect=["fan_out"]
)
def test_saved_sharded_model_with_rare_words_matches_reference(
    spark, tmp_path, order, fan_out
):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 80, vocabulary=12) for _ in range(60)),
    ]
    model_dir = str(tmp_path / "a model")
    limits = {"codebook_size": 13, "nodes_per_trie": 40, "hot_count": 400}
    train(make_documents_df(spark, enumerate(train_texts)), model_dir, order, **limits)
    model = Model.load(spark, model_dir)
    assert model.tries > 3 and model.codebook_floor > 2

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 30, vocabulary=14) for _ in range(30)),
    ]
    rows = score(make_documents_df(spark, enumerate(texts)), model).collect()
    assert len(rows) == len(texts)
    reference = ReferenceModel(train_texts, order)
    for row in rows:
        reference.check(row, texts[row.doc_id])
    assert (
        not Trie.open(f"{model.trie_prefix(spark)}0")
        .levels[0]
        .words.high.flags.writeable
    )


def test_empty_model_has_no_known_tokens_and_scores_aggregate_by_doc_id(spark):
    model = train(make_documents_df(spark, []))
    assert score(make_documents_df(spark, []), model).isEmpty()
    rows = score(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), model
    ).collect()
    assert {(row.doc_id, row.n_tokens, row.n_known) for row in rows} == {
        (1, 6, 0),
        (None, 1, 0),
    }
    assert [row.score for row in rows] == pytest.approx([0, 0])
