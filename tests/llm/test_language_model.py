import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import hmm, language_model, queries
from riskloom.llm.hmm import HiddenMarkovModel
from riskloom.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_into_words,
)
from tests.support import collect_by_key, read_rows

SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 0], [3, 2, 1, 0, 1]]


@pytest.fixture
def tiny():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3), 2), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3)
    )


def make_ragged(sequences):
    return Ragged.joined([Ragged.of_one(np.array(symbols)) for symbols in sequences])


def enumerate_state_paths(model, symbols, entry=0):
    """Yield every hidden state path and its joint probability with the observed symbols."""
    for states in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            model.transition[state_pair] for state_pair in pairwise(states)
        )
        yield states, model.entry[entry, states[0]] * transition_prob * model.emission[
            states, symbols
        ].prod()


def test_forward_algorithm_sums_over_all_paths(tiny):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(tiny, symbols)))
        for symbols in SEQUENCES
    ]
    assert tiny.log10_likelihoods(make_ragged(SEQUENCES)) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration_per_window(tiny, monkeypatch):
    monkeypatch.setattr(hmm, "WINDOW", 3)
    expected = np.zeros((2 + 3 + 4, 3))
    for entry, symbols in (
        (i, s[3 * i : 3 * i + 3]) for s in SEQUENCES for i in range(1 + (len(s) > 3))
    ):
        total = sum(p for _, p in enumerate_state_paths(tiny, symbols, entry))
        for states, p in enumerate_state_paths(tiny, symbols, entry):
            row_indices = [
                entry,
                *(2 + state for state in states[:-1]),
                *(5 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (row_indices, 2 * states), p / total)
    assert tiny.expected_counts(make_ragged(SEQUENCES)) == pytest.approx(expected)


def expected_unigram_statistics(texts, is_training):
    token_lists = [[*split_into_words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, in_training in zip(token_lists, is_training)
        if in_training
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    for tokens in token_lists:
        base_score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        yield len(tokens), n_known, smoothed_total - len(counts) - 1, pytest.approx(
            base_score
        )


def score(docs, is_training, **options):
    corpus = language_model.encode_corpus(docs, F.expr(is_training))
    model = language_model.train_hmm(corpus, **options)
    return (
        language_model.score_corpus(corpus, model)
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    )


@pytest.mark.parametrize("n_training", [0, 7])
def test_counts_are_exact_with_edge_cases_duplicates_and_column_collisions(
    spark, monkeypatch, n_training
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20)
    rows = [*sorted([*enumerate(EDGE_CASE_TEXTS), (3, "one")]), (None, "one more")]
    docs = documents(spark, rows, "is_training", "score", "block")
    scored = score(docs, f"doc_id < {n_training}", passes=1)
    is_training = [doc_id is not None and doc_id < n_training for doc_id, _ in rows]
    assert [row[2:6] for row in scored] == list(
        expected_unigram_statistics([t for _, t in rows], is_training)
    )
    assert [row.is_training for row in scored] == is_training
    assert all(-math.inf < row.score < 0 for row in scored)
    assert scored[0].score == pytest.approx(scored[2].score)


def test_empty_input_returns_no_scores(spark):
    assert score(documents(spark, []), "true", passes=1) == []


def test_hmm_learns_word_order_unlike_unigram_baseline(spark):
    slots = [["a", "the"], ["cat", "dog", "owl"], ["sleeps", "runs"]]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words) for words in slots * 20) for _ in range(300)]
    reversed_text = " ".join(reversed(texts[0].split()))
    reversed_row, original_row, *_ = score(
        documents(spark, [reversed_text, *texts]), "doc_id > 1", passes=1
    )
    assert reversed_row.base_score == pytest.approx(original_row.base_score)
    assert reversed_row.score < original_row.base_score < original_row.score - 10


def test_initial_model_learns_word_order_beyond_first_window(spark):
    slots = [["a", "the"], ["cat", "dog", "owl"], ["sleeps", "runs"]]
    rng = np.random.default_rng(0)
    suffixes = [[rng.choice(words) for words in slots * 80] for _ in range(60)]
    texts = [
        " ".join(["intro"] * hmm.WINDOW + suffix)
        for suffix in [suffixes[0][::-1], *suffixes]
    ]
    reversed_row, original_row, *_ = score(
        documents(spark, texts), "doc_id > 1", passes=0
    )
    assert reversed_row.score < original_row.score - 50


def test_training_runs_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEED_ITERATIONS", 0)
    docs = documents(spark, ["the cat sleeps " * 400] * 50)
    corpus = language_model.encode_corpus(docs, F.lit(True))
    sequences = make_ragged(
        [np.frombuffer(row.classes, "<u2") for row in corpus.sequences.collect()]
    )
    model = language_model.train_hmm(corpus)
    before, after = (
        m.log10_likelihoods(sequences).sum()
        for m in (model, model.fitted(sequences, 1))
    )
    assert (after - before) * math.log(10) < 1e-3 * len(sequences.values)


def test_distributed_baum_welch_matches_local_result(spark):
    corpus = language_model.encode_corpus(
        documents(spark, [generate_text(i, 9 * i) for i in range(40)]), F.lit(True)
    )
    initial_model = HiddenMarkovModel.at_random(corpus.class_tokens, 3, seed=1)
    sequences = [
        np.frombuffer(row.classes, "<u2") for row in corpus.sequences.collect()
    ]
    local_model = HiddenMarkovModel.from_counts(
        initial_model.expected_counts(make_ragged(sequences))
    )
    for actual, expected in zip(
        language_model.baum_welch_pass(corpus.sequences.repartition(5), initial_model),
        local_model,
    ):
        np.testing.assert_allclose(actual, expected)


def test_hmm_outperforms_unigram_on_held_out_sample_documents(spark, medium):
    scored = collect_by_key(queries.language_model_scores(spark, medium), "doc_id")
    docs = read_rows(medium, "documents")
    is_training = [zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2 for row in docs]
    for row, in_training, expected_stats in zip(
        docs,
        is_training,
        expected_unigram_statistics([r["text"] for r in docs], is_training),
    ):
        assert [*scored[row["doc_id"]].values()][1:6] == [
            not in_training,
            *expected_stats,
        ]
    gains = [
        row["score"] - row["base_score"] for row in scored.values() if row["held_out"]
    ]
    assert np.mean(np.array(gains) > 0) > 0.9
