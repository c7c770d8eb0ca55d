import math
import zlib

import numpy as np
import pytest

from riskloom.llm import queries, toxicity
from riskloom.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_by_key, read_rows

# Synthetic insults for testing.
INSULTS = ("zapwit", "quaxhead", "mizzard")


def make_examples_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, label int").coalesce(2)


def scores(spark, model, texts):
    return [
        row.score
        for row in toxicity.score_toxicity(
            documents(spark, texts, "score"), model
        ).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_text(i, 20 + i), 0) for i in range(240)]
    toxic = [
        (f"{generate_text(-i, 4 * i)} {INSULTS[i % 3]} {generate_text(i + 0.5, 20)}", 1)
        for i in range(1, 61)
    ]
    return toxicity.fit_toxicity(
        make_examples_df(spark, [*clean, *toxic, (None, 0), ("odd", None), ("odd", 7)])
    )


def test_detects_insult_at_end_of_long_text_and_unseen_variants(spark, model):
    texts = [EDGE_CASE_TEXTS[-1] + " quaxhead", "You ZAPWITS!", "unmizzardly"]
    assert min(scores(spark, model, texts)) > 0.3


def test_edge_case_texts_are_non_toxic_and_duplicates_score_equally(spark, model):
    actual = scores(spark, model, [*enumerate(EDGE_CASE_TEXTS), (None, "one")])
    assert max(actual) < 0.1 and actual[3] == actual[4] == actual[-1]
    assert actual[0] == actual[1] == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    assert scores(spark, model, []) == []


def test_features_are_scaled_by_smoothed_log_count_ratios(spark):
    # Each text has three n-grams: two of order 3 and one of order 4.
    fitted = toxicity.fit_toxicity(
        make_examples_df(spark, [("ab", 1)] * 3 + [("cd", 0)] * 9), penalty=0.01
    )
    toxic_total = 3 * (4 + 1)
    clean_total = 3 * (1 + 10)
    expected = [math.log(1 / toxic_total / (10 / clean_total))] * 3 + [
        math.log(4 / toxic_total / (1 / clean_total))
    ] * 3
    assert sorted(fitted.ratios) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rows", "share"),
    [([], 0), ([("fine", 0)], 0), ([("bad", 1)], 1), ([(None, 1), ("", 0)], 0.5)],
)
def test_degenerate_training_set_falls_back_to_class_prior(spark, rows, share):
    fitted = toxicity.fit_toxicity(make_examples_df(spark, rows))
    assert scores(spark, fitted, [None, "bad"]) == pytest.approx([share] * 2, abs=1e-9)


def test_sample_is_bounded_and_excludes_invalid_and_unmatched_labels(spark):
    label_rows = [
        *((i, i % 2) for i in range(3, 500)),
        (0, None),
        (1, 5),
        (2, 0),
        (2, 1),
        (None, 1),
    ]
    labels = create_small_dataframe(
        spark, label_rows, "doc_id long, toxic int"
    ).selectExpr("*", "1 AS text")
    docs = documents(spark, [str(i) for i in range(50)], "label", "toxic")
    assert toxicity.sample_labelled_texts(docs, labels, max_examples=20).count() == 20
    expected = {"2": 1} | {str(i): i % 2 for i in range(3, 50)}
    assert sorted(toxicity.sample_labelled_texts(docs, labels).collect()) == sorted(
        expected.items()
    )


def test_sample_deduplicates_texts_before_applying_limit(spark):
    rows = [
        *((i, "copy") for i in range(200)),
        (0, "copy"),
        (200, "a"),
        (200, "a"),
        (201, "b"),
    ]
    labels = create_small_dataframe(
        spark, [(i, int(i == 7)) for i in range(202)], "doc_id long, toxic int"
    )
    sample = toxicity.sample_labelled_texts(
        documents(spark, rows), labels, max_examples=3
    )
    assert sorted(sample.collect()) == [("a", 0), ("b", 0), ("copy", 1)]


def test_learns_insults_despite_heavily_duplicated_toxic_text(spark):
    clean = [generate_text(i, 60) for i in range(260)]
    toxic = [f"{generate_text(i + 0.5, 60)} {INSULTS[i % 3]}" for i in range(80)]
    duplicate_text = f"{generate_text(1, 3_000, 'south')} {generate_text(2, 3_000, 'east')} {INSULTS[0]}"
    texts = clean[20:] + toxic[20:] + [duplicate_text] * 150
    label_rows = [(i, int(i >= 240)) for i in range(len(texts))]
    labels = create_small_dataframe(spark, label_rows, "doc_id long, toxic int")
    fitted = toxicity.fit_toxicity(
        toxicity.sample_labelled_texts(documents(spark, texts), labels)
    )
    actual = scores(spark, fitted, clean[:20] + toxic[:20])
    assert max(actual[:20]) < queries.TOXICITY_THRESHOLD <= min(actual[20:])


def test_all_informative_ngrams_get_weights_without_feature_cap(spark):
    # Synthetic texts of random letters, so no two texts share an n-gram.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9000, (800, 4))
    rows = [("".join(map(chr, word)), i % 2) for i, word in enumerate(code_points)]
    fitted = toxicity.fit_toxicity(make_examples_df(spark, rows * 10))
    actual = scores(spark, fitted, [text for text, _ in rows])
    assert len(fitted.buckets) > 7_000
    assert max(actual[::2]) < 0.3 and min(actual[1::2]) > 0.7


def test_f1_score_on_held_out_sample_documents(spark, medium):
    scored = collect_by_key(queries.toxicity_scores(spark, medium), "doc_id")
    pairs = []
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    for label in read_rows(medium, "labels"):
        if scored[label["doc_id"]]["held_out"]:
            pairs.append((label["toxic"], scored[label["doc_id"]]["predicted"]))
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((0, 1)) + pairs.count((1, 0)))
        > 0.75
    )
