import random
import zlib

import numpy as np
import pytest

from riskloom.llm import language, queries
from riskloom.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import collect_by_key, read_rows


def fit(spark, rows):
    return language.fit_language_filter(
        create_small_dataframe(spark, rows, "lang string, text string").coalesce(2)
    )


def predict_languages(spark, model, texts):
    predictions_df = language.identify_languages(
        documents(spark, texts, "score", "lang_pred"), model
    )
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    # Every training text also includes a short passage in the default language.
    rows = [
        (lang, f"{generate_text(i, 300, lang)} {generate_text(i, 10)}")
        for lang in SYLLABLES
        for i in range(20)
    ]
    return fit(spark, [*rows, ("south", None), (None, "qqq " * 1_000)])


def test_predicts_dominant_language_of_short_and_mixed_texts(spark, model):
    predictions = predict_languages(
        spark, model, [generate_text(-1, 3, lang).upper() for lang in SYLLABLES]
    )
    assert [lang for lang, _ in predictions] == list(SYLLABLES) and all(
        s > 0.9 for _, s in predictions
    )
    ((lang, score),) = predict_languages(
        spark, model, [f"{generate_text(1, 20_000)} {generate_text(2, 50_000, 'east')}"]
    )
    assert lang == "east" and 0.6 < score < 0.75


def test_handles_edge_case_texts_and_ties(spark, model):
    predictions = predict_languages(
        spark, model, [*enumerate(EDGE_CASE_TEXTS), (None, "qqq"), (None, "qqq")]
    )
    assert {predictions[i] for i in (0, 1, 2, 6)} == {("und", 0)}
    assert predictions[8] == ("north", pytest.approx(1, abs=0.01))
    assert predictions[9] == predictions[10] == ("south", 0)
    assert predict_languages(spark, model, []) == []


def test_corrects_for_false_positives_of_saturated_bloom_filter(spark, model):
    masks = model.masks.copy()
    saturated_index = model.languages.index("east")
    masks[0, np.random.default_rng(0).random(masks.shape[1]) < 0.9] |= (
        1 << saturated_index
    )
    rates = np.where(
        np.arange(3) == saturated_index, 0.9**3, model.false_positive_rates
    )
    unseen_text = "".join(random.Random(0).choices("αβγδεζηθικλμνξοπρστυφχψω", k=3_000))
    text = f"{generate_text(1, 400)} {unseen_text}"
    assert predict_languages(spark, model._replace(masks=masks), [text])[0][0] == "east"
    corrected = model._replace(masks=masks, false_positive_rates=rates)
    assert predict_languages(spark, corrected, [text])[0][0] == "north"


def test_supports_more_than_eight_languages(spark):
    scripts = {
        f"script {i}": [chr(0x4E00 + 5 * i + k) for k in range(5)] for i in range(20)
    }
    texts = {
        lang: "".join(random.Random(0).choices(alphabet, k=3_000))
        for lang, alphabet in scripts.items()
    }
    predictions = predict_languages(
        spark, fit(spark, texts.items()), [text[:40][::-1] for text in texts.values()]
    )
    assert [lang for lang, _ in predictions] == list(scripts)


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(spark, fit(spark, []), ["words", None]) == [
        ("und", 0),
        ("und", 0),
    ]


def test_accuracy_on_held_out_sample_documents(spark, medium):
    predictions = collect_by_key(queries.document_languages(spark, medium), "doc_id")
    is_correct = []
    for row in read_rows(medium, "documents"):
        prediction = predictions[row["doc_id"]]
        assert prediction["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
        )
        is_correct += [prediction["lang_pred"] == row["lang"]] * prediction["held_out"]
    assert np.mean(is_correct) > 0.98
