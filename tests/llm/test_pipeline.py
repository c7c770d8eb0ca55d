import pytest

import corpus_pipeline
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, perturb_text
from tests.support import collect_by_key

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, score string, ids string, row string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def make_corpus_folder(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).coalesce(
            2
        ).write.parquet(table_path(folder, name))
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tokenizer, tmp_path):
    item = generate_text("item", 30)
    languages = ["north", "south"]
    clean = {
        i: (generate_text(i, 120, languages[i % 2]), languages[i % 2])
        for i in range(120)
    }
    clean |= {120: (EDGE_CASE_TEXTS[-1], "north"), 121: (generate_text(121, 50), None)}
    # "zapwit" is a synthetic insult.
    dropped_by_stage = {
        "language": {
            200: (None, "north"),
            201: ("", None),
            202: ("1 2 3", "south"),
            203: ("ψχφ ωξ", None),
        },
        "toxicity": {
            i: (f"{generate_text(i, 80)} zapwit", "north") for i in range(300, 340)
        },
        "near_duplicates": {
            400: clean[0],
            401: (perturb_text(clean[2][0], 0, 1), "north"),
        },
        "decontamination": {
            500: (
                f"{generate_text(500, 900)} {item} {generate_text(501, 900)}",
                "north",
            )
        },
    }
    texts = clean | {
        i: pair for dropped in dropped_by_stage.values() for i, pair in dropped.items()
    }
    rows = [(i, *texts[i], "a", None, "c") for i in [*texts, 5]]
    labels = [(i, int(i >= 300)) for i in [*range(100), *range(300, 330)]]
    folder = make_corpus_folder(
        spark, tmp_path / "in", documents=rows, labels=labels, benchmark=[(1, item)]
    )
    result = collect_by_key(
        corpus_pipeline.run(spark, folder, str(tmp_path / "out")), "doc_id"
    )

    remaining_ids = set(texts)
    for stage, dropped in dropped_by_stage.items():
        remaining_ids -= dropped.keys()
        output_rows = spark.read.parquet(str(tmp_path / "out" / stage)).collect()
        assert set(output_rows) == {row for row in rows if row[0] in remaining_ids}
    assert result.keys() == clean.keys()
    for doc_id, row in result.items():
        assert (
            row["ids"] == tokenizer.encode(clean[doc_id][0]).ids and row["round_trips"]
        )


def test_empty_tables_return_empty_result(spark, tmp_path):
    assert not corpus_pipeline.run(spark, make_corpus_folder(spark, tmp_path)).collect()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_null_texts_and_null_ids(spark, tmp_path, stage):
    rows = [
        (None,) * 6,
        (1, None, None, None, None, None),
        (2, "", None, "a", "b", "c"),
    ]
    docs = create_small_dataframe(spark, rows, SCHEMAS["documents"])
    output_df = stage(spark, docs, make_corpus_folder(spark, tmp_path))
    assert [row.doc_id for row in output_df.orderBy("doc_id").collect()] == [None, 1, 2]
