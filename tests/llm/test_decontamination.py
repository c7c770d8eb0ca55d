import re
import string
from functools import cache

import pyarrow as pa

from riskloom.llm import decontamination, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    shingles_of,
    split_into_words,
)
from tests.support import collect_by_key, read_rows


def brute_force_overlaps(docs, items):
    def normalize(rows):
        punctuation = re.compile(f"[{re.escape(string.punctuation)}]")
        return [
            (i, punctuation.sub(" ", text or "")) for i, text in rows if i is not None
        ]

    get_shingles = cache(shingles_of)
    widths = [
        (i, text, min(len(split_into_words(text)), 5))
        for i, text in normalize(set(items))
    ]
    shingled_items = [
        (i, get_shingles(text, width), width) for i, text, width in widths if width
    ]
    containments = (
        (d, i, len(get_shingles(text, width) & item_shingles) / len(item_shingles))
        for d, text in normalize(docs)
        for i, item_shingles, width in shingled_items
    )
    return sorted(pair for pair in containments if pair[2] >= 0.8)


def benchmark(spark, rows):
    return documents(spark, rows, "containment").withColumnRenamed("doc_id", "item_id")


def test_index_matches_items_at_threshold_across_sizes_and_offsets():
    items = [generate_text(size, size + 4) for size in [*range(1, 70), 128, 129, 700]]
    index = decontamination.ContainmentIndex(pa.array(items), 0.8, 5)
    for offset in range(0, 70, 3):
        excerpts = [item.rsplit(" ", (item.count(" ") - 3) // 5)[0] for item in items]
        texts = [
            f"{generate_text(offset, offset, 'south')} {excerpt} {generate_text(0, offset % 2 * 300, 'south')}"
            for excerpt in excerpts
        ]
        actual = [
            (text_index, item_index, containment)
            for text_index, item_indices, containments in index.matches(pa.array(texts))
            for item_index, containment in zip(item_indices, containments)
        ]
        assert actual == brute_force_overlaps(enumerate(texts), enumerate(items))
        assert len(actual) >= len(items)


def test_handles_edge_case_documents_and_items_across_blocks(spark):
    question = generate_text(1, 30, "south")
    answer = generate_text(2, 30, "south")
    long_text = EDGE_CASE_TEXTS[-1]
    item_text = f"{question} {answer}"
    items = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        (10, item_text),
        (10, item_text),
        (11, item_text),
        (None, item_text),
    ]
    contaminated = [
        f"{long_text} {item_text}",
        f"{question} {long_text} {answer}",
        item_text.upper().replace(" ", ", "),
    ]
    contaminated[2] = contaminated[2].replace("Ñ", "ñ")
    texts = [
        *EDGE_CASE_TEXTS,
        *contaminated,
        perturb_text(item_text, 0, 1),
        question,
        perturb_text(item_text, 0, 12),
        "one more",
    ]
    rows = [*enumerate(texts), (12, texts[12]), (None, item_text)]
    docs = documents(spark, rows, "item_id", "wanted")
    leaks = decontamination.find_leaks(docs, benchmark(spark, items), block_bytes=2_000)
    assert sorted(leaks.collect()) == brute_force_overlaps(rows, items)
    clean_df = decontamination.drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        None,
        0,
        1,
        2,
        5,
        6,
        7,
        8,
        13,
        14,
    }


def test_finds_items_shorter_than_a_shingle_in_longer_texts(spark):
    items = ["alpha", "beta gamma", "delta epsilon zeta", "eta theta iota kappa"]
    filler = generate_text(0, 200)
    texts = [
        t
        for i in items
        for t in (f"{i} {filler}", f"{filler} {i}, {filler}", f"{filler} {i}")
    ]
    non_matches = [
        "alphabet",
        "gamma beta",
        f"delta epsilon {filler} zeta",
        "eta theta iota",
        "kappa",
    ]
    leaks = decontamination.find_leaks(
        documents(spark, texts + non_matches), benchmark(spark, items)
    )
    assert sorted(leaks.collect()) == [(i, i // 3, 1.0) for i in range(12)]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    for docs, items in (([], ["a b"]), (["a b"], [])):
        leaks = decontamination.find_leaks(
            documents(spark, docs), benchmark(spark, items)
        )
        assert not leaks.collect()


def test_sample_document_leaks_match_brute_force(spark, medium):
    docs, items = (
        [tuple(r.values())[:2] for r in read_rows(medium, t)]
        for t in ("documents", "benchmark")
    )
    pairs = brute_force_overlaps(docs, items)
    actual = collect_by_key(queries.benchmark_leaks(spark, medium), "doc_id")
    assert pairs and len(actual) == len(docs)
    for doc_id, row in actual.items():
        matches = sorted(
            (pair[1:] for pair in pairs if pair[0] == doc_id), key=lambda pair: -pair[1]
        )
        assert [*row.values()] == [
            doc_id,
            bool(matches),
            len(matches),
            *(matches or [(None, None)])[0],
        ]
