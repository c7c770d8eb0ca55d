import random
from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm import buckets, frames, jaccard, queries
from riskloom.llm.hashing import mix64
from riskloom.llm.partenum import EMPTY, PartEnum
from riskloom.llm.ragged import Ragged
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    shingles_of,
)
from tests.support import read_rows, measure_row_io


def compute_signatures(scheme, sets, frequency_levels):
    hashed = Ragged.joined(
        [Ragged.of_one(mix64(np.array(list(elements), np.uint64))) for elements in sets]
    )
    signatures = defaultdict(set)
    for set_index, signature, _ in zip(*scheme.signatures(hashed, frequency_levels)):
        signatures[set_index].add(signature)
    return signatures


def expected_groups(texts, percent=80):
    sets = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    roots = support.reference_connected_components(
        sets, support.find_similar_pairs(sets, percent)
    )
    return sorted(
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in sets.items()
    )


def groups(docs, *args):
    clusters_df = jaccard.cluster_by_jaccard(docs, *args)
    return sorted(clusters_df.select("doc_id", "n_shingles", "component_id").collect())


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(80, 4, 2, 1), PartEnum(35, 2, 0, 2), PartEnum(100, 3, 1, 1)],
)
def test_sets_at_threshold_share_a_signature_for_any_frequency_order(scheme):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 140), 255, 256, 257, 320, 1025]:
        n_different, sets = union_size * (100 - scheme.percent) // 100, []
        for start in rng.integers(1, 1 << 60, 30).tolist():
            offset = int(rng.choice([0, rng.integers(n_different + 1)]))
            sets += [
                range(start + offset, start + union_size),
                range(start, start + union_size - n_different + offset),
            ]
        signatures = compute_signatures(
            scheme, sets, rng.choice([0, 0, 3, 9], 64).astype(np.uint8)
        )
        assert all(signatures[i] & signatures[i + 1] for i in range(0, len(sets), 2))


def test_unrelated_sets_share_no_signature_despite_common_boilerplate():
    boilerplate = range(1, 101)
    frequency_levels = np.zeros(1 << 20, np.uint8)
    frequency_levels[mix64(np.array(boilerplate, np.uint64)) % (1 << 20)] = EMPTY - 1
    sets = [[*boilerplate, *range(1000 * i, 1000 * i + 100)] for i in range(1, 300)]
    signatures = compute_signatures(PartEnum(), sets, frequency_levels).values()
    assert len(set().union(*signatures)) == sum(map(len, signatures))


def test_deduplication_handles_edge_cases_ties_and_column_collisions(spark):
    words = generate_text(1, 104).split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        " ".join(words),
        at_threshold,
        below_threshold,
        "ÜNÏ",
        "ünï",
    ]
    texts += [
        EDGE_CASE_TEXTS[-1] + " and more",
        "one\ttwo  three",
        "One two three",
        "one two three four",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    docs = documents(spark, rows, "size", "root", "component_id", "row", "wanted")
    expected = expected_groups(dict(enumerate(texts)))
    clusters_df = jaccard.cluster_by_jaccard(docs)
    assert sorted(clusters_df.drop("n_rows").collect()) == expected
    assert [root for _, _, root in expected[11:14]] == [11, 11, 13]

    deduplicated_df = jaccard.deduplicate_by_group(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, *(doc_id for doc_id, _, root in expected if doc_id == root)]


def test_empty_input_returns_no_groups(spark):
    assert groups(documents(spark, [])) == []


@pytest.mark.parametrize("percent", [80, 55])
def test_sparse_clusters_and_chains_stay_connected(spark, monkeypatch, percent):
    monkeypatch.setattr(buckets, "FIRST_OUTSIDERS", 2)
    monkeypatch.setattr(buckets, "GROWTH", 5)
    monkeypatch.setattr(jaccard, "HOT_MEMBERS", 20)
    monkeypatch.setattr(jaccard, "HOT_COMMONNESS", 5)
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 10)
    texts = [
        perturb_text(generate_text(i % 3, 120), i, 1 + i % 5) for i in range(240)
    ] + [generate_text(9, 200)]
    for step in range(40):
        texts.append(perturb_text(texts[-1], step, 3))
    random.Random(0).shuffle(texts)
    expected = expected_groups(dict(enumerate(texts)), percent)
    assert groups(documents(spark, texts), PartEnum(percent)) == expected


def test_shuffle_scales_linearly_with_near_duplicate_cluster_size(spark):
    def run(size):
        texts = [perturb_text(generate_text(0, 110), i, 1) for i in range(size)] + [
            generate_text(0, 110)
        ] * size
        assert {row.component_id for row in groups(documents(spark, texts))} == {0}

    small_shuffle, large_shuffle = (
        measure_row_io(spark, lambda: run(size))["shuffled"] for size in (300, 1_500)
    )
    assert large_shuffle < 7 * small_shuffle


def test_sample_document_groups_match_brute_force(spark, medium):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium, "documents")}
    assert sorted(
        queries.near_duplicate_groups(spark, medium).collect()
    ) == expected_groups(texts)
