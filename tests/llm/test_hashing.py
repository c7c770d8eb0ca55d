import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import frames, hashing
from riskloom.llm.components import connected_components, local_connected_components
from riskloom.runtime import create_small_dataframe
from tests.llm.support import (
    reference_connected_components,
    shingles_of,
    split_into_words,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "abcdefgh",
    "😀",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def assert_one_to_one(values, hashes):
    assert (
        len(set(zip(values, hashes, strict=True)))
        == len(set(values))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hashing.word_hashes(pa.array(["skipped", *texts])[1:])
    assert hashed.sizes.tolist() == [len(split_into_words(text)) for text in texts]
    assert_one_to_one(
        [word for text in texts for word in split_into_words(text)],
        hashed.values.tolist(),
    )


@settings(deadline=None)
@given(TEXTS)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = hashing.to_sorted_sets(
        hashing.shingles(hashing.word_hashes(pa.array(texts)), 3)
    )
    actual = [set(hashed.row(i)) for i in range(len(texts))]
    reference = [shingles_of(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in reference for b in reference
    ]


def test_char_ngrams_do_not_cross_normalized_text_boundaries():
    normalized = hashing.fold(
        pa.array(["Ab,  AB!", "", "12", "Жb"]), hashing.letter_table()
    )
    assert ["".join(map(chr, normalized.row(i))) for i in range(4)] == [
        " ab ab ",
        " ",
        " ",
        " жb ",
    ]
    (ngrams,) = hashing.char_ngram_hashes(normalized, [3])
    assert ngrams.sizes.tolist() == [5, 0, 0, 2]
    assert_one_to_one(
        [" ab", "ab ", "b a", " ab", "ab ", " жb", "жb "], ngrams.values.tolist()
    )


def test_partial_counts_sum_correctly_with_low_memory_limit(monkeypatch):
    monkeypatch.setattr(frames, "COUNTS_IN_MEMORY", 6)
    batches = (pa.record_batch({"key": [0, i % 9], "n": [1, 2]}) for i in range(27))
    summed = pa.Table.from_batches(
        frames.merge_partial_counts(batches, ["key"])
    ).to_pandas()
    assert summed.groupby("key").n.sum().tolist() == [33] + [6] * 8


def test_connected_components_handle_long_chain_hot_node_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (700, 701),
        (701, 700),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (800, 800), (None, 801)], "a long, b long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(connected_components(edges_df).collect()) == {
        n: r for n, r in roots.items() if n != r
    }
    assert connected_components(edges_df.limit(0)).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_local_connected_components_match_reference(edges):
    assert local_connected_components(20, *np.array(edges).T).tolist() == [
        *reference_connected_components(range(20), edges).values()
    ]
