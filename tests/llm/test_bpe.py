import hashlib
import os
import subprocess
import sys
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from riskloom.llm import bpe, presplit, queries
from riskloom.llm.bpe_automaton import compile_merges
from riskloom.llm.vocabulary import Vocabulary, parse_vocabulary, read_tokenizer
from riskloom.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_by_key, read_rows, collect_rows

TEXT_FRAGMENTS = [
    *"a S s t l 1 ½ # * . é 中 😀 ' 'll 're <|endoftext|> <|endof text|>".split(),
    *" \n\t\xa0\x1c",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    splitter = presplit.WordSplitter(vocabulary.added)
    return presplit.TextEncoder(splitter, compile_merges(vocabulary).encode)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@st.composite
def vocabularies(draw):
    spellings = [bytes([byte]) for byte in range(256)]
    merges = []
    token_ids = [*b"ab"]
    for _ in range(draw(st.integers(0, 14))):
        left = draw(st.sampled_from(token_ids))
        right = draw(st.sampled_from(token_ids))
        if spellings[left] + spellings[right] not in spellings:
            merges.append((left, right, len(spellings)))
            token_ids.append(len(spellings))
            spellings.append(spellings[left] + spellings[right])
    return Vocabulary(spellings, merges, {})


def apply_merges_sequentially(vocabulary, word):
    tokens = "".join(map(chr, word))
    for left, right, merged in vocabulary.merges:
        tokens = tokens.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, tokens))


@settings(deadline=None)
@given(vocabularies())
def test_automaton_matches_sequential_merges(vocab):
    automaton = compile_merges(vocab)
    words = [
        bytes(word) for length in range(1, 8) for word in product(b"ab", repeat=length)
    ]
    actual = automaton.encode(pa.array(words)).to_lists().to_pylist()
    assert actual == [apply_merges_sequentially(vocab, word) for word in words]
    for first, second in product(
        {token for path in actual for token in path}, repeat=2
    ):
        pair_tokens = apply_merges_sequentially(
            vocab, vocab.spellings[first] + vocab.spellings[second]
        )
        has_arc = automaton.has_arc(automaton.target[[first]], np.array([second]))[0]
        assert has_arc == (pair_tokens == [first, second])


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_library_on_edge_cases(encoder, tokenizer, texts):
    actual = encoder.encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [encode_with_library(tokenizer, text) for text in texts]


def test_pre_tokenization_matches_library_across_code_points(vocabulary, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    texts = ["".join(map(chr, batch)) for batch in batched(code_points, 1_000)]
    words, _ = presplit.WordSplitter(vocabulary.added).split(pa.array(texts))
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    assert [len(word) for word in words.to_pylist()] == [
        len(w) for t in texts for w, _ in split(t)
    ]


def test_word_cache_eviction_preserves_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(presplit, "REMEMBERED_BYTES", 2_000)
    for text in (generate_text(seed, 100) + "<|endoftext|>" for seed in range(8)):
        assert encoder.encode(pa.array([text])).values.tolist() == encode_with_library(
            tokenizer, text
        )


def test_encoder_unpickles_without_package_installed(encoder):
    script = "import pickle, sys; sys.modules['riskloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(encoder), check=True
    )


def test_round_trip_handles_edge_cases_duplicates_and_column_collisions(
    spark, vocabulary, tokenizer
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id <|endoftext|>")]
    docs = documents(spark, rows, "ids", "DECODED", "_")
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert [
        (row["doc_id"], row["ids"], row["decoded"], row["_"])
        for row in collect_rows(result)
    ] == [
        (doc_id, encode_with_library(tokenizer, text), text or "", "junk")
        for doc_id, text in rows
    ]
    assert bpe.round_trip(docs, vocabulary).collect() == result.collect()
    assert not bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).collect()


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, tokenizer):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert bpe.encode(invalid_df, vocabulary).first().ids == encode_with_library(
        tokenizer, "a\ufffdb"
    )


def test_decode_handles_truncated_null_and_unknown_ids(spark, vocabulary, tokenizer):
    truncated_ids = encode_with_library(tokenizer, "a 😀")[:-1]
    ids_df = create_small_dataframe(
        spark,
        [[truncated_ids], [None], [[]], [[64, None, -1, 10**6, 65]]],
        "ids array<int>",
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()]
    assert decoded == [tokenizer.decode(truncated_ids), "", "", "ab"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        parse_vocabulary(
            read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
        )


def test_sample_document_digests_match_reference(spark, small, tokenizer):
    actual = collect_by_key(queries.bpe_round_trip(spark, small), "doc_id")
    for row in read_rows(small, "documents"):
        ids = encode_with_library(tokenizer, row["text"])
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), row["text"])
        )
        assert [*actual.pop(row["doc_id"]).values()] == [
            row["doc_id"],
            len(ids),
            *digests,
        ]
    assert not actual
