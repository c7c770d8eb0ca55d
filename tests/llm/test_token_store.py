import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import dac, queries, token_store
from riskloom.llm.ragged import Ragged
from riskloom.llm.vocabulary import read_tokenizer
from riskloom.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_rows

IDS = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))


def make_encoded_file(ids, widths=dac.CHUNK_WIDTHS):
    tokens = Ragged.of_one(np.array(ids, np.uint32))
    return pa.BufferReader(b"".join(dac.encode_file(np.array([-7]), tokens, widths)))


@settings(deadline=None)
@given(
    st.lists(IDS, max_size=60),
    st.sampled_from([dac.CHUNK_WIDTHS, (1, 1, 2, 4, 8, 8, 8), (4,) * 8]),
)
def test_ids_round_trip_via_full_scan_and_random_access(ids, widths):
    reader = dac.DacReader(make_encoded_file(ids * 20, widths))
    doc_ids, tokens = reader.documents()
    assert (doc_ids.tolist(), tokens.values.tolist()) == ([-7], ids * 20)
    assert [
        reader.token(position) for position in range(19 * len(ids), 20 * len(ids))
    ] == ids
    with pytest.raises(IndexError):
        reader.token(20 * len(ids))


def test_single_token_lookup_reads_few_bytes():
    ids = np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_257
    read_sizes = []
    file = make_encoded_file(ids)

    class ReadTrackingFile:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return file.read_at(size, offset)

    reader = dac.DacReader(ReadTrackingFile())
    position = int(np.flatnonzero(ids > 40_000)[-1])
    assert reader.token(position) == ids[position]
    assert sum(read_sizes) < 300 and file.size() < 1.7 * len(ids)


def test_rejects_unknown_file_format_and_invalid_widths():
    with pytest.raises(ValueError, match="not a token file"):
        dac.DacReader(pa.BufferReader(bytes(100)))
    with pytest.raises(ValueError, match="32 bits"):
        dac.validate_widths((8, 8))


def test_edge_case_rows_are_stored_in_order_with_random_access(
    spark, tokenizer, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "a tie"),
        *((-i, generate_text(i, 90)) for i in range(1, 60)),
    ]
    docs = documents(spark, [*rows, (None, "no id")], "ids", "start")
    folder = f"{tmp_path}/a store"
    token_store.write_tokens(
        docs, folder, read_tokenizer(), 50256, tokens_per_file=1_000
    )
    # Simulate a truncated orphan file left by a failed task.
    (tmp_path / "a store" / "tokens" / "00000000000000-lost.dac").write_bytes(b"cut")

    rows = sorted((doc_id, text or "") for doc_id, text in rows)
    token_lists = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 50256]
        for _, text in rows
    ]
    starts = accumulate(map(len, token_lists), initial=0)
    assert token_store.read_tokens(spark, folder).orderBy("start").collect() == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, token_lists)
    ]
    assert token_store.read_manifest(spark, folder).count() > 10

    sequence = sum(token_lists, [])
    valid_positions = [*range(0, len(sequence), 97), len(sequence) - 1]
    positions_df = create_small_dataframe(
        spark, zip([*valid_positions, 0, -1, len(sequence), None]), "position long"
    )
    assert sorted(token_store.read_tokens_at(positions_df, folder).collect()) == [
        (i, sequence[i]) for i in valid_positions
    ]
    with pytest.raises(FileExistsError):
        token_store.write_tokens(docs, folder, read_tokenizer(), 50256)


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_tokens(documents(spark, []), str(tmp_path), read_tokenizer(), 2)
    assert not token_store.read_tokens(spark, str(tmp_path)).collect()


def test_sample_document_checksums_match_reference(spark, small, tokenizer):
    expected, start = [], 0
    for row in sorted(read_rows(small, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(queries.token_files(spark, small).collect()) == expected
