"""Tests that written token files exactly match the tokenizer's output for each full text."""

import os
import random
import zlib
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose, read_table_rows
from twinledger.llm import encoding
from twinledger.llm.encoding import Encoder
from twinledger.llm.queries import token_export
from twinledger.llm.token_files import (
    TokenPartReader,
    read_token_files,
    write_token_files,
)

WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = WORD_BPE_PATH.with_name("byte_bpe_50k.json")


def encode_reference(texts, tokenizer_path=WORD_BPE_PATH, end_id=1):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def build_expected_records(doc_ids, token_ids_per_doc):
    start_offsets = accumulate(map(len, token_ids_per_doc), initial=0)
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for doc_id, start, ids in zip(doc_ids, start_offsets, token_ids_per_doc)
    ]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    for name, limit in (
        ("_SLICE_BYTES", 500),
        ("_MEMORY_BYTES", 3_000),
        ("_WORDS_PER_GATHER", 7),
    ):
        monkeypatch.setattr(encoding, name, limit)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0 \x00'.!7eéΣİ中😀́",
        "'s",
        "It",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(600)]
    actual = [
        ids[start:end].tolist()
        for ids, end_offsets in Encoder(WORD_BPE_PATH, 1, by_word=True).encode(
            pa.array(texts)
        )
        for start, end in pairwise([0, *end_offsets])
    ]
    assert actual == encode_reference(texts)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="keeps white space"):
        Encoder(BYTE_BPE_PATH, 1, by_word=True)


@pytest.mark.parametrize(("end_id", "id_type"), [(50_256, "<u2"), (2**31, "<u4")])
def test_parts_are_flat_files_with_contiguous_offsets(spark, tmp_path, end_id, id_type):
    rows = [(i, prose(i % 50, i)) for i in range(300)]
    expected = encode_reference([text for _, text in rows], BYTE_BPE_PATH, end_id)
    output_dir = tmp_path / "a b é"
    encoder = Encoder(BYTE_BPE_PATH, end_id)
    docs_df = create_documents_df(spark, rows[::-1])
    manifest_df = write_token_files(docs_df, str(output_dir), encoder, part_bytes=4_000)
    parts = sorted(manifest_df.collect())
    token_ids = []
    start_offsets = []
    assert len(parts) > 10
    for part in parts:
        assert part.base == len(token_ids)
        token_ids += np.memmap(
            output_dir / f"{part.part:06d}.tokens", id_type, "r"
        ).tolist()
        offsets = np.memmap(output_dir / f"{part.part:06d}.offsets", "<u8", "r")
        start_offsets += (offsets[:-1] + part.base).tolist()
    assert token_ids == list(chain(*expected))
    assert start_offsets == list(accumulate(map(len, expected[:-1]), initial=0))

    reader = TokenPartReader(str(output_dir), parts[1].part, parts[1].token_bytes)
    assert reader.tokens(2, 3).tolist() == expected[reader.doc_ids[2]]
    assert sorted(
        read_token_files(spark, str(output_dir)).collect()
    ) == build_expected_records(range(300), expected)


def test_edge_case_rows_round_trip(spark, odd_docs, tmp_path):
    (tmp_path / "000000.tokens").write_bytes(b"left by a run that was stopped")
    write_token_files(odd_docs, str(tmp_path), Encoder(WORD_BPE_PATH, 1, by_word=True))
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    expected = build_expected_records(
        [row[0] for row in sorted_rows], encode_reference(row[1] for row in sorted_rows)
    )
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected


def test_empty_export_is_complete_and_cannot_be_overwritten(
    spark, no_docs, odd_docs, tmp_path
):
    encoder = Encoder(WORD_BPE_PATH, 1)
    assert write_token_files(no_docs, str(tmp_path), encoder).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(tmp_path), encoder)


def test_token_export_round_trips_corpus(spark, typical_dir):
    source_rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(typical_dir, "documents")
    )
    doc_ids, texts = zip(*source_rows)
    expected = [
        row[:4] for row in build_expected_records(doc_ids, encode_reference(texts))
    ]
    assert sorted(token_export(spark, typical_dir).collect()) == expected
