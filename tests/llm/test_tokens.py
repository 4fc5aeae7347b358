"""Token ids, token files and packed sequences against plain encoding of each text."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlog.llm import token_shards
from adlog.llm.packing import pack
from adlog.llm.token_shards import read_token_shards, write_token_shards
from adlog.llm.tokens import vocabulary_text
from adlog.llm.wavelet import WaveletMatrix


def made_up_texts(seed, count):
    """Letters, signs, blanks of many kinds and control strings in random order."""
    draw = random.Random(seed)
    parts = ["a", "B", "é", " ", "  ", "\n", "'s", ".", "12", " ", " ", "中", "\t", "🙂", "\x85", "\x1c", "<|endoftext|>", " the"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.choice([0, 1, 5, 60, 700]))) for _ in range(count)]
    return [(i * 7 % count, t) for i, t in enumerate(texts)] + [(1000, None), (1001, ""), (1002, "word " * 3000)]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_str(vocabulary_text())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_files_hold_all_ids_in_order(documents, scratch_dir, plain, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_IDS", 500)
    rows = made_up_texts(1, 200)
    docs = documents(rows).repartition(5)
    write_token_shards(docs, scratch_dir + "/shards")
    got = read_token_shards(docs.sparkSession, scratch_dir + "/shards").collect()
    start = 0
    for row, (doc, text) in zip(sorted(got, key=lambda r: r.start), sorted(rows), strict=True):
        ids = plain(text)
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (doc, start, len(ids), ids)
        start += len(ids)


def test_sequences_hold_every_id_once(documents, plain):
    rows = made_up_texts(2, 300)
    got = pack(documents(rows).repartition(3)).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, text in rows:
        pieces, ids = sorted(by_doc[doc], key=lambda r: r.start), plain(text)
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert sum(p.length for p in pieces) <= 1024
    total = sum(r.length for r in got)
    assert len(by_sequence) <= total / 1024 * 1.03 + 3


def test_odd_rows(documents, scratch_dir):
    rows = [(None, "a"), (5, "b"), (5, "b"), (5, None)]
    docs = documents(rows)
    write_token_shards(docs, scratch_dir + "/odd")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in read_token_shards(docs.sparkSession, scratch_dir + "/odd").collect()) == [(0, 2), (5, 1), (5, 2), (5, 2)]
    assert sorted((r.doc_id or 0, r.length) for r in pack(docs).collect()) == [(0, 2), (5, 1), (5, 2), (5, 2)]
    assert pack(documents([])).count() == 0
    write_token_shards(documents([]), scratch_dir + "/none")
    assert read_token_shards(docs.sparkSession, scratch_dir + "/none").count() == 0


def test_wavelet_matrix_reads_counts_and_finds():
    draw = np.random.default_rng(3)
    for size in (0, 1, 7, 8, 5000):
        ids = draw.integers(0, 40, size).astype(np.uint32) * 1500
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes(), size)
        assert matrix.ids().tolist() == ids.tolist()
        for at in range(0, size, 97):
            places = np.flatnonzero(ids == ids[at]).tolist()
            assert matrix[at] == ids[at]
            assert matrix.count(int(ids[at])) == len(places)
            assert matrix.count(int(ids[at]), at) == places.index(at)
            assert matrix.find(int(ids[at]), places.index(at)) == at
        assert matrix.count(70000) == matrix.count(7) == 0
        assert matrix.find(7) == -1


def test_ids_of_large_vocabularies_survive():
    ids = np.array([0, 70_000, 65_535, 3, 2**31, 70_000], np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert WaveletMatrix.from_bytes(matrix.to_bytes(), len(ids)).ids().tolist() == ids.tolist()
