"""Token ids of whole texts, from a byte-level BPE vocabulary file of the ``tokenizers`` library.

Such a vocabulary first splits a text into words, numbers, signs and blanks, and merges within
these only. So a text is the chain of pieces between such splits, and pieces repeat a lot: each
slice of texts encodes every distinct piece once, and puts the ids of whole texts together.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adlog.llm.text import ragged, slices, span_codes, text_bytes

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
SLICE_BYTES = 4 << 20
CHUNK_PIECES = 1 << 14

_BYTES = np.arange(256)
# Bytes that surely begin a character other than a blank. Left out: ASCII blanks and controls, and
# the lead bytes of characters among which Unicode has further blanks.
_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_WORD = np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_WORD & (_BYTES != ord("'"))
_SPACE, _LINE = 0x20, 0x0A


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file as text, which tasks receive with their code.

    Without a path it is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def _loaded(vocabulary: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and how many bytes each id stands for."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # whole texts with their strings don't get here
    width = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(token)
    return tokenizer, width


class _Recent:
    """The ids of pieces met lately, by hash. A new piece takes the place of an older one with its slot."""

    SLOTS = 1 << 20
    WIDTH = 8

    def __init__(self) -> None:
        self.code = np.zeros(self.SLOTS, np.uint64)
        self.count = np.zeros(self.SLOTS, np.uint8)
        self.ids = np.zeros((self.SLOTS, self.WIDTH), np.uint32)


@lru_cache(1)
def _recent(vocabulary: str) -> _Recent:
    return _Recent()


def _word_ends(data: np.ndarray) -> np.ndarray:
    """True for bytes that end a letter or digit: those of ASCII, and Latin letters led by 0xC3."""
    ends = _WORD[data]
    ends[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return ends


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin, and the end: places at which the vocabulary splits for sure."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        ends, last, here = _word_ends(data), data[:-1], data[1:]
        cut[:-2] = (last == _SPACE) & _VISIBLE[here]
        cut[1:-1] |= ends[:-1] & (_SIGN[here] | (here == _LINE))
        cut[2:-1] |= (last[1:] == _LINE) & _VISIBLE[here[1:]] & (ends | _SIGN[data])[:-2]
    cut[offsets] = True
    return np.flatnonzero(cut)


def _piece_ids(data: np.ndarray, size: np.ndarray, vocabulary: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct pieces: one array, and where in it each piece's begin and how many there are."""
    tokenizer, width = _loaded(vocabulary)
    encoded = lambda texts: [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    lengths, padded = np.diff(size), np.append(data, np.zeros(2, np.uint8))
    first, second = padded[size[:-1]], padded[size[:-1] + 1]
    recent, codes = _recent(vocabulary), span_codes(data, size[:-1], size[1:])
    slot = (codes % np.uint64(recent.SLOTS)).astype(np.int64)
    known = (recent.code[slot] == codes) & (lengths > 0)
    start, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made, total = [], 0
    # Words can be encoded as one long text: they part at the space, or else at a line end put before each.
    spaced = ~known & (lengths > 1) & (first == _SPACE) & _VISIBLE[second]
    bare = ~known & (lengths > 0) & _WORD[first] & np.append(_word_ends(data), False)[size[1:] - 1]
    for group, lead in ((np.flatnonzero(spaced), 0), (np.flatnonzero(bare), 1)):
        for chunk in (group[i : i + CHUNK_PIECES] for i in range(0, len(group), CHUNK_PIECES)):
            spans = lengths[chunk] + lead
            joined = padded[ragged(size[chunk] - lead, spans)]
            if lead:
                joined[np.cumsum(spans) - spans] = _LINE
            ids = encoded([joined.tobytes().decode()])[0]
            ends = np.searchsorted(np.cumsum(width[ids]), np.cumsum(spans)) + 1
            count[chunk] = np.diff(ends, prepend=0) - lead
            start[chunk] = total + ends - count[chunk]
            made.append(ids)
            total += len(ids)
    others = np.flatnonzero(~known & ~spaced & ~bare)
    alone = encoded([data[size[i] : size[i + 1]].tobytes().decode() for i in others])
    count[others] = [len(x) for x in alone]
    start[others] = total + np.cumsum(count[others]) - count[others]
    ids = np.concatenate([np.zeros(0, np.uint32), *made, *alone])
    old = np.flatnonzero(known)
    count[old] = recent.count[slot[old]]
    start[old] = len(ids) + np.arange(len(old)) * recent.WIDTH
    ids = np.concatenate((ids, recent.ids[slot[old]].ravel()))
    short = np.flatnonzero(~known & (count > 0) & (count <= recent.WIDTH))
    _, last = np.unique(slot[short], return_index=True)
    short = short[last]
    columns = np.minimum(np.arange(recent.WIDTH), count[short, None] - 1)
    recent.code[slot[short]], recent.count[slot[short]] = codes[short], count[short]
    recent.ids[slot[short]] = ids[start[short, None] + columns]
    return ids, start, count


@lru_cache(2)
def _unsplit(vocabulary: str) -> tuple[Tokenizer, list[str]]:
    """The tokenizer as it is, and the strings for which it has an id of their own wherever they stand."""
    tokenizer = Tokenizer.from_str(vocabulary)
    return tokenizer, [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def encode(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and where each text's begin; every text ends with ``END_ID``."""
    tokenizer, marks = _unsplit(vocabulary)
    marked = np.zeros(len(texts), bool)
    for mark in marks:
        marked |= pc.match_substring(texts, mark).fill_null(False).to_numpy(zero_copy_only=False)
    if not marked.any():
        return _encode(texts, vocabulary)
    ids, first = _encode(pc.if_else(pa.array(marked), pa.scalar("", texts.type), texts), vocabulary)
    parts = np.split(ids, first[1:-1])
    for i in np.flatnonzero(marked):
        parts[i] = np.array([*tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, END_ID], np.uint32)
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _encode(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`encode`, for texts without strings that have an id of their own."""
    data, offsets = text_bytes(texts)
    at = _pieces(data, offsets)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    ids, start, count = _piece_ids(*text_bytes(coded.dictionary), vocabulary)
    # One more piece per text: its end.
    text_end = np.searchsorted(at[:-1], offsets[1:])
    order = np.insert(coded.indices.to_numpy(zero_copy_only=False), text_end, len(count))
    start, count = np.append(start, len(ids)), np.append(count, 1)
    out = np.append(ids, np.uint32(END_ID))[ragged(start[order], count[order])]
    total = np.concatenate(([0], np.cumsum(count[order])))
    return out, np.concatenate(([0], total[text_end + np.arange(1, len(texts) + 1)]))


def encoded_slices(batches: Iterable[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Every slice of the rows with its ids and their offsets."""
    for batch in slices(batches, limit=SLICE_BYTES):
        yield batch, *encode(batch.column("text"), vocabulary)
