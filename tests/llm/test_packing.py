import math
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelmart.llm.packing import best_fit, cut_pieces, pack_documents, pack_pieces, text_ids

FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def ids_of(text):
    return text_ids(text, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).tolist()


@settings(max_examples=400)
@given(st.text(alphabet="ab'sé漢1٣ \n\t\r\x1c\x85 　.,!🙂", max_size=40))
def test_ids_equal_those_of_the_whole_text(text):
    assert ids_of(text) == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_ids_of_special_and_long_texts():
    for text in ("", " ", "a <|endoftext|> b<|endoftext|>", "it's  we'll   x", "ab" * 20_000, " " * 500_000 + "x", "the word " * 5000):
        assert ids_of(text) == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_only_the_first_piece_is_short():
    assert cut_pieces(b"...." * 2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)]
    assert cut_pieces(b"...." * 2048, 1024) == [(0, 1024), (1024, 1024)]
    assert cut_pieces(b"...." * 3, 1024) == [(0, 3)]


def test_every_capacity_holds():
    random = np.random.default_rng(1)
    lengths = random.integers(1, 100, 500)
    sizes = np.stack([lengths, np.ones(500), lengths**2], 1)
    capacity = np.array([100.0, 3, 6000])
    small = sizes[sizes[:, 2] <= 6000]
    bins = best_fit(small, capacity, np.array([1, 0.5, 0.5]))
    for column, most in zip(small.T, capacity):
        assert np.bincount(bins, column).max() <= most
    alone = best_fit(sizes, np.array([100.0, 500, 1e6]), np.array([1, 0.001, 0.001]))
    assert alone.max() + 1 <= 1.05 * math.ceil(sizes[:, 0].sum() / 100)


def test_packed_documents_are_whole(spark):
    rows = [(i, "some words of text " * (i * 37 % 400), 1) for i in range(150)] + [(None, None, 1), (500, "", 1), (500, "", 1)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset int"), with_ids=True).collect()
    pieces, sequences = {}, {}
    for row in packed:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
        assert row.ids_crc32 == zlib.crc32(row.ids) and len(row.ids) == 4 * row.length
    for doc_id, text, _ in rows[:150]:
        ids = b"".join(bytes(r.ids) for r in sorted(pieces[doc_id], key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*TOKENIZER.encode(text, add_special_tokens=False).ids, 2]
    for rows_ in sequences.values():
        at = 0
        for row in sorted(rows_, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 1024
    assert len(sequences) <= math.ceil(sum(r.length for r in packed) / 1024) + 2


def test_nothing_to_pack(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    pieces = spark.createDataFrame([(1, 0, 0, 4), (1, 1, 0, 4)], "doc_id long, piece int, ids_crc32 long, length long")
    assert {r.sequence_id for r in pack_pieces(pieces, max_tokens=4).collect()} == {0, 1}
