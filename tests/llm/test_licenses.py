import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmart.llm.licenses import (
    BASE_PHRASES, FREEDOM, NO_NOTICE, NOTICES, document_licences, evaluate_expression, licence_notices, scan_licences,
)
from parcelmart.session import new_work_dir


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        (b" mit", {"mit"}, 1.0),
        (b" mit or gpl-3.0-only", {"mit", "gpl"}, 1.0),
        (b" mit and gpl-3.0-only", {"mit", "gpl"}, 0.5),
        (b" agpl-3.0 or mit and gpl-2.0", {"agpl", "mit", "gpl"}, 0.5),  # `and` binds tighter
        (b" (agpl-3.0 or mit) and gpl-2.0", {"agpl", "mit", "gpl"}, 0.5),
        (b" (mit or gpl-2.0) and agpl-3.0", {"agpl", "mit", "gpl"}, 0.4),
        (b" gpl-2.0 with classpath-exception-2.0 or cc-by-nc-4.0", {"gpl", "cc-by-nc"}, 0.5),
        (b" 0bsd or isc", {"0bsd", "isc"}, 1.0),
        (b" unlicense and zlib", {"unlicense", "zlib"}, 1.0),
        (b" home-made.", {"other"}, 0.3),
        (b" mit or", {"mit"}, 1.0),
        (b" mit some more words", {"mit"}, 1.0),
        (b" ((mit", {"mit"}, 1.0),
    ],
)
def test_expressions(expression, labels, freedom):
    assert evaluate_expression(expression) == (labels, freedom)


def test_no_expression():
    assert evaluate_expression(b"\nmit") is None
    assert evaluate_expression(b" or )") is None
    assert evaluate_expression(b"(" * 100_000) is None


def test_places_are_counted_in_words():
    text = "Ünder CC-BY, or the GNU General\nPublic  License. cc by; All rights reserved! xcc by"
    assert scan_licences(text.encode()) == (16, 4, 1, 11, "cc-by,gpl,reserved", "cc-by,gpl,reserved", 0.0)


def test_identifier_tag_adds_labels():
    found = scan_licences(b"code\n// SPDX-License-Identifier: (MIT OR Apache-2.0)\nmore gpl words")
    assert found == (12, 0, None, None, "", "apache,mit", 1.0)


def test_odd_texts(spark):
    rows = [(None, 1), ("", 1), ("x " * 200_000 + "all rights reserved", 1)]
    found = [r[0] for r in spark.createDataFrame(rows, "text string, score int").select(licence_notices("text")).collect()]
    assert [(r.n_words, r.n_base, r.first_word, r.score) for r in found] == [
        (0, 0, None, NO_NOTICE), (0, 0, None, NO_NOTICE), (200_003, 1, 200_000, 0.0),
    ]


def scan_by_hand(text):
    """Look for every notice at every word in turn."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    found = [(i, p) for i in range(len(words)) for p in NOTICES if words[i : i + p.count(" ") + 1] == p.split()]
    base = [(i, BASE_PHRASES[p]) for i, p in found if p in BASE_PHRASES]
    labels, places = {NOTICES[p] for _, p in found}, [i for i, _ in base]
    return (
        len(words), len(base), min(places, default=None), max(places, default=None), ",".join(sorted({b for _, b in base})),
        ",".join(sorted(labels)), min((FREEDOM[label] for label in labels), default=NO_NOTICE),
    )


pieces = st.sampled_from([*NOTICES, *BASE_PHRASES, "GNU Affero", "cc", "by", "sa", "license", "All Rights", "reserved", "é", "İK", "x1"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(pieces, st.sampled_from([" ", "-", ",\n", "", "\u00a0", "\u2014"])), max_size=12))
def test_notices_are_those_found_word_by_word(parts):
    text = "".join(piece + space for piece, space in parts)
    assert scan_licences(text.encode()) == scan_by_hand(text)


def test_licences_quoted_by_their_text():
    # Beginnings of well-known licences.
    mit = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software'
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    unlicense = "This is free and unencumbered software released into the public domain."
    assert [scan_licences(t.encode())[5:] for t in (mit, isc, unlicense)] == [("mit", 1.0), ("isc", 1.0), ("public-domain,unlicense", 1.0)]


def test_every_document_is_scanned(spark):
    texts = ["MIT Licence", None, "", "CC BY-NC 4.0", "CC BY-NC 4.0", "nothing"]
    folder = new_work_dir(spark, "documents")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    assert sorted(map(tuple, document_licences(spark, folder).collect())) == [(i, *scan_by_hand(t)) for i, t in enumerate(texts)]
