"""Licence notices in texts: phrases and identifier tags found by Aho-Corasick, expressions by shunting-yard."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.tables import per_text

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further notices, found in the same pass: licences by name, and by what their texts begin with or state.
NOTICE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted": "isc",
    "zlib license": "zlib",
    "without any express or implied warranty in no event will the authors be held liable": "zlib",
    "boost software license": "bsl",
    "permission is hereby granted free of charge to any person or organization obtaining a copy": "bsl",
    "unlicense org": "unlicense",
    "free and unencumbered software released into the public domain": "unlicense",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public license": "eupl",
    "open font license": "ofl",
    "artistic license": "artistic",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "server side public license": "sspl",
    "business source license": "busl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons zero": "cc0",
    "cc0": "cc0",
    "no rights reserved": "cc0",
    "public domain": "public-domain",
}
# The British spelling of every notice names the same licence.
NOTICES = {
    spelling: label
    for phrase, label in {**BASE_PHRASES, **NOTICE_PHRASES}.items()
    for spelling in (phrase, phrase.replace("license", "licence"))
}
TAG = "spdx license identifier"

# How freely text under a licence may be reused, from 0 to 1.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "0bsd": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "zlib": 1.0, "bsl": 1.0,
    "x11": 1.0, "ncsa": 1.0, "postgresql": 1.0, "python": 1.0, "psf": 1.0, "wtfpl": 1.0, "apache": 1.0,
    "cc-by": 0.9, "artistic": 0.8, "ofl": 0.8, "mpl": 0.7, "epl": 0.7, "cddl": 0.7,
    "cc-by-sa": 0.6, "lgpl": 0.6, "eupl": 0.5, "gpl": 0.5, "gfdl": 0.5, "agpl": 0.4, "sspl": 0.3, "other": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "busl": 0.2, "reserved": 0.0,
}
NO_NOTICE = 0.5

# Bytes that separate words: ASCII apart from digits and lower-case letters.
SPACED = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))
TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
PRECEDENCE = {b"or": 1, b"and": 2, b"with": 3}


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def licence_family(identifier: str) -> str:
    """The label of a licence identifier: its longest known beginning, else ``other``."""
    known = [label for label in FREEDOM if identifier == label or identifier.startswith(f"{label}-")]
    return max(known, key=len, default="other")


def evaluate_expression(text: bytes) -> tuple[set[str], float] | None:
    """Licences named in the expression that ``text`` begins with, and the freedom it grants.

    ``or`` grants the freer side and ``and`` the stricter one; ``with`` adds an
    exception to a licence, which leaves its freedom as it is. Reading ends where
    the expression does. An expression cut short is evaluated as far as it is
    complete; None if there is none.
    """
    labels, values, operators = set(), [], []

    def apply() -> None:
        operator = operators.pop()
        if operator in PRECEDENCE and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({b"or": max, b"and": min}.get(operator, lambda a, _: a)(left, right))

    position, operand_next, after_with = 0, True, False
    while found := TOKEN.match(text, position):
        token = found[1]
        if token in PRECEDENCE or token == b")":
            if operand_next or (token == b")" and b"(" not in operators):
                break
            least = PRECEDENCE.get(token, 0)
            while operators and PRECEDENCE.get(operators[-1], -1) >= least:
                apply()
            if token == b")":
                operators.pop()
            else:
                operators.append(token)
                operand_next, after_with = True, token == b"with"
        elif not operand_next:
            break
        elif token == b"(":
            operators.append(token)
        else:
            label = licence_family(token.decode().rstrip(".:-"))
            values.append(FREEDOM[label])
            if not after_with:
                labels.add(label)
            operand_next = after_with = False
        position = found.end()
    while operators:
        apply()
    return (labels, values[0]) if values else None


def scan_licences(text: bytes) -> tuple:
    """Counts, places, labels and freedom of the notices in a text."""
    lowered = text.lower()
    spaced = lowered.translate(SPACED)
    words = spaced.split()
    found = [(end, phrase) for end, phrase in _automaton().iter(" " + b" ".join(words).decode("latin-1") + " ")]
    if not found:
        return len(words), 0, None, None, "", "", NO_NOTICE

    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.searchsorted(starts, [end for end, _ in found])
    base, labels, freedom, tags = [], set(), [], []
    for end, (_, phrase) in zip(ends.tolist(), found):
        if phrase == TAG:
            tags.append(end)
            continue
        if phrase in BASE_PHRASES:
            base.append((end - phrase.count(" ") - 1, BASE_PHRASES[phrase]))
        labels.add(NOTICES[phrase])
    freedom += [FREEDOM[label] for label in labels]
    if tags:
        is_word = np.frombuffer(b" " + spaced + b" ", np.uint8) != 0x20
        word_ends = np.flatnonzero(is_word[:-1] & ~is_word[1:])
        for tag in tags:
            after = int(word_ends[tag - 1])
            if lowered[after : after + 1] == b":" and (result := evaluate_expression(memoryview(lowered)[after + 1 :])):
                labels |= result[0]
                freedom.append(result[1])
    places = [place for place, _ in base]
    return (
        len(words),
        len(base),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted({label for _, label in base})),
        ",".join(sorted(labels)),
        min(freedom, default=NO_NOTICE),
    )


def licence_notices(text: str) -> Column:
    """A struct describing the licence notices in a text column.

    A-Z are lower-cased, and words are runs of letters, digits and non-ASCII
    characters. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover
    the base phrases. ``labels`` adds further notices and the licences of identifier
    tags. ``score`` is the freedom granted by all notices together, from 0 (all
    rights reserved) to 1; a text without any, an empty one or a null gets 0.5.
    """
    scan = per_text(
        scan_licences, n_words="long", n_base="long", first_word="long", last_word="long",
        base_labels="string", labels="string", score="double",
    )
    return scan(F.col(text))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", licence_notices("text").alias("found")).select("doc_id", "found.*")
