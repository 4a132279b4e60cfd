import hashlib
import re

import pytest

from parcelmart.llm.fill_in_middle import FillInMiddle, rearranged_documents

# Made up for the test: plain, odd and very long texts.
TEXTS = [
    "A few words, and 漢字\r\n\tmore 🙂 text.", "", None, "word", " ", "a<b<S", "x<P", "holds <M> itself", "a\x00b", "\n\n", "é" * 50,
    "the quick brown fox\n" * 20_000,
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(doc_id, text):
    """Cut and put together step by step, from the text's units in a list."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digits = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digits[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, len(units), "plain", None, None, sha(text), sha(text))
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, len(units), form, len(prefix), len(middle), sha(output), sha(text))


def test_every_document_is_cut_as_by_hand_and_comes_back(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(TEXTS * 6)] + [(3, "same id"), (3, "same id"), (None, "no id"), (-4, "below zero")]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in rearranged_documents(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted((by_hand(*r) for r in rows), key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert rearranged_documents(spark, str(tmp_path)).count() == 0


def test_other_marks_and_shares(spark):
    rule = FillInMiddle(seed=7, plain_percent=0, suffix_first_percent=100, prefix_mark="[pre.]", suffix_mark="(suf)", middle_mark="{mid}")
    docs = spark.createDataFrame([(i, f"some words {i} [pre") for i in range(40)], "id long, text string")
    new = docs.select("text", rule.column("text", "id").alias("new"))
    rows = new.select("text", "new.form", "new.output", rule.restored(new["new.output"], new["new.form"]).alias("back")).collect()
    assert all(r.form == "spm" and r.back == r.text and r.output.startswith("(suf)") for r in rows)


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("", "b", "c"), ("ab", "bc", "d"), ("aba", "x", "y"), ("a", "bab", "c")])
def test_marks_that_could_overlap_are_refused(marks):
    with pytest.raises(ValueError):
        FillInMiddle(prefix_mark=marks[0], suffix_mark=marks[1], middle_mark=marks[2])
