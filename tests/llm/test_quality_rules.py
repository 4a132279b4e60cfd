from hypothesis import given
from hypothesis import strategies as st

from parcelmart.llm.quality_rules import host_verdicts, judge_documents, measure_text, text_measures

SPACE = " \t\n\v\f\r"


def measured_plainly(text):
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, sum(line in lines[:i] for i, line in enumerate(lines)), len(inside)


@given(st.text(alphabet="ab é  \n\t#|漢", max_size=60))
def test_measures_match_plain_counting(text):
    assert measure_text(text.encode()) == measured_plainly(text)


def test_a_host_is_judged_by_its_documents(spark):
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [("new", True)] + [(None, True)]
    rows += [(f"good{i}", j < 5) for i in range(8) for j in range(100)]
    verdicts = {r.host: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert not verdicts["bad"].host_kept and verdicts["good1"].host_kept
    assert verdicts["new"].host_kept and verdicts["new"].failure_rate < 0.6  # one document says little
    assert None not in verdicts


def test_kept_documents(spark):
    good, short = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(1, good, "a"), (2, short, "a"), (3, None, "a"), (4, good, None), (5, "same words again " * 30, "a"), (1, good, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
    judged = judge_documents(docs.select("doc_id", "host", text_measures("text").alias("m")).select("doc_id", "host", "m.*"))
    assert sorted((r.doc_id, r.base_failed) for r in judged.collect()) == [(1, False), (1, False), (2, True), (3, True), (4, False), (5, True)]
    assert all(not r.kept for r in judged.collect() if r.base_failed)
    assert judge_documents(judged.select("host", "n_words", "n_repeat_words").limit(0)).count() == 0
