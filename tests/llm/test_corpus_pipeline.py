import pytest

import corpus_pipeline
from parcelmart.llm.simhash import near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept int, key string"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(f"w{i * 31 % 97}x{i * j % 89}" for i in range(80 + j)) for j in range(30)]
    rows = [(j, t, "en", f"s{j % 3}", len(t), 7, "k") for j, t in enumerate(texts)]
    rows += [(100 + j, texts[j], None, None, None, None, None) for j in range(5)]  # copies
    rows += [(0, texts[0], "en", "s0", 1, 7, "k"), (None, texts[1], "en", "s1", 1, 7, "k"), (None, "alone " + texts[9][::-1], "en", "s1", 1, 7, "k")]
    rows += [(200, None, "en", "s1", 1, 7, "k"), (201, "", "en", "s1", 1, 7, "k"), (202, "word " * 30_000, "en", "s2", 1, 7, "k")]
    return spark.createDataFrame(rows, DOCS)


def test_stages_keep_the_columns_of_documents(spark, docs, small_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            result = stage(spark, rows, small_dir)
            assert result.dtypes == docs.dtypes
            assert result.count() <= 3 * rows.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).select("doc_id").distinct().count() == 39


def test_all_documents_stay_without_labels(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == docs.count()


def test_rules_drop_short_and_repetitive_texts(spark, docs, small_dir):
    kept = {r.doc_id for r in corpus_pipeline.keep_passing_rules(spark, docs, small_dir).collect()}
    assert kept == {*range(30), *range(100, 105), None}


def test_one_document_of_each_group_stays(spark, docs, small_dir):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir)
    groups = near_duplicates(docs).groupBy("component_id").count().collect()
    assert kept.count() == len(groups) + (None not in {g.component_id for g in groups})
    assert not {r.doc_id for r in kept.collect()} & set(range(100, 105))


def test_different_texts_with_one_id_all_stay(spark, docs):
    texts = [r.text for r in docs.filter("doc_id < 6 and kept = 7 and n_chars > 1").orderBy("doc_id").collect()]
    rows = [(7, t, "en", "s0", len(t), 7, "k") for t in texts] + [(3, texts[0], "en", "s0", 1, 7, "k")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(3, texts[0]), *((7, t) for t in texts[1:])])


def test_run_packs_what_the_stages_keep(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.count() > 100
