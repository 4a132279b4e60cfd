import pytest

from parcelmart.operators.dedupe import keep_first, keep_first_of_stored
from parcelmart.plans import star
from parcelmart.session import checkpoint_root, list_dir, new_work_dir
from tests.rows import quality_rows, raw_frame
from tests.test_warehouse import fresh, load_rows

KEY, ORDER = ("shipment_id", "event_time", "status"), ("source_file", "line_no")


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_repeats_among_stored_rows_are_found_as_by_comparing_all(spark, max_bytes):
    path = new_work_dir(spark, "rows")
    raw_frame(spark, quality_rows() + quality_rows(source_file="shipments_b.json")[:5]).write.parquet(path)
    rows = spark.read.parquet(path)
    found = keep_first_of_stored(rows, KEY, ORDER, max_bytes)
    assert found.columns == rows.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, keep_first(rows, KEY, ORDER).collect()))


def test_only_rows_of_repeated_keys_are_shuffled(spark):
    path = new_work_dir(spark, "rows")
    raw_frame(spark, quality_rows()).write.parquet(path)
    plan = keep_first_of_stored(spark.read.parquet(path), KEY, ORDER)._jdf.queryExecution().executedPlan().toString()
    single = plan.split("LeftAnti")[1].split("LeftSemi")[0]
    assert "hashpartitioning" not in single.split("Window")[0]


def test_a_large_load_equals_a_small_one_and_leaves_no_work_folder(spark, monkeypatch):
    rows = [r for r in quality_rows() if r[0] and r[2] and not (r[6] is not None and r[6] <= 0)]
    rows += [(r[0].upper(), *r[1:9], "shipments_b.json", r[10]) for r in rows[:4]]
    small, large = fresh(spark), fresh(spark)
    before = set(list_dir(spark, checkpoint_root(spark)))
    first = load_rows(small, spark, rows)
    monkeypatch.setattr(star, "MANY_ROWS", 1)
    assert load_rows(large, spark, rows) == first
    assert load_rows(large, spark, rows).inserted == 0
    without_ids = lambda wh: sorted(str(r) for r in wh.fact().drop("event_id").collect())
    assert without_ids(large) == without_ids(small) and first.inserted == len(without_ids(small)) < len(rows)
    made = set(list_dir(spark, checkpoint_root(spark))) - before
    assert not [name for name in made if name.startswith(("to-load", "new-facts"))]
