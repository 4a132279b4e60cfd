"""What jobs do differently once their tables are large."""

from pyspark.sql import functions as F

from parcelmart.operators import facts
from parcelmart.plans import jobs, pipeline, reports, sql_reports, star, transform
from parcelmart.session import new_work_dir
from tests.rows import DAY, quality_rows, raw_frame


def test_a_large_load_stores_its_new_facts_once(spark, small_dir, monkeypatch):
    made, new_dir = [], star.new_work_dir
    monkeypatch.setattr(star, "new_work_dir", lambda spark, label: made.append(label) or new_dir(spark, label))
    monkeypatch.setattr(star, "MANY_ROWS", 1)
    zone = new_work_dir(spark, "zone")
    # A task names its files alike in every day's folder.
    pipeline.processed(spark, small_dir).coalesce(1).write.partitionBy("landing_date").parquet(zone)
    wh = pipeline.new_warehouse(spark, small_dir)
    inserted = wh.load(spark.read.parquet(zone), reread=True).inserted
    ids = [r.event_id for r in wh.fact().select("event_id").collect()]
    assert len(set(ids)) == len(ids) == inserted > 0 and max(ids) <= wh.id_high_water()
    assert wh.load(spark.read.parquet(zone), reread=True).inserted == 0
    assert made == []


def test_rows_are_shuffled_once_to_be_traced(spark, small_dir):
    traced = jobs.trace_raw_rows(spark, small_dir)
    assert traced._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2  # the rows and the facts


def test_each_report_is_computed_once_to_be_compared(spark, small_dir, monkeypatch):
    read, hourly = spark.sparkContext.accumulator(0), reports.hourly_volume

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def without_midnight(loaded):
        hours = hourly(loaded).where("hour_of_day > 0")
        return hours.mapInArrow(counted, hours.schema)

    monkeypatch.setattr(sql_reports, "REPORTS", ("hourly_volume",))
    monkeypatch.setattr(reports, "hourly_volume", without_midnight)
    assert [tuple(r) for r in jobs.sql_over_star(spark, small_dir).collect()] == [("hourly_volume", 24, 23, False)]
    assert read.value == 23


def test_a_large_transform_equals_a_small_one_but_compares_only_repeated_keys(spark, monkeypatch):
    raw, called, by_hash = raw_frame(spark, quality_rows()), [], transform.keep_first_of_stored

    def run():
        out, bad = new_work_dir(spark, "processed"), new_work_dir(spark, "quarantine")
        result = transform.write_outputs(raw, out, bad, [DAY])
        return result, sorted(map(str, transform.read_processed(spark, out).collect()))

    monkeypatch.setattr(transform, "keep_first_of_stored", lambda *args: called.append(1) or by_hash(*args))
    small = run()
    assert not called
    monkeypatch.setattr(transform, "MANY_ROWS", 1)
    assert run() == small and called


def test_stored_keys_that_a_batch_does_not_repeat_are_not_shuffled(spark):
    stored = spark.range(100).selectExpr("string(id) AS shipment_id", "timestamp_ntz'2024-01-05 10:00:00' AS event_time", "'AT_HUB' AS status")
    found = facts.possible_matches(stored, F.broadcast(stored.where("shipment_id IN ('7', '8')").select(facts.key_hash())))
    assert sorted(r.shipment_id for r in found.collect()) == ["7", "8"]
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
