"""The star schema stored as Parquet tables under one root folder.

Layout::

    <root>/dim_hub/version=NNNNNN/       whole table per version (Type 1 upserts)
    <root>/dim_partner/version=NNNNNN/   likewise
    <root>/dim_date/                     append-only
    <root>/fact_shipment_events/date_key=YYYY-MM-DD/   loads append; corrections replace whole dates
    <root>/_reserved/                    one empty file per load, named for the last fact id it reserved

Hubs and partners are small and can change in place, so a load that changes them
writes a new complete version and readers take the newest committed one: a reader
never sees a half-written table, and an interrupted load leaves the previous version.
Loads only add dates and facts, so an anti-join on the natural key plus an append
is idempotent.  Fact ids are reserved before the append, so a
crash between the two steps can waste ids but never reuse them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelmart import schemas as S
from parcelmart.operators import checks, dimensions, facts
from parcelmart.session import delete_own, hadoop_fs, list_dir, new_work_dir, observed, path_exists, small_table


# From this many rows on, a load finds repeated keys in a pass of its own, so that the others need not be shuffled,
# and appends new facts without storing them in between.
MANY_ROWS = 1_000_000

# Columns of processed rows that no load reads.
_UNREAD = ("event_time_text", "event_hour")


def read_dates(spark: SparkSession, root: str, schema: T.StructType | str, dates: Iterable[dt.date]) -> DataFrame | None:
    """Rows of the folders ``date_key=...`` of ``dates`` in a Parquet table, or None if it has none of them."""
    folders = [folder for folder in (f"{root}/date_key={day}" for day in dates) if path_exists(spark, folder)]
    return spark.read.schema(schema).option("basePath", root).parquet(*folders) if folders else None


@dataclass(frozen=True)
class Star:
    """The four tables of the star as DataFrames."""

    dim_hub: DataFrame
    dim_partner: DataFrame
    dim_date: DataFrame
    fact: DataFrame

    def register(self, spark: SparkSession) -> None:
        """Expose the tables to SQL under their warehouse names."""
        self.dim_hub.createOrReplaceTempView("dim_hub")
        self.dim_partner.createOrReplaceTempView("dim_partner")
        self.dim_date.createOrReplaceTempView("dim_date")
        self.fact.createOrReplaceTempView("fact_shipment_events")


@dataclass(frozen=True)
class LoadResult:
    """Rows offered, facts added, and the event dates of the rows offered."""

    offered: int
    inserted: int
    dates: tuple[dt.date, ...] = ()

    @property
    def skipped(self) -> int:
        return self.offered - self.inserted


class Warehouse:
    """Reads and writes the star under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------- paths
    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self) -> bool:
        return bool(self._versions("dim_hub"))

    # ------------------------------------------------------------ set-up
    @classmethod
    def create(cls, spark: SparkSession, root: str, hubs: DataFrame, partners: DataFrame) -> "Warehouse":
        """A warehouse whose dimensions start from stored hub and partner rows."""
        wh = cls(spark, root)
        if wh.exists():
            return wh
        # dim_hub comes last: it marks the warehouse as complete.
        wh.write_version("dim_partner", partners.select(F.col("partner_id").cast("int"), "partner_name"))
        wh.write_version(
            "dim_hub",
            hubs.select(
                F.col("hub_id").cast("int"),
                "hub_code",
                "hub_city",
                "region",
                F.col("valid_from").cast("date"),
                F.col("valid_to").cast("date"),
                F.col("is_current").cast("boolean"),
            ),
        )
        return wh

    # ------------------------------------------------------------ reading
    def _versions(self, table: str) -> list[str]:
        """Folders of the complete versions of a dimension, oldest first."""
        folders = [f"{self._path(table)}/{n}" for n in list_dir(self.spark, self._path(table)) if n.startswith("version=")]
        return [f for f in folders if path_exists(self.spark, f"{f}/_SUCCESS")]

    def _newest(self, table: str, schema: T.StructType) -> DataFrame:
        versions = self._versions(table)
        if not versions:
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(versions[-1])

    def dim_hub(self) -> DataFrame:
        return self._newest("dim_hub", S.DIM_HUB_SCHEMA)

    def hub_records(self) -> DataFrame:
        """dim_hub as stored, with the latest landing day that had each hub (``last_landing``)."""
        return self._newest("dim_hub", T.StructType([*S.DIM_HUB_SCHEMA, T.StructField("last_landing", T.DateType())]))

    def dim_partner(self) -> DataFrame:
        return self._newest("dim_partner", S.DIM_PARTNER_SCHEMA)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        path = self._path(table)
        if not path_exists(self.spark, path):
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def dim_date(self) -> DataFrame:
        return self._read("dim_date", S.DIM_DATE_SCHEMA)

    def fact(self) -> DataFrame:
        return self._read("fact_shipment_events", S.FACT_SCHEMA).select(*S.FACT_COLUMNS)

    def facts_on(self, dates: Iterable[dt.date]) -> DataFrame | None:
        """The stored facts of some event dates, or None if there are none; no folder of another date is listed."""
        stored = read_dates(self.spark, self._path("fact_shipment_events"), S.FACT_SCHEMA, dates)
        return stored.select(*S.FACT_COLUMNS) if stored else None

    def fact_files(self) -> DataFrame:
        """Stored fact files that hold rows: ``date_key, file, facts, low_hub, high_hub``."""
        rows = self._read("fact_shipment_events", S.FACT_SCHEMA).select("date_key", "hub_id", F.col("_metadata.file_path").alias("file"))
        return rows.groupBy("date_key", "file").agg(
            F.count("*").alias("facts"), F.min("hub_id").alias("low_hub"), F.max("hub_id").alias("high_hub")
        )

    def stored_files(self) -> DataFrame:
        """``path``, ``length`` and ``modificationTime`` of every file of the star's tables; none is opened."""
        tables = [self._path(t) for t in ("dim_hub", "dim_partner", "dim_date", "fact_shipment_events")]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return files.load([t for t in tables if path_exists(self.spark, t)]).select("path", "length", "modificationTime")

    def star(self) -> Star:
        return Star(self.dim_hub(), self.dim_partner(), self.dim_date(), self.fact())

    def publish(self, database: str) -> None:
        """Name the star's tables in ``database`` of the catalog, where other sessions find them.

        Tables that exist stay and are pointed at the present data.  The database's name is kept in the
        warehouse's folder, so that every later load, merge or correction does the same, whichever
        program runs it.  Sessions that had a table open see new rows after ``REFRESH TABLE``.
        """
        fs, marker = hadoop_fs(self.spark, f"{self._path('_published')}/{database}")
        fs.mkdirs(marker)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self._path('_catalog')}'")
        places = {
            "dim_hub": (S.DIM_HUB_SCHEMA, self._versions("dim_hub")[-1]),
            "dim_partner": (S.DIM_PARTNER_SCHEMA, self._versions("dim_partner")[-1]),
            "dim_date": (S.DIM_DATE_SCHEMA, self._path("dim_date")),
            "fact_shipment_events": (S.FACT_SCHEMA, self._path("fact_shipment_events")),
        }
        for table, (schema, place) in places.items():
            name = f"{database}.{table}"
            columns = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in schema)
            parts = "PARTITIONED BY (date_key)" if table == "fact_shipment_events" else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {parts} LOCATION '{place}'")
            if parts:
                self.spark.catalog.recoverPartitions(name)
            else:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
            self.spark.catalog.refreshTable(name)

    def republish(self) -> None:
        """Point published names, if there are any, at the present data."""
        if database := self._published():
            self.publish(database)

    def _published(self) -> str | None:
        """The database under which the tables are published, if any."""
        return next(iter(list_dir(self.spark, self._path("_published"))), None)

    # ------------------------------------------------------------ writing
    def write_version(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole of a dimension from now on."""
        names = list_dir(self.spark, self._path(table))
        latest = max([int(n.split("=", 1)[1]) for n in names if n.startswith("version=")], default=0)
        # Hubs and partners are few, so one file holds a version.
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self._path(table)}/version={latest + 1:06d}")

    def replace_facts(self, rows: DataFrame, dates: DataFrame, rows_per_file: int = 100_000) -> None:
        """Put ``rows`` in place of all stored facts of ``dates`` (its column ``date_key``).

        A date's facts end up ordered by hub and status over as few files as hold
        ``rows_per_file`` each.  The new rows are complete in a folder of their own before
        a stored file goes; if the exchange breaks off, the next load or replacement
        finishes it from there.  Meanwhile readers may find some dates old and some new.
        """
        self.finish_replacement()
        new = f"{self._path('_replacements')}/{uuid.uuid4().hex}"
        order = ("date_key", "hub_id", "status", "event_id")
        dates.select("date_key").distinct().write.parquet(f"{new}/dates")
        facts.fact_rows(rows).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{new}/facts")
        self._exchange(new, rows_per_file)
        fs, folder = hadoop_fs(self.spark, new)
        fs.delete(folder, True)
        self.republish()

    def finish_replacement(self) -> None:
        """Finish a replacement of facts that broke off after its new rows were complete."""
        root = self._path("_replacements")
        for name in list_dir(self.spark, root):
            if not name.startswith("done-") and path_exists(self.spark, f"{root}/{name}/facts/_SUCCESS"):
                self._exchange(f"{root}/{name}")
                fs, folder = hadoop_fs(self.spark, f"{root}/{name}")
                fs.rename(folder, folder.getParent().suffix(f"/done-{name}"))

    def _exchange(self, new: str, rows_per_file: int = 100_000) -> None:
        rows = self.spark.read.schema(S.FACT_SCHEMA).parquet(f"{new}/facts")
        (
            facts.fact_rows(facts.in_even_files(rows, rows_per_file))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", rows_per_file)
            .partitionBy("date_key")
            .parquet(self._path("fact_shipment_events"))
        )
        dates = self.spark.read.schema("date_key date").parquet(f"{new}/dates")
        emptied = dates.join(rows.select("date_key").distinct(), "date_key", "left_anti")
        for (day,) in emptied.collect():  # dates are bounded by the calendar
            rows.drop("date_key").limit(0).write.mode("overwrite").parquet(f"{self._path('fact_shipment_events')}/date_key={day}")

    def _reserve_ids(self, upto: int) -> None:
        fs, mark = hadoop_fs(self.spark, f"{self._path('_reserved')}/{upto:020d}")
        fs.create(mark).close()

    def id_high_water(self) -> int:
        """Largest fact id ever reserved (or stored, for tables loaded elsewhere)."""
        reserved = list_dir(self.spark, self._path("_reserved"))
        if reserved:
            return int(reserved[-1])
        stored = self.fact().agg(F.max("event_id")).first()[0]
        return int(stored or 0)

    # ------------------------------------------------------------ loading
    def plan_dimensions(self, processed: DataFrame, load_date=None):
        """(new dim_hub, partners to add, dates to add) for the incoming rows; no writes."""
        conflicts = dimensions.hub_city_conflicts(processed).limit(1).collect()
        if conflicts:
            c = conflicts[0]
            raise ValueError(
                f"hub {c['hub_code']!r} has cities {list(c['cities'])} on landing day {c['landing_date']}"
            )
        hub = dimensions.upsert_hubs(self.hub_records(), processed, load_date)
        partners = dimensions.new_partners(self.dim_partner(), processed)
        dates = dimensions.new_dates(self.dim_date(), processed)
        return hub, partners, dates

    def _known(self) -> dict[str, dict]:
        """The stored members: hub codes with city and latest landing day, partner names and dates."""
        text, none = F.col("date_key").cast("string"), F.lit(None)
        rows = (
            self.hub_records().select(F.lit("hub").alias("kind"), "hub_code", "hub_city", "last_landing")
            .union(self.dim_partner().select(F.lit("partner"), "partner_name", none, none))
            .union(self.dim_date().select(F.lit("date"), text, none, none))
        )
        known: dict[str, dict] = {"hub": {}, "partner": {}, "date": {}}
        for kind, name, city, day in rows.collect():  # dimensions are small: hubs, carriers and the calendar
            known[kind][name] = (city, day)
        return known

    def load(self, processed: DataFrame, load_date=None, validate: bool = True, reread: bool = False) -> LoadResult:
        """Load processed rows of one or more landing days, in landing order.

        Steps: check declared column rules (raise before any write), write the
        new dim_hub version, append new partners and dates, then append facts
        whose key is not stored.  The end state equals loading the landing days
        one by one, and loading the same rows again changes nothing.  The rows are first
        written to a work folder, so that later steps read only the columns they need; with
        ``reread``, for rows that come straight from a columnar zone, they are not.
        """
        self.finish_replacement()
        if reread:
            return self._load_stored(processed, load_date, validate)
        path = new_work_dir(self.spark, "to-load")
        processed = processed.drop(*_UNREAD)
        try:
            processed.write.parquet(path)
            return self._load_stored(self.spark.read.schema(processed.schema).parquet(path), load_date, validate)
        finally:
            delete_own(self.spark, path)

    def _load_stored(self, processed: DataFrame, load_date, validate: bool) -> LoadResult:
        incoming = dimensions.incoming_members(processed, checks.breaks_fact_rule(processed)).collect()
        known = self._known()
        new = [m for m in incoming if m.name is not None and m.name not in known[m.kind]]
        hubs = [m for m in incoming if m.kind == "hub"]
        later = [m for m in hubs if m.last_day > (known["hub"].get(m.name, (None, None))[1] or dt.date.min)]
        # A hub with one city, the stored one, brings no news; nor does one from an older day.
        moved = any(m.low_city != m.high_city or m.low_city != known["hub"].get(m.name, (None,))[0] for m in later) or any(
            m.low_city != m.high_city or m.last_day == known["hub"][m.name][1] and m.low_city != known["hub"][m.name][0]
            for m in hubs if m not in later
        )
        partners = any(m.kind == "partner" for m in new)
        added = moved or partners or validate and any(m.broken for m in incoming)
        if added and not self._load_plain_members(incoming, known, load_date, moved):
            self._load_members(processed, load_date, moved, partners, validate)
        if later and not moved:
            seen = small_table(self.spark, [(m.name, m.last_day) for m in later], "hub_code string, _seen date")
            records = self.hub_records().join(F.broadcast(seen), "hub_code", "left")
            self.write_version("dim_hub", records.withColumn("last_landing", F.greatest("last_landing", "_seen")).drop("_seen"))
        if days := [(dt.date.fromisoformat(m.name),) for m in new if m.kind == "date"]:
            rows = small_table(self.spark, days, "date_key date").coalesce(1)
            dimensions.calendar_rows(rows).write.mode("append").parquet(self._path("dim_date"))
        dates = [dt.date.fromisoformat(m.name) for m in incoming if m.kind == "date" and m.name is not None]
        offered = sum(m.rows for m in incoming if m.kind == "partner")
        inserted = self._load_facts(processed, dates, offered)
        if inserted or new or moved:
            self.republish()
        return LoadResult(offered, inserted, tuple(dates))

    def _load_plain_members(self, incoming: list, known: dict[str, dict], load_date, moved: bool) -> bool:
        """Write the dimensions that change from the ``incoming`` members alone, without reading the rows again.

        That is possible when nothing breaks a column rule and each hub has one landing day and one city, as in
        the load of a single day.  Otherwise nothing is written and the answer is False.
        """
        hubs, partners = ([m for m in incoming if m.kind == kind] for kind in ("hub", "partner"))
        if any(m.broken or m.name is None for m in incoming) or any(m.first_day != m.last_day or m.low_city != m.high_city for m in hubs):
            return False
        stored = self.hub_records()
        records = dimensions.hubs_after_day([r.asDict() for r in stored.collect()], hubs, load_date)
        new = sorted((m.first_day, m.name) for m in partners if m.name not in known["partner"])
        if not checks.members_fit(records, [name for _, name in new]):
            return False
        if moved:
            rows = [tuple(r[c] for c in stored.columns) for r in records]
            self.write_version("dim_hub", small_table(self.spark, rows, stored.schema))
        if new:
            last = dimensions.max_id(self.dim_partner(), "partner_id")
            rows = [(last + i, name) for i, (_, name) in enumerate(new, 1)]
            self.write_version("dim_partner", self.dim_partner().unionByName(small_table(self.spark, rows, S.DIM_PARTNER_SCHEMA)))
        return True

    def _load_members(self, processed: DataFrame, load_date, hubs: bool, partners: bool, validate: bool) -> None:
        """Check the rows and the members they bring, then write the dimensions that change."""
        hub, added, calendar = self.plan_dimensions(processed, load_date)
        if validate:
            bad = checks.column_violations(processed, hub, added, calendar).filter("violations > 0").collect()
            if bad:
                detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
                raise ValueError(f"rows break the warehouse's column rules: {detail}")
        if hubs:
            self.write_version("dim_hub", hub)
        if partners:
            self.write_version("dim_partner", self.dim_partner().unionByName(added))

    def _load_facts(self, processed: DataFrame, dates: list[dt.date], offered: int) -> int:
        """Append those of the ``offered`` rows whose key is not stored, and return their number.

        Only the stored facts of ``dates``, the rows' event dates, are read.
        """
        stored = self.facts_on(dates)
        if offered >= MANY_ROWS:
            return self._append_many(processed, stored)
        counted = Observation(f"new_{uuid.uuid4().hex}")
        keyed = facts.with_typed_key(processed)
        unseen = facts.first_arrivals(keyed)
        if stored:
            unseen = facts.unseen(unseen, facts.possible_matches(stored, F.broadcast(keyed.select(facts.key_hash()))))
        unseen = unseen.select(*facts.LOADED_COLUMNS)
        staged = new_work_dir(self.spark, "new-facts")
        try:
            unseen.observe(counted, F.count("*").alias("rows")).write.parquet(staged)
            if (observed(counted) or {}).get("rows") == 0:
                return 0
            return self._append_facts(self.spark.read.schema(unseen.schema).parquet(staged))
        finally:
            delete_own(self.spark, staged)

    def _append_facts(self, staged: DataFrame) -> int:
        high = self.id_high_water()
        rows, inserted = facts.with_event_ids(staged, high)
        if inserted:
            self._write_facts(rows, high + inserted)
        return inserted

    def _append_many(self, processed: DataFrame, stored: DataFrame | None) -> int:
        """Append the rows whose key is not among the ``stored`` facts, straight from the files of ``processed``.

        Every row offered has an id of its own, so the new ones need not be stored to be numbered; the
        ids of the others stay unused.
        """
        high = self.id_high_water()
        rows, offered = facts.with_event_ids(processed, high)
        keyed = facts.with_typed_key(rows)
        new = facts.first_arrivals(keyed, stored=True)
        if stored:
            new = facts.unseen_of_stored(new, keyed, stored)
        counted = Observation(f"new_{uuid.uuid4().hex}")
        self._write_facts(new.select("event_id", *facts.LOADED_COLUMNS).observe(counted, F.count("*").alias("rows")), high + offered)
        # Where Spark finds on its way that nothing is new, it drops the count with the rest of the plan.
        found = observed(counted)
        return found["rows"] if found else self.fact().where(F.col("event_id") > high).count()

    def _write_facts(self, rows: DataFrame, last_id: int) -> None:
        """Append numbered rows as facts; no id is above ``last_id``."""
        # Reserved before the append, so that ids of a load that breaks off are never given again.
        self._reserve_ids(last_id)
        # Rebalance by date so each task writes few date partitions; adaptive
        # execution splits a date that holds most of the rows.  Sorted files let
        # filters on hub and status skip row groups.
        (
            facts.fact_rows(facts.project_facts(facts.resolve_dim_keys(rows, self.dim_hub(), self.dim_partner()), "event_id"))
            .hint("rebalance", "date_key")
            .sortWithinPartitions("date_key", "hub_id", "status")
            .write.mode("append")
            .partitionBy("date_key")
            .parquet(self._path("fact_shipment_events"))
        )
