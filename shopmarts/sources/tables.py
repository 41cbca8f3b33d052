"""Stored tables in Spark's catalogue, read through a view that is switched after each write.

Every table is a view of its name over one or two Parquet tables that Spark
keeps.  A change is written beside what readers see; creating the view anew
then shows it at once, so nobody reads half a table and a job that dies leaves
the old state.  A merge rewrites only the partitions that it touches: they go
to a table of their own, which the view shows in place of the old ones, and the
next write puts them into the main table by dynamic partition overwrite.  A
reader may thus go on over one write, but not over two.

The view's properties name the run that wrote it, so a run that is started
again skips what it has done.  Where the catalogue lives in one application
only (Spark's default), so do the tables' names; their files stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from hashlib import md5

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Hidden partition column of a table that is appended to: the run that wrote the rows.
BATCH = "_batch"


def _text(value: str) -> str:
    """A string in SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def catalogue_name(folder: str) -> tuple[str, str]:
    """Database and table for a table's folder: one database per parent folder."""
    parent, table = folder.rstrip("/").rsplit("/", 1)
    return f"marts_{md5(parent.encode()).hexdigest()[:16]}", table


class StoredTable:
    """One table, whose files lie in ``folder``, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, folder: str, partition_by: str | None = None):
        self.spark, self.folder, self.partition_by = spark, folder.rstrip("/"), partition_by
        self.database, self.table = catalogue_name(self.folder)
        #: Name for SQL.
        self.name = f"`{self.database}`.`{self.table}`"

    # -- reads --------------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _state(self) -> dict:
        if not self.exists():
            return {}
        found = dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()))
        return json.loads(found["state"])

    def last_run_id(self) -> str | None:
        """The run that wrote the current state, if it gave its id."""
        return self._state().get("run_id")

    def committed_by(self, run_id: str | None) -> bool:
        """Whether the current state comes from ``run_id``: a rerun must not apply its change again."""
        return run_id is not None and self.last_run_id() == run_id

    def meta(self) -> dict:
        """Small values stored with the current state, such as a stream's watermark."""
        return self._state().get("meta") or {}

    def failures(self) -> dict[str, int]:
        """Rows that broke each check when the whole table was last written; empty once a part has changed."""
        return self._state().get("failures") or {}

    # -- writes -------------------------------------------------------------
    def replace(self, df: DataFrame, sort_cols: Sequence[str] = (), run_id: str | None = None, meta: dict | None = None, checks: Mapping[str, Column] | None = None) -> None:
        """Replace the whole table; does nothing if ``run_id`` wrote the current state.

        ``checks`` are conditions that no row should meet.  Rows that do are
        counted while they are written, see :meth:`failures`.
        """
        if self.committed_by(run_id):
            return
        seen = Observation() if checks else None
        table = self._write(df, sort_cols, seen, checks)
        self._show(table, None, [], df.columns, run_id, meta, seen.get if seen else None)

    def overwrite(self, df: DataFrame, partitions: Sequence[str | None], sort_cols: Sequence[str] = (), run_id: str | None = None, meta: dict | None = None) -> None:
        """Let the listed ``partitions`` hold exactly the rows of ``df``; all others stay as they are.

        Partitions are named by their values as Spark casts them to text.
        ``df`` has rows of these partitions only, and may be computed from the
        table itself.
        """
        if self.committed_by(run_id):
            return
        state = self._state()
        columns = self.read().columns
        fresh = self._write(df, sort_cols)
        hidden = self._settle(state, sort_cols)
        self._show(state["base"], fresh, [*{*partitions, *hidden}], columns, run_id, meta if meta is not None else state.get("meta"))

    def append(self, df: DataFrame, run_id: str, meta: dict | None = None) -> None:
        """Add rows in a partition of their own, so that adding those of one run again replaces them."""
        rows = StoredTable(self.spark, self.folder, BATCH)
        batch = df.withColumn(BATCH, F.lit(run_id))
        if not self.exists():
            rows._show(rows._write(batch, ()), None, [], df.columns, run_id, meta)
        else:
            rows.overwrite(batch, [run_id], (), run_id, meta)

    def merge(self, updates: DataFrame, key: str, sort_cols: Sequence[str] = (), run_id: str | None = None, meta: dict | None = None, stored: bool = False) -> None:
        """Replace rows whose ``key`` is in ``updates``, where it is unique, and add the others.

        ``stored`` says that ``updates`` are read from files of their own, so
        that no copy is needed.  Only partitions that gain or lose a row are rewritten.  Their values
        are collected; there are never more than the table has partitions.
        """
        if not self.exists():
            self.replace(updates, sort_cols, run_id, meta)
            return
        if self.committed_by(run_id):
            return
        # The updates are needed several times; computed once, they are also the same each time.
        if not stored:
            staged = f"{self.folder}/updates_{uuid.uuid4().hex}"
            updates.write.parquet(staged)
            updates = self.spark.read.schema(updates.schema).parquet(staged)
        current = self.read()
        updates = updates.select(*current.columns)
        keys = updates.select(key)
        if not self.partition_by:
            self.replace(current.join(keys, key, "left_anti").unionByName(updates), sort_cols, run_id, meta)
            return
        part = F.col(self.partition_by).cast("string")
        left = current.join(keys, key, "left_semi").select(part)
        touched = [r[0] for r in left.union(updates.select(part)).distinct().collect()]
        inside = part.isin([v for v in touched if v is not None])
        staying = current.where((inside | part.isNull()) if None in touched else inside).join(keys, key, "left_anti")
        self.overwrite(staying.unionByName(updates), touched, sort_cols, run_id, meta)

    def _arranged(self, df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        """Rows with close keys together: large partitions go to several tasks, and files cover narrow ranges."""
        if self.partition_by == BATCH:
            return df
        keys = [*([self.partition_by] if self.partition_by else []), *sort_cols]
        return df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df

    def _write(self, df: DataFrame, sort_cols: Sequence[str], seen: Observation | None = None, checks: Mapping[str, Column] | None = None) -> str:
        """Store rows as a Parquet table that no view shows yet; returns its name."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.folder.rsplit('/', 1)[0]}'")
        table = f"{self.table}_{uuid.uuid4().hex}"
        rows = self._arranged(df, sort_cols)
        if seen and checks:
            # Counted after the rows are arranged: range partitioning also samples what comes before it.
            rows = rows.observe(seen, *(F.count_if(broken).alias(name) for name, broken in checks.items()))
        writer = rows.write.format("parquet").option("path", f"{self.folder}/{table}")
        (writer.partitionBy(self.partition_by) if self.partition_by else writer).saveAsTable(f"`{self.database}`.`{table}`")
        return table

    def _settle(self, state: dict, sort_cols: Sequence[str]) -> list[str | None]:
        """Put the partitions of the last change into the main table, where the view still hides them.

        Returns the partitions that stay hidden because no row is left in them.
        """
        if not state["fresh"]:
            return state["hidden"]
        base, fresh = (f"`{self.database}`.`{state[part]}`" for part in ("base", "fresh"))
        fresh = self.spark.table(fresh).select(*self.spark.table(base).columns)
        # For catalogue tables, only the session's setting counts.
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            # The change was written in order, with close keys together; its files go over one by one, without a shuffle.
            keys = [self.partition_by, *sort_cols]
            fresh.sortWithinPartitions(*keys).write.insertInto(base, overwrite=True)
        finally:
            self.spark.conf.set(setting, before)
        filled = {r[0] for r in fresh.select(F.col(self.partition_by).cast("string")).distinct().collect()}
        return [value for value in state["hidden"] if value not in filled]

    def _show(self, base: str, fresh: str | None, hidden: list[str | None], columns: Sequence[str], run_id: str | None, meta: dict | None, failures: dict | None = None) -> None:
        """Switch the view: readers see the new state from here on."""
        names = ", ".join(f"`{c}`" for c in columns)
        sql = f"SELECT {names} FROM `{self.database}`.`{base}`"
        if hidden:
            part = f"CAST(`{self.partition_by}` AS STRING)"
            named = ", ".join(_text(v) for v in hidden if v is not None)
            others = f"{part} NOT IN ({named})" if named else "true"
            sql += f" WHERE {part} IS NOT NULL AND {others}" if None in hidden else f" WHERE {part} IS NULL OR {others}"
        if fresh:
            sql += f" UNION ALL SELECT {names} FROM `{self.database}`.`{fresh}`"
        state = json.dumps({"base": base, "fresh": fresh, "hidden": hidden, "run_id": run_id, "meta": meta, "failures": failures})
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('state' = {_text(state)}) AS {sql}")
