"""A sparse wide-column store on Parquet: create, list, put, get and scan.

A store lives under one root folder on shared storage:

* ``catalog``   – one row per created table: table_name, families, request_id.
* ``cells``     – the live version of every cell, partitioned by
  ``table_name``, ``family`` and ``bucket`` (a hash of the row key).
* ``quarantine`` – puts naming an undeclared table or family.

Table names and families are exact, case-sensitive strings, which is why the
store keeps its own catalog instead of one metastore table per name (the
metastore folds identifiers to lower case).

Puts are applied as a bulk upsert.  The live version of a cell is the valid,
non-NULL put with the greatest ``(ts, put_id)``; taking that maximum is
idempotent and order-free, so loading the same puts again, or late puts,
changes nothing wrongly.  A later batch is merged by rewriting only the
``(table, family, bucket)`` partitions it touches, and a get by key reads only
the buckets of the requested keys.

A deletion is a version without a value.  It stays in ``cells`` as a marker, so
that older puts arriving later don't bring the cell back, until ``compact``
removes it.

``values`` is an optional index from a column's value to the rows that hold it: a
log of versions that became live and versions that were replaced, partitioned by
table, family and a hash of column and value.  Puts add to it, and a lookup reads
one bucket of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.operators.joins import bounded_broadcast

CREATED, EXISTS, INVALID = "created", "exists", "invalid"
UNKNOWN_TABLE, UNKNOWN_FAMILY = "unknown_table", "unknown_family"
# Buckets of a store: size them so that one bucket of live cells is a few
# hundred MB (see ``buckets_for``); small buckets are written together.
DEFAULT_BUCKETS = 16
# A cell's versions are followed in slices of this many milliseconds.
VERSION_SLICE_MS = 3_600_000

CELL_KEY = ("table_name", "row_key", "family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "value", "ts", "put_id")

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("families", T.ArrayType(T.StringType())),
    T.StructField("request_id", T.LongType()),
])
STORED_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("put_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
VALUES_SCHEMA = T.StructType([*STORED_SCHEMA.fields[:5], T.StructField("live", T.BooleanType()),
                              *STORED_SCHEMA.fields[5:]])
PARTITIONS = ("table_name", "family", "bucket")
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("put_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class TableExistsError(ValueError):
    """A table of that name already exists in the store."""


def newest_cells(cells: DataFrame) -> DataFrame:
    """The version with the greatest (ts, put_id) of every cell."""
    best = F.max_by(F.struct("value", "ts", "put_id"), F.struct("ts", "put_id")).alias("_v")
    return (cells.groupBy(*CELL_KEY).agg(best)
            .select(*CELL_KEY, "_v.value", "_v.ts", "_v.put_id"))


def buckets_for(input_bytes: int, bytes_per_bucket: int = 512 << 20,
                minimum: int = DEFAULT_BUCKETS) -> int:
    """A bucket count for a store loaded from ``input_bytes`` of puts."""
    return max(minimum, -(-input_bytes // bytes_per_bucket))


def parse_columns(columns: Sequence[str]) -> list[tuple[str, str]]:
    """``family:qualifier`` strings as (family, qualifier) pairs."""
    pairs = []
    for c in columns:
        family, sep, qualifier = c.partition(":")
        if not sep:
            raise ValueError(f"column {c!r} is not family:qualifier")
        pairs.append((family, qualifier))
    return pairs


def column_name(family: str, qualifier: str) -> str:
    return f"{family}_{qualifier}"


class CellStore:
    """Bulk operations on a wide-column store rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = self._stored_buckets(buckets)

    # -- layout ---------------------------------------------------------------
    @property
    def catalog_path(self) -> str:
        return f"{self.root}/catalog"

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def values_path(self) -> str:
        return f"{self.root}/values"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def _stored_buckets(self, wanted: int) -> int:
        """The store's bucket count, fixed when it is created: cells are placed by it."""
        path = f"{self.root}/layout"
        if not self._exists(path):
            self.spark.range(1).select(F.lit(wanted).alias("buckets")).write.parquet(path)
        return self.spark.read.schema("buckets int").parquet(path).first().buckets

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if self._exists(path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def bucket_of(self, row_key: Column) -> Column:
        """The row key's bucket."""
        return F.pmod(F.hash(row_key), F.lit(self.buckets)).cast("int")

    def _by_bucket(self, cells: DataFrame) -> DataFrame:
        """Cells dealt by stored partition: small ones share a task, and large ones are split."""
        return cells.hint("rebalance", *PARTITIONS)

    # -- catalog --------------------------------------------------------------
    def tables(self) -> DataFrame:
        """Created tables: table_name, families (in declared order), request_id."""
        return self._read(self.catalog_path, CATALOG_SCHEMA)

    def list_tables(self) -> DataFrame:
        """One row per table: table_name, families sorted in binary order."""
        return self.tables().select("table_name", F.array_sort("families").alias("families"))

    def create_tables(self, requests: DataFrame) -> DataFrame:
        """Apply creation requests in request_id order; report each outcome.

        A request listing no family is invalid; one naming a table that exists
        already, or that an earlier request created, reports ``exists`` and
        leaves the first table intact.  Returns request_id, table_name,
        outcome, families (distinct, first-listed order).
        """
        reqs = requests.select("request_id", "table_name",
                               F.array_distinct(F.coalesce("families", F.array()))
                               .alias("families"))
        existing = self.tables().select("table_name", F.lit(True).alias("_known"))
        valid = reqs.where(F.size("families") > 0)
        first = valid.groupBy("table_name").agg(F.min("request_id").alias("_first"))
        flagged = (reqs.join(first, "table_name", "left")
                   .join(bounded_broadcast(existing), "table_name", "left"))
        outcome = (F.when(F.size("families") == 0, F.lit(INVALID))
                   .when(F.col("_known") | (F.col("request_id") != F.col("_first")), F.lit(EXISTS))
                   .otherwise(F.lit(CREATED)))
        outcomes = flagged.select("request_id", "table_name", outcome.alias("outcome"),
                                  "families")
        run = f"{self.root}/requests/{uuid.uuid4().hex}"
        outcomes.write.mode("errorifexists").parquet(run)
        recorded = self.spark.read.parquet(run)
        (recorded.where(F.col("outcome") == CREATED)
         .select("table_name", "families", "request_id")
         .write.mode("append").parquet(self.catalog_path))
        return recorded

    def create_table(self, name: str, families: Iterable[str]) -> None:
        """Create one table; raise :class:`TableExistsError` if it exists."""
        fams = list(dict.fromkeys(families))
        if not fams:
            raise ValueError("a table needs at least one column family")
        if self.tables().where(F.col("table_name") == F.lit(name)).limit(1).count():
            raise TableExistsError(name)
        nxt = self.tables().agg(F.coalesce(F.max("request_id"), F.lit(0)) + 1).first()[0]
        (self.spark.createDataFrame([(name, fams, int(nxt))], CATALOG_SCHEMA)
         .write.mode("append").parquet(self.catalog_path))

    # -- writes ---------------------------------------------------------------
    def _validate(self, puts: DataFrame) -> DataFrame:
        """Puts with a reason: NULL when valid.

        Copies of a put are identical rows; they are not removed here, since
        taking the newest version is unaffected by them.
        """
        declared = self.tables().select("table_name", F.col("families").alias("_declared"))
        checked = puts.select(*CELL_COLUMNS).join(bounded_broadcast(declared), "table_name", "left")
        reason = (F.when(F.array_contains("_declared", F.col("family")), F.lit(None).cast("string"))
                  .when(F.col("_declared").isNotNull(), F.lit(UNKNOWN_FAMILY))
                  .otherwise(F.lit(UNKNOWN_TABLE)))
        return checked.select(*CELL_COLUMNS, reason.alias("reason"))

    def quarantine(self) -> DataFrame:
        """Rejected puts, once per put_id: put_id, table_name, family, reason."""
        return self._read(self.quarantine_path, QUARANTINE_SCHEMA).distinct()

    def put(self, puts: DataFrame, null_deletes: bool = False) -> None:
        """Upsert a batch of puts (table_name, row_key, family, qualifier, value, ts, put_id).

        Invalid puts go to quarantine.  NULL values write nothing, or with
        ``null_deletes`` delete every older version of their cell.  Only the
        partitions the batch touches are read and rewritten.  A put that failed
        half-way can be repeated.
        """
        checked = self._validate(puts)
        (checked.where(F.col("reason").isNotNull())
         .select("put_id", "table_name", "family", "reason").distinct()
         .write.mode("append").parquet(self.quarantine_path))
        valid = checked.where(F.col("reason").isNull() & (F.lit(null_deletes) | F.col("value").isNotNull()))
        delta = newest_cells(valid).withColumn("bucket", self.bucket_of(F.col("row_key")))
        columns = [f.name for f in STORED_SCHEMA.fields]
        indexed = self._exists(self.values_path)
        if not self._exists(self.cells_path):
            # An empty store: the batch's winners are the store.
            if indexed:
                delta = delta.checkpoint()
                self._log_values(delta, True)
            (self._by_bucket(delta).select(*columns).write.mode("errorifexists")
             .partitionBy(*PARTITIONS).parquet(self.cells_path))
            return
        # The batch's winners are computed once and reused below.
        delta = delta.checkpoint(eager=True)
        old = self._in_partitions(self._stored(), delta)
        merged = newest_cells(old.select(*CELL_COLUMNS).unionByName(delta.select(*CELL_COLUMNS)))
        merged = merged.withColumn("bucket", self.bucket_of(F.col("row_key")))
        # Materialise before overwriting the partitions the merge reads from.
        staged = self._by_bucket(merged).checkpoint(eager=True)
        if indexed:
            version = [*CELL_KEY, "ts", "put_id"]
            self._log_values(old.join(staged, version, "left_anti"), False)
            self._log_values(staged.join(old, version, "left_anti"), True)
        self._overwrite(staged.select(*columns), self.cells_path)

    def _in_partitions(self, stored: DataFrame, changed: DataFrame) -> DataFrame:
        """Stored rows of the partitions in which ``changed`` has rows."""
        # Spark skips the other folders only beside a filter, which here keeps everything.
        touched = changed.select(*PARTITIONS).distinct().where(F.col("bucket") >= 0)
        return stored.join(bounded_broadcast(touched), list(PARTITIONS), "left_semi")

    def _overwrite(self, rows: DataFrame, path: str) -> None:
        """Replace the partitions in which ``rows`` has rows; the others stay."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(path))

    def compact(self, before: int) -> None:
        """Drop deletion markers with a ``ts`` below ``before``, and replaced values from the index.

        Only puts that are older than a dropped marker and arrive later could bring
        its cell back.  A partition of nothing else keeps its newest marker.
        """
        old_marker = F.col("value").isNull() & (F.col("ts") < F.lit(before))
        stored = self._stored()
        cells = self._in_partitions(stored, stored.where(old_marker))
        last = cells.groupBy(*PARTITIONS).agg(
            F.max_by(F.struct(*[c for c in stored.columns if c not in PARTITIONS]), F.struct("ts", "put_id")).alias("_m"),
            F.bool_and(old_marker).alias("_all")).where("_all").select("_m.*", *PARTITIONS)
        kept = cells.where(~old_marker).unionByName(last).select(*stored.columns).checkpoint(eager=True)
        self._overwrite(kept, self.cells_path)
        if self._exists(self.values_path):
            events = self._named(self._read(self.values_path, VALUES_SCHEMA))
            live = self._live_values(events).withColumn("live", F.lit(True))
            empty = events.select(*PARTITIONS).distinct().join(live, list(PARTITIONS), "left_anti")
            kept = live.unionByName(empty, allowMissingColumns=True).select(*events.columns).checkpoint(eager=True)
            self._overwrite(kept.hint("rebalance", *PARTITIONS), self.values_path)

    # -- values ---------------------------------------------------------------
    def _value_bucket(self, qualifier: Column, value: Column) -> Column:
        return F.pmod(F.hash(qualifier, value), F.lit(self.buckets)).cast("int")

    def _log_values(self, cells: DataFrame, live: bool) -> None:
        """Note that versions became live, or ceased to be."""
        columns = [f.name for f in VALUES_SCHEMA.fields]
        (cells.where(F.col("value").isNotNull()).withColumn("live", F.lit(live))
         .withColumn("bucket", self._value_bucket(F.col("qualifier"), F.col("value"))).select(*columns)
         # A value of many rows is split over tasks, and rare ones share files.
         .hint("rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(self.values_path))

    def _live_values(self, events: DataFrame) -> DataFrame:
        """Versions noted as live and not as replaced, each once."""
        version = [f.name for f in VALUES_SCHEMA.fields if f.name != "live"]
        return events.where(F.col("value").isNotNull()).groupBy(*version).agg(
            F.bool_and("live").alias("_live")).where("_live").drop("_live")

    def index_values(self) -> None:
        """Store an index from the values of every column to their rows; later puts keep it up to date."""
        if self._exists(self.values_path):
            return
        self._log_values(self.stored_cells(), True)

    def rows_with_value(self, table: str, column: str, value: str) -> DataFrame:
        """Rows whose live cell in the column equals the value byte for byte: row_key, ts, put_id."""
        (family, qualifier), = parse_columns([column])
        events = self._named(self._read(self.values_path, VALUES_SCHEMA).where(
            (F.col("table_name").eqNullSafe(F.lit(table or None))) & F.col("family").eqNullSafe(F.lit(family or None))
            & (F.col("bucket") == self._value_bucket(F.lit(qualifier), F.lit(value)))
            & (F.col("qualifier") == F.lit(qualifier)) & (F.col("value") == F.lit(value))))
        return self._live_values(events).select("row_key", "ts", "put_id")

    # -- reads ----------------------------------------------------------------
    def _named(self, rows: DataFrame) -> DataFrame:
        """Rows with their table and family names.

        Spark writes an empty partition value like NULL, and no stored row has
        a NULL table or family, so NULL is read as the empty name.
        """
        return rows.withColumns({c: F.coalesce(c, F.lit("")) for c in ("table_name", "family")})

    def _stored(self, table: str | None = None) -> DataFrame:
        """Live cells and deletion markers, of one table or of all."""
        cells = self._read(self.cells_path, STORED_SCHEMA)
        if table is not None:
            cells = cells.where(F.col("table_name") == table if table else F.col("table_name").isNull())
        return self._named(cells)

    def stored_cells(self, table: str | None = None) -> DataFrame:
        """Every live cell: table_name, row_key, family, qualifier, value, ts, put_id, bucket.

        With ``table``, only the folders of that table are read.
        """
        return self._stored(table).where(F.col("value").isNotNull())

    def live_cells(self) -> DataFrame:
        """Every live cell with the columns of a put."""
        return self.stored_cells().select(*CELL_COLUMNS)

    def _columns_of(self, table: str, columns: Sequence[str]) -> DataFrame:
        pairs = parse_columns(columns)
        cells = self.stored_cells(table)
        wanted = F.lit(False)
        for family, qualifier in pairs:
            wanted = wanted | ((F.col("family") == F.lit(family))
                               & (F.col("qualifier") == F.lit(qualifier)))
        families = sorted({f for f, _ in pairs})
        return cells.where(F.col("family").isin(families)).where(wanted)

    def _pivot(self, cells: DataFrame, columns: Sequence[str]) -> DataFrame:
        """One row per row key, one column per requested cell (via a per-row map)."""
        pairs = parse_columns(columns)
        entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
        rows = cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("_m"))
        return rows.select("row_key", *[F.col("_m").getItem(f"{f}:{q}").alias(column_name(f, q))
                                        for f, q in pairs])

    def get(self, table: str, keys: DataFrame | Iterable[str], columns: Sequence[str]) -> DataFrame:
        """Named cells of the given row keys; absent rows or cells give NULL.

        ``keys`` is a list of strings or a DataFrame with a ``row_key`` column;
        repeats give one row.  Only the buckets of the keys are read.
        """
        if not isinstance(keys, DataFrame):
            keys = self.spark.createDataFrame([(k,) for k in keys], "row_key string")
        wanted = keys.select("row_key").distinct()
        keyed = wanted.withColumn("bucket", self.bucket_of(F.col("row_key")))
        # The keys' buckets (at most ``self.buckets`` values) become a static
        # partition filter, so only those folders are listed and read.
        buckets = [r.bucket for r in keyed.select("bucket").distinct().collect()]
        cells = (self._columns_of(table, columns).where(F.col("bucket").isin(buckets))
                 .join(bounded_broadcast(keyed), ["row_key", "bucket"], "left_semi"))
        found = self._pivot(cells, columns)
        return wanted.join(found, "row_key", "left")

    def scan(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Rows holding any of the columns, in unsigned byte order of the row key."""
        return self._pivot(self._columns_of(table, columns), columns).orderBy("row_key")

    def scan_cells(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Live cells of the columns: row_key, family, qualifier, ts, value_length."""
        cells = self._columns_of(table, columns)
        return (cells.select("row_key", "family", "qualifier", "ts",
                             F.octet_length("value").alias("value_length"))
                .orderBy("row_key", "family", "qualifier"))

    def row_maps(self, families: Sequence[str] = ("personal", "professional")) -> DataFrame:
        """Each row as a qualifier-to-value map per family (empty map when none)."""
        aggs = [F.map_from_entries(F.collect_list(
            F.when(F.col("family") == F.lit(f), F.struct("qualifier", "value")))).alias(f)
            for f in families]
        return self.live_cells().groupBy("table_name", "row_key").agg(*aggs)

    def versions(self, puts: DataFrame) -> DataFrame:
        """Every version in a put log and the ``ts`` of the cell's next one.

        Returns the columns of a put and replaced_at, NULL for the last version.
        Versions follow each other by (ts, put_id), first within slices of time
        and then from slice to slice, so a cell with most puts is many tasks' work.
        """
        checked = self._validate(puts)
        slices = [*CELL_KEY, "_slice"]
        rows = (checked.where(F.col("reason").isNull() & F.col("value").isNotNull())
                .select(*CELL_COLUMNS).distinct()
                .withColumn("_slice", F.floor(F.col("ts") / VERSION_SLICE_MS)))
        within = Window.partitionBy(*slices).orderBy("ts", "put_id")
        rows = rows.withColumn("_next", F.lead("ts").over(within))
        later = F.lead("_first").over(Window.partitionBy(*CELL_KEY).orderBy("_slice"))
        firsts = (rows.groupBy(*slices).agg(F.min("ts").alias("_first"))
                  .select(*[F.col(c).alias(f"_of_{c}") for c in slices], later.alias("_later")))
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in slices]
        return rows.join(firsts, same).select(
            *CELL_COLUMNS, F.coalesce("_next", "_later").alias("replaced_at"))

    def rows_by_day(self, puts: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
        """What each row of a put log held at the end of days (UTC): row_key, day, until and a column per cell.

        A state holds from ``day`` to the day before ``until``, NULL for the last one.
        A cell keeps its value until a newer version, however old it is; before its
        first one it is NULL.  The versions of a day are reduced to the newest before
        rows are put in order, so a row has one entry per day at most.
        """
        pairs = parse_columns(columns)
        names = [column_name(*pair) for pair in pairs]
        is_cell = [(F.col("family") == F.lit(f)) & (F.col("qualifier") == F.lit(q)) for f, q in pairs]
        day = F.expr("date_from_unix_date(CAST((ts - pmod(ts, 86400000)) DIV 86400000 AS INT))").alias("day")
        versions = self._validate(puts.where(F.col("table_name") == F.lit(table))).where(
            F.col("reason").isNull() & F.col("value").isNotNull() & reduce(Column.__or__, is_cell))
        newest = versions.groupBy("row_key", day).agg(*[
            F.max_by("value", F.when(cell, F.struct("ts", "put_id"))).alias(name) for cell, name in zip(is_cell, names)])
        so_far = Window.partitionBy("row_key").orderBy("day")
        return newest.select("row_key", "day", F.lead("day").over(so_far).alias("until"),
                             *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in names])

    def stats(self, puts: DataFrame) -> DataFrame:
        """Per created table and family: puts, rows, cells, value_bytes.

        ``puts`` is the put log that built the store; applied puts are its
        distinct valid put_ids with a non-NULL value.
        """
        declared = self.tables().select("table_name", F.explode("families").alias("family"))
        zero = F.lit(0).cast("bigint")
        applied = (self._validate(puts).where(F.col("reason").isNull() & F.col("value").isNotNull())
                   .groupBy("table_name", "family")
                   .agg(F.countDistinct("put_id").alias("puts"))
                   .select("table_name", "family", "puts", zero.alias("rows"),
                           zero.alias("cells"), zero.alias("value_bytes")))
        live = (self.live_cells().groupBy("table_name", "family")
                .agg(F.countDistinct("row_key").alias("rows"), F.count(F.lit(1)).alias("cells"),
                     F.sum(F.octet_length("value")).alias("value_bytes"))
                .select("table_name", "family", zero.alias("puts"), "rows", "cells", "value_bytes"))
        base = declared.select("table_name", "family", zero.alias("puts"), zero.alias("rows"),
                               zero.alias("cells"), zero.alias("value_bytes"))
        every = base.unionByName(applied).unionByName(live)
        totals = every.groupBy("table_name", "family").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("puts", "rows", "cells", "value_bytes")])
        return totals.join(bounded_broadcast(declared), ["table_name", "family"], "left_semi")
