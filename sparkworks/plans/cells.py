"""Jobs over the wide-column store built from a put log.

Tables read: ``table_requests(request_id, table_name, families)`` and
``cell_puts(put_id, table_name, row_key, family, qualifier, value, ts)``.
Each job builds its store in a fresh folder under the session's checkpoint
folder unless a root is given.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.cells import CELL_COLUMNS, CellStore, buckets_for
from sparkworks.session import checkpoint_dir, scratch_path
from sparkworks.sources.tables import read_table, table_path

# Keys fetched by get_cells when none are given: a repeat, keys whose byte
# order differs from numeric order, a key with a trailing blank and absent keys.
DEFAULT_KEYS = ("row1", "row1", "row10", "row2", "row5 ", "row999999", "")
DEFAULT_COLUMNS = ("personal:name", "personal:city")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_requests", "request_id", "table_name", "families")


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts", *CELL_COLUMNS)


def _bytes_of(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def new_store(spark: SparkSession, data_dir: str, root: str | None = None) -> CellStore:
    """A store with the tables of table_requests created, no cells yet.

    Its bucket count follows the size of the put log on storage.
    """
    buckets = buckets_for(_bytes_of(spark, table_path(data_dir, "cell_puts")))
    store = CellStore(spark, root or scratch_path(spark, "cell_store"), buckets)
    store.create_tables(_requests(spark, data_dir))
    return store


def loaded_store(spark: SparkSession, data_dir: str, root: str | None = None) -> CellStore:
    """A store with every put of cell_puts applied."""
    store = new_store(spark, data_dir, root)
    store.put(_puts(spark, data_dir))
    return store


def create_cell_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Outcome of each creation request: request_id, table_name, outcome, families."""
    store = CellStore(spark, root or scratch_path(spark, "cell_store"))
    return store.create_tables(_requests(spark, data_dir))


def list_cell_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that exist after the requests: table_name, families (sorted)."""
    return new_store(spark, data_dir).list_tables()


def insert_cells(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live cells after the whole put log: the newest valid version of each cell."""
    return loaded_store(spark, data_dir, root).live_cells()


def quarantine_cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts naming an undeclared table or family: put_id, table_name, family, reason."""
    return loaded_store(spark, data_dir).quarantine()


def _put_in_two_loads(store: CellStore, puts: DataFrame, cut: int | None, null_deletes: bool = False) -> None:
    """Store the puts up to ``cut`` (default: the middle of the put_id range), then merge the later ones."""
    if cut is None:
        lo, hi = puts.agg(F.min("put_id"), F.max("put_id")).first()
        cut = ((lo or 0) + (hi or 0)) // 2
    store.put(puts.where(F.col("put_id") <= F.lit(cut)), null_deletes)
    store.put(puts.where(F.col("put_id") > F.lit(cut)), null_deletes)


def merge_cell_updates(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Live cells after storing the puts up to ``cut`` and merging the later ones into that snapshot."""
    store = new_store(spark, data_dir)
    _put_in_two_loads(store, _puts(spark, data_dir), cut)
    return store.live_cells()


def delete_cells(spark: SparkSession, data_dir: str, cut: int | None = None, root: str | None = None) -> DataFrame:
    """Cells that exist after a log in which a put without a value deletes its cell.

    Deletions hold against older puts that arrive later.  The log is merged in two
    loads (see :func:`merge_cell_updates`); afterwards no file of the store holds a
    deleted value.
    """
    store = new_store(spark, data_dir, root)
    _put_in_two_loads(store, _puts(spark, data_dir), cut, null_deletes=True)
    return store.live_cells()


def rows_by_cell_value(spark: SparkSession, data_dir: str, table: str = "staff",
                       column: str = "professional:designation", value: str = "manager",
                       cut: int | None = None) -> DataFrame:
    """Rows that hold a value in a column, from an index that later puts kept up to date: row_key, ts, put_id."""
    store = new_store(spark, data_dir)
    store.index_values()
    _put_in_two_loads(store, _puts(spark, data_dir), cut)
    return store.rows_with_value(table, column, value)


def get_cells(spark: SparkSession, data_dir: str, table: str = "staff",
              keys: Iterable[str] | DataFrame = DEFAULT_KEYS,
              columns: Sequence[str] = DEFAULT_COLUMNS) -> DataFrame:
    """Named cells of the given row keys: row_key, then family_qualifier columns."""
    return loaded_store(spark, data_dir).get(table, keys, columns)


def scan_cell_table(spark: SparkSession, data_dir: str, table: str = "staff",
                    columns: Sequence[str] = DEFAULT_COLUMNS) -> DataFrame:
    """Rows holding any chosen column, in byte order of the row key."""
    return loaded_store(spark, data_dir).scan(table, columns)


def scan_cells(spark: SparkSession, data_dir: str, table: str = "roster",
               columns: Sequence[str] = ("personal:alias",)) -> DataFrame:
    """Coordinates, version and value length of each live cell of the columns."""
    return loaded_store(spark, data_dir).scan_cells(table, columns)


def cell_row_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row as maps from qualifier to value for families personal and professional."""
    return loaded_store(spark, data_dir).row_maps(("personal", "professional"))


def cell_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and family: applied puts, rows, live cells and value bytes."""
    store = loaded_store(spark, data_dir)
    return store.stats(_puts(spark, data_dir))


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each cell and when it was replaced, so that past states can be read."""
    return new_store(spark, data_dir).versions(_puts(spark, data_dir))


def _salary(text: Column) -> Column:
    """A salary of ASCII digits only that fits 64 bits, else NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def payroll_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and salaries of each designation at the end of every day: day, designation, people, paid, payroll.

    Days run without gaps from the first to the last change.  Each state of a row adds
    to its designation on its first day and is taken off when the next one begins, so
    only changes are summed up, not all rows for every day.
    """
    checkpoint_dir(spark)
    columns = ("professional:designation", "professional:salary")
    states = new_store(spark, data_dir).rows_by_day(_puts(spark, data_dir), "staff", columns).checkpoint()
    last = states.agg(F.max("day")).first()[0]
    salary = _salary(F.col("professional_salary")).cast("decimal(38,0)")
    held = states.where(F.col("professional_designation").isNotNull()).select(
        F.col("professional_designation").alias("designation"), F.coalesce(salary, F.lit(0)).alias("payroll"),
        salary.isNotNull().cast("long").alias("paid"),
        F.explode(F.array(F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))).alias("_c"))
    changes = held.where(F.col("_c.day").isNotNull()).groupBy("designation", "_c.day").agg(
        F.sum("_c.sign").alias("people"), F.sum(F.col("paid") * F.col("_c.sign")).alias("paid"),
        F.sum(F.when(F.col("_c.sign") > 0, F.col("payroll")).otherwise(-F.col("payroll"))).alias("payroll"))
    so_far = Window.partitionBy("designation").orderBy("day")
    until = F.coalesce(F.lead("day").over(so_far), F.date_add(F.lit(last), 1))
    totals = changes.select("designation", "day", until.alias("until"), *[
        F.sum(c).over(so_far).cast(t).alias(c) for c, t in (("people", "long"), ("paid", "long"), ("payroll", "decimal(38,0)"))])
    days = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return totals.where(F.col("people") > 0).select(days.alias("day"), "designation", "people", "paid", "payroll")


def salary_by_designation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and salary range per designation of the staff table.

    ``people`` have the designation; ``paid`` of them have a salary of digits
    only that fits 64 bits, and only those enter the salary columns.
    """
    cells = loaded_store(spark, data_dir).live_cells().where(
        (F.col("table_name") == "staff") & (F.col("family") == "professional"))

    def value_of(qualifier: str):
        return F.max(F.when(F.col("qualifier") == qualifier, F.col("value")))

    people = cells.groupBy("row_key").agg(value_of("designation").alias("designation"),
                                          value_of("salary").alias("_text"))
    return (people.where(F.col("designation").isNotNull()).select("designation", _salary(F.col("_text")).alias("_salary"))
            .groupBy("designation").agg(
                F.count(F.lit(1)).alias("people"), F.count("_salary").alias("paid"),
                F.min("_salary").alias("min_salary"), F.max("_salary").alias("max_salary"),
                F.avg("_salary").alias("mean_salary")))


# Reference SQL (DuckDB dialect) over tables registered under their names.
# Each states what the job of the same name returns; tests compare the two.
_SQL_STORE = """
created AS (
  SELECT r.table_name, list_filter(r.families, lambda x, i: list_position(r.families, x) = i) AS families
  FROM table_requests r
  WHERE len(r.families) > 0 AND r.request_id = (
    SELECT min(r2.request_id) FROM table_requests r2
    WHERE r2.table_name = r.table_name AND len(r2.families) > 0)),
declared AS (SELECT DISTINCT table_name, unnest(families) AS family FROM created),
puts AS (SELECT DISTINCT * FROM cell_puts),
valid AS (SELECT p.* FROM puts p JOIN declared d USING (table_name, family)),
live AS (
  SELECT table_name, row_key, family, qualifier, value, ts, put_id FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY ts DESC, put_id DESC) AS rn
    FROM valid WHERE value IS NOT NULL) WHERE rn = 1)
"""

CREATE_CELL_TABLES_SQL = """
SELECT r.request_id, r.table_name,
  CASE WHEN len(r.families) = 0 THEN 'invalid'
       WHEN r.request_id = (SELECT min(r2.request_id) FROM table_requests r2
                            WHERE r2.table_name = r.table_name AND len(r2.families) > 0)
       THEN 'created' ELSE 'exists' END AS outcome,
  list_filter(r.families, lambda x, i: list_position(r.families, x) = i) AS families
FROM table_requests r
"""

LIST_CELL_TABLES_SQL = f"WITH {_SQL_STORE} SELECT table_name, list_sort(families) AS families FROM created"

INSERT_CELLS_SQL = f"WITH {_SQL_STORE} SELECT * FROM live"

CELL_VERSION_HISTORY_SQL = f"""
WITH {_SQL_STORE}
SELECT table_name, row_key, family, qualifier, value, ts, put_id,
  lead(ts) OVER (PARTITION BY table_name, row_key, family, qualifier
                 ORDER BY ts NULLS FIRST, put_id NULLS FIRST) AS replaced_at
FROM valid WHERE value IS NOT NULL
"""

SALARY_BY_DESIGNATION_SQL = f"""
WITH {_SQL_STORE}, d AS (
  SELECT row_key, value AS designation FROM live
  WHERE table_name = 'staff' AND family = 'professional' AND qualifier = 'designation'),
s AS (
  SELECT row_key, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS salary
  FROM live WHERE table_name = 'staff' AND family = 'professional' AND qualifier = 'salary')
SELECT designation, count(*) AS people, count(salary) AS paid, min(salary) AS min_salary,
       max(salary) AS max_salary, avg(salary) AS mean_salary
FROM d LEFT JOIN s USING (row_key) GROUP BY designation
"""

PAYROLL_BY_DAY_SQL = f"""
WITH {_SQL_STORE},
v AS (SELECT * FROM valid WHERE value IS NOT NULL AND table_name = 'staff' AND family = 'professional'
      AND qualifier IN ('designation', 'salary')),
days AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(make_timestamp(ts * 1000))),
         date_trunc('day', max(make_timestamp(ts * 1000))), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
held AS (SELECT day, row_key, qualifier, arg_max(value, (ts, put_id)) AS value
         FROM days JOIN v ON make_timestamp(v.ts * 1000) < day + INTERVAL 1 DAY GROUP BY ALL),
s AS (SELECT day, row_key, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS salary
      FROM held WHERE qualifier = 'salary')
SELECT h.day, h.value AS designation, count(*) AS people, count(salary) AS paid,
       CAST(coalesce(sum(salary), 0) AS DECIMAL(38,0)) AS payroll
FROM held h LEFT JOIN s USING (day, row_key) WHERE h.qualifier = 'designation' GROUP BY h.day, h.value
"""

MERGE_CELL_UPDATES_SQL = INSERT_CELLS_SQL

DELETE_CELLS_SQL = f"""
WITH {_SQL_STORE}
SELECT table_name, row_key, family, qualifier, value, ts, put_id FROM valid
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, put_id DESC) = 1
  AND value IS NOT NULL
"""

ROWS_BY_CELL_VALUE_SQL = f"""
WITH {_SQL_STORE} SELECT row_key, ts, put_id FROM live
WHERE table_name = 'staff' AND family = 'professional' AND qualifier = 'designation' AND value = 'manager'
"""

QUARANTINE_CELL_PUTS_SQL = f"""
WITH {_SQL_STORE}
SELECT DISTINCT p.put_id, p.table_name, p.family,
  CASE WHEN p.table_name IN (SELECT table_name FROM created) THEN 'unknown_family'
       ELSE 'unknown_table' END AS reason
FROM cell_puts p
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.table_name = p.table_name AND d.family = p.family)
"""

GET_CELLS_SQL = f"""
WITH {_SQL_STORE}, k AS (SELECT DISTINCT unnest([{", ".join(repr(k) for k in DEFAULT_KEYS)}]) AS row_key)
SELECT k.row_key,
  (SELECT value FROM live l WHERE l.table_name = 'staff' AND l.row_key = k.row_key
     AND l.family = 'personal' AND l.qualifier = 'name') AS personal_name,
  (SELECT value FROM live l WHERE l.table_name = 'staff' AND l.row_key = k.row_key
     AND l.family = 'personal' AND l.qualifier = 'city') AS personal_city
FROM k
"""

SCAN_CELL_TABLE_SQL = f"""
WITH {_SQL_STORE}
SELECT row_key,
  max(CASE WHEN qualifier = 'name' THEN value END) AS personal_name,
  max(CASE WHEN qualifier = 'city' THEN value END) AS personal_city
FROM live WHERE table_name = 'staff' AND family = 'personal' AND qualifier IN ('name', 'city')
GROUP BY row_key ORDER BY row_key
"""

SCAN_CELLS_SQL = f"""
WITH {_SQL_STORE}
SELECT row_key, family, qualifier, ts, CAST(strlen(value) AS INTEGER) AS value_length
FROM live WHERE table_name = 'roster' AND family = 'personal' AND qualifier = 'alias'
ORDER BY row_key, family, qualifier
"""

CELL_ROW_MAPS_SQL = f"""
WITH {_SQL_STORE}
SELECT table_name, row_key,
  coalesce(map_from_entries(list(struct_pack(k := qualifier, v := value))
           FILTER (WHERE family = 'personal')), MAP {{}}) AS personal,
  coalesce(map_from_entries(list(struct_pack(k := qualifier, v := value))
           FILTER (WHERE family = 'professional')), MAP {{}}) AS professional
FROM live GROUP BY table_name, row_key
"""

CELL_STORE_STATS_SQL = f"""
WITH {_SQL_STORE}
SELECT d.table_name, d.family,
  (SELECT count(DISTINCT put_id) FROM valid v WHERE v.table_name = d.table_name
     AND v.family = d.family AND v.value IS NOT NULL) AS puts,
  (SELECT count(DISTINCT row_key) FROM live l WHERE l.table_name = d.table_name
     AND l.family = d.family) AS rows,
  (SELECT count(*) FROM live l WHERE l.table_name = d.table_name AND l.family = d.family) AS cells,
  (SELECT CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) FROM live l
     WHERE l.table_name = d.table_name AND l.family = d.family) AS value_bytes
FROM declared d
"""
