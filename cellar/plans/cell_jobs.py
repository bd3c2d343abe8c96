"""Jobs over the mutation log of a versioned wide-column user table.

The ``cell_log`` table is the log; reads resolve puts against delete
markers as described in :mod:`cellar.operators.cells`. ``NOW`` is the clock
of these jobs: puts logged without a time take it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import parse_int64
from cellar.operators import cells as C
from cellar.session import read_table, scratch_dir, stored
from cellar.sources.cell_table import CellTable, add_markers, append_mutations as _append

NOW = 1794182400000000  # 2026-11-10 00:00 UTC, epoch microseconds
HOT_ROW = "u000000000007"


def cell_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_log")


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest visible version of every cell."""
    return C.latest_cells(cell_log(spark, data_dir), NOW)


def keep_versions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The newest ``n`` visible versions of every cell."""
    return C.keep_versions(cell_log(spark, data_dir), n, NOW)


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: int = 1793880000000000) -> DataFrame:
    """The table as it read at 2026-11-05 12:00 UTC."""
    return C.snapshot_as_of(cell_log(spark, data_dir), as_of, NOW)


def stats_at_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every change of a row's ``info`` cells, its ``stat`` cells as they read at that moment."""
    history = stored(C.versions(C.visible_puts(
        cell_log(spark, data_dir).where(F.col("family").isin("info", "stat")), NOW)).drop("version"), "history")
    changes = history.where("family = 'info'").select("row_key", F.col("ts").alias("at")).distinct()
    found = C.snapshots_at(history.where("family = 'stat'"), changes)
    return found.select("row_key", F.col("at").alias("changed"), "qualifier", "ts", "value")


def get_row(spark: SparkSession, data_dir: str, row_key: str = HOT_ROW) -> DataFrame:
    """One whole row by key (by default the busiest row of the log)."""
    return C.get_row(cell_log(spark, data_dir), row_key, NOW)


def rows_ending_in(cells: DataFrame, digit: str) -> DataFrame:
    """Distinct row keys of the log ending in ``digit``."""
    return cells.filter(F.col("row_key").endswith(digit)).select("row_key").distinct()


def get_rows_for_keys(spark: SparkSession, data_dir: str, keys: DataFrame) -> DataFrame:
    """Point lookups for a whole table of row keys."""
    return C.get_rows(cell_log(spark, data_dir), keys, NOW)


def scan_range(spark: SparkSession, data_dir: str, start: str = "u000000001000",
               stop: str = "u000000002000") -> DataFrame:
    """Rows with keys in ``[start, stop)``."""
    return C.scan_range(cell_log(spark, data_dir), start, stop, NOW)


def select_columns(spark: SparkSession, data_dir: str,
                   columns: tuple[str, ...] = ("stat", "info:name")) -> DataFrame:
    """Only family ``stat`` and column ``info:name``."""
    return C.select_columns(cell_log(spark, data_dir), columns, NOW)


def scan_time_range(spark: SparkSession, data_dir: str, lo: int = 1793664000000000,
                    hi: int = 1793750400000000) -> DataFrame:
    """Newest visible version per cell on 2026-11-03 (UTC)."""
    return C.scan_time_range(cell_log(spark, data_dir), lo, hi, NOW)


def filter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of family ``tag`` whose value is ``'1'``."""
    pred = (F.col("family") == "tag") & (F.col("value") == "1")
    return C.filter_cells(cell_log(spark, data_dir), pred, NOW)


def scan_prefix(spark: SparkSession, data_dir: str, prefix: str = "u0000000010") -> DataFrame:
    """Rows whose key starts with ``prefix``."""
    return C.scan_prefix(cell_log(spark, data_dir), prefix, NOW)


def scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key range, families, time range, two versions and a non-empty value filter."""
    return C.scan(cell_log(spark, data_dir), now=NOW,
                  start="u000000001000", stop="u000000005000", columns=["info", "stat"],
                  time_range=(1793577600000000, 1794009600000000), max_versions=2,
                  value_filter=F.col("value") != "")


def expire_cells(spark: SparkSession, data_dir: str, ttl_seconds: int = 172800) -> DataFrame:
    """Newest visible version per cell under a two-day time-to-live."""
    return C.expire_cells(cell_log(spark, data_dir), ttl_seconds, NOW)


def newest_first(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 newest visible versions by reversed-time key."""
    return C.newest_first(cell_log(spark, data_dir), k)


def scan_page(spark: SparkSession, data_dir: str, after_key: str = "u000000001500",
              n: int = 50) -> DataFrame:
    """The page of 50 rows after ``after_key`` with their current cells."""
    return C.scan_page(cell_log(spark, data_dir), after_key, n, NOW)


STAT_COLUMNS = ("logins", "score", "last_seen", "balance", "visits")


def to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ``stat`` cells as typed rows with 64-bit integer columns."""
    schema = {q: "bigint" for q in STAT_COLUMNS}
    out = C.to_rows(cell_log(spark, data_dir), "stat", schema, NOW,
                    parse={q: parse_int64 for q in STAT_COLUMNS})
    return out.select("row_key", *STAT_COLUMNS)


def cell_sql_view(spark: SparkSession, data_dir: str, view: str = "current_cells") -> DataFrame:
    """Rows of the current-cells SQL view counted by ``info:level``."""
    C.register_view(cell_log(spark, data_dir), view, {"info:level": "string"}, NOW)
    return spark.sql(f"SELECT `info:level` AS level, count(*) AS n_rows FROM {view} GROUP BY `info:level`")


def to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace inventory rows as sparse string cells of family ``meta``."""
    inv = read_table(spark, data_dir, "fs_inventory")
    columns = ["parent", "is_dir", "permission", "owner", "grp", "length", "replication",
               "block_size", "atime", "ns_quota", "ds_quota"]
    return C.to_cells(inv, "path", "meta", F.unix_micros("mtime"), F.col("inode_id"), columns,
                      as_string={"atime": F.unix_micros("atime").cast("string")})


def _stored_log(spark: SparkSession, data_dir: str, name: str) -> CellTable:
    """A stored table whose base is the log, with appends in a fresh folder."""
    return CellTable(spark, scratch_dir(spark, name),
                     base_paths=(f"{data_dir.rstrip('/')}/cell_log.parquet",))


def append_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the whole log into an empty stored table and read it back."""
    table = CellTable(spark, scratch_dir(spark, "append_mutations"))
    _append(table, cell_log(spark, data_dir), NOW)
    return table.read()


def delete_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the newest version of every ``info`` cell in rows ending in '1'."""
    table = _stored_log(spark, data_dir, "delete_versions")
    cells = table.read()
    targets = C.scan(cells.filter(F.col("row_key").endswith("1")), now=NOW, columns=["info"])
    add_markers(table, targets, "del_version")
    return C.scan(table.read().filter(F.col("row_key").endswith("1")), now=NOW)


def delete_columns(spark: SparkSession, data_dir: str, ts: int = 1793923200000000) -> DataFrame:
    """Delete ``stat:score`` up to ``ts`` in every row ending in '2'."""
    table = _stored_log(spark, data_dir, "delete_columns")
    targets = (rows_ending_in(table.read(), "2")
               .select("row_key", F.lit("stat").alias("family"), F.lit("score").alias("qualifier"),
                       F.lit(ts).alias("ts")))
    add_markers(table, targets, "del_column")
    return C.scan(table.read().filter(F.col("row_key").endswith("2")), now=NOW)


def delete_families(spark: SparkSession, data_dir: str, ts: int = 1793923200000000) -> DataFrame:
    """Delete family ``tag`` up to ``ts`` in rows ending in '3' and in the busiest row."""
    table = _stored_log(spark, data_dir, "delete_families")
    target_rows = rows_ending_in(table.read(), "3").unionByName(
        spark.createDataFrame([(HOT_ROW,)], "row_key string")).distinct()
    targets = target_rows.select("row_key", F.lit("tag").alias("family"),
                                 F.lit(None).cast("string").alias("qualifier"), F.lit(ts).alias("ts"))
    add_markers(table, targets, "del_family")
    cells = table.read()
    return C.scan(cells.filter(F.col("row_key").endswith("3") | (F.col("row_key") == HOT_ROW)), now=NOW)


def compact_cell_history(spark: SparkSession, data_dir: str, max_versions: int = 2,
                         ttl_seconds: int = 259200) -> DataFrame:
    """Reduce the log to surviving puts and write it clustered to a new table."""
    from cellar.sources.layout import read_sorted_table, write_sorted_table
    out = scratch_dir(spark, "compact_cell_history")
    kept = C.compact_history(cell_log(spark, data_dir), max_versions, ttl_seconds, NOW)
    write_sorted_table(kept, out, n_files=16)
    return read_sorted_table(spark, out, kept.schema).select("row_key", "family", "qualifier", "ts", "seq", "value")


def export_cell_changes(spark: SparkSession, data_dir: str, t1: int = 1794009600000000,
                        t2: int = 1794096000000000) -> DataFrame:
    """Write the cells added, changed or removed on 2026-11-08 (UTC) as a change feed."""
    out = scratch_dir(spark, "export_cell_changes")
    C.changes_between(cell_log(spark, data_dir), t1, t2).write.parquet(out)
    return spark.read.parquet(out)


# --- SQL stating what the jobs above return, for DuckDB over the same tables ---
# Visible versions written the slow, obvious way: one row per distinct log
# row, the highest-seq put per cell and ts, and correlated NOT EXISTS checks
# against every marker. ``{where}`` restricts puts and markers alike.

def visible_versions_sql(where: str = "TRUE", now: str = str(NOW)) -> str:
    return f"""
WITH c AS (SELECT DISTINCT * FROM cell_log WHERE {where}),
p AS (SELECT row_key, family, qualifier, coalesce(ts, {now}) AS ts, seq, value
      FROM c WHERE op = 'put' AND (ts IS NOT NULL OR {now} IS NOT NULL)),
best AS (SELECT * FROM p
         QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1)
SELECT b.* FROM best b
WHERE NOT EXISTS (SELECT 1 FROM c m WHERE m.op = 'del_version' AND m.row_key = b.row_key
                  AND m.family = b.family AND m.qualifier = b.qualifier AND m.ts = b.ts)
  AND NOT EXISTS (SELECT 1 FROM c m WHERE m.op = 'del_column' AND m.row_key = b.row_key
                  AND m.family = b.family AND m.qualifier = b.qualifier AND m.ts >= b.ts)
  AND NOT EXISTS (SELECT 1 FROM c m WHERE m.op = 'del_family' AND m.row_key = b.row_key
                  AND m.family = b.family AND m.ts >= b.ts)
"""


def newest_sql(where: str = "TRUE", put_where: str = "TRUE") -> str:
    return f"""
WITH v AS ({visible_versions_sql(where)})
SELECT row_key, family, qualifier, ts, value FROM v WHERE {put_where}
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
"""


LATEST_CELLS_SQL = newest_sql()

KEEP_VERSIONS_SQL = f"""
WITH v AS ({visible_versions_sql()})
SELECT row_key, family, qualifier, ts, value,
       CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS INTEGER) AS version
FROM v QUALIFY version <= 3
"""

SNAPSHOT_AS_OF_SQL = newest_sql(put_where="ts <= 1793880000000000")

GET_ROW_SQL = f"""
SELECT family, qualifier, ts, value FROM ({newest_sql("row_key = 'u000000000007'")})
"""

SCAN_RANGE_SQL = newest_sql("row_key >= 'u000000001000' AND row_key < 'u000000002000'")

SELECT_COLUMNS_SQL = f"""
SELECT * FROM ({LATEST_CELLS_SQL}) WHERE family = 'stat' OR (family = 'info' AND qualifier = 'name')
"""

SCAN_TIME_RANGE_SQL = newest_sql(put_where="ts >= 1793664000000000 AND ts < 1793750400000000")

FILTER_CELLS_SQL = f"SELECT * FROM ({LATEST_CELLS_SQL}) WHERE family = 'tag' AND value = '1'"

SCAN_PREFIX_SQL = newest_sql("starts_with(row_key, 'u0000000010')")

SCAN_CELLS_SQL = f"""
WITH v AS ({visible_versions_sql("row_key >= 'u000000001000' AND row_key < 'u000000005000'")}),
r AS (SELECT * FROM v WHERE family IN ('info', 'stat')
      AND ts >= 1793577600000000 AND ts < 1794009600000000
      QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 2)
SELECT row_key, family, qualifier, ts, value FROM r WHERE value <> ''
"""

EXPIRE_CELLS_SQL = newest_sql(put_where=f"ts >= {NOW} - 172800000000")

NEWEST_FIRST_SQL = f"""
WITH v AS ({visible_versions_sql(now="NULL")})
SELECT lpad(CAST(9223372036854775807 - ts AS VARCHAR), 19, '0') AS rev_key,
       row_key, family, qualifier, ts, seq, value
FROM v ORDER BY rev_key, seq DESC LIMIT 100
"""

SCAN_PAGE_SQL = f"""
WITH l AS ({newest_sql("row_key > 'u000000001500'")}),
page AS (SELECT DISTINCT row_key FROM l ORDER BY row_key LIMIT 50)
SELECT l.* FROM l JOIN page USING (row_key)
"""

TO_ROWS_SQL = f"""
WITH l AS ({LATEST_CELLS_SQL}),
s AS (SELECT row_key, qualifier,
             CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS v
      FROM l WHERE family = 'stat' AND qualifier IN ('logins', 'score', 'last_seen', 'balance', 'visits'))
SELECT row_key,
       max(v) FILTER (WHERE qualifier = 'logins') AS logins,
       max(v) FILTER (WHERE qualifier = 'score') AS score,
       max(v) FILTER (WHERE qualifier = 'last_seen') AS last_seen,
       max(v) FILTER (WHERE qualifier = 'balance') AS balance,
       max(v) FILTER (WHERE qualifier = 'visits') AS visits
FROM s GROUP BY row_key
"""

CELL_SQL_VIEW_SQL = f"""
WITH l AS ({LATEST_CELLS_SQL}),
r AS (SELECT row_key, max(value) FILTER (WHERE family = 'info' AND qualifier = 'level') AS level
      FROM l GROUP BY row_key)
SELECT level, count(*) AS n_rows FROM r GROUP BY level
"""

APPEND_MUTATIONS_SQL = f"""
SELECT row_key, family, qualifier,
       CASE WHEN op = 'put' AND ts IS NULL THEN {NOW} ELSE ts END AS ts, seq, op, value
FROM (SELECT DISTINCT * FROM cell_log)
"""

COMPACT_CELL_HISTORY_SQL = f"""
WITH v AS ({visible_versions_sql()})
SELECT row_key, family, qualifier, ts, seq, value FROM v
WHERE ts >= {NOW} - 259200000000
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 2
"""

TO_CELLS_SQL = """
WITH i AS (SELECT * FROM fs_inventory),
u AS (
  SELECT path, inode_id, mtime, 'parent' AS q, parent AS v FROM i
  UNION ALL SELECT path, inode_id, mtime, 'is_dir', CASE WHEN is_dir THEN 'true' ELSE 'false' END FROM i
  UNION ALL SELECT path, inode_id, mtime, 'permission', permission FROM i
  UNION ALL SELECT path, inode_id, mtime, 'owner', owner FROM i
  UNION ALL SELECT path, inode_id, mtime, 'grp', grp FROM i
  UNION ALL SELECT path, inode_id, mtime, 'length', CAST(length AS VARCHAR) FROM i
  UNION ALL SELECT path, inode_id, mtime, 'replication', CAST(replication AS VARCHAR) FROM i
  UNION ALL SELECT path, inode_id, mtime, 'block_size', CAST(block_size AS VARCHAR) FROM i
  UNION ALL SELECT path, inode_id, mtime, 'atime', CAST(epoch_us(atime) AS VARCHAR) FROM i
  UNION ALL SELECT path, inode_id, mtime, 'ns_quota', CAST(ns_quota AS VARCHAR) FROM i
  UNION ALL SELECT path, inode_id, mtime, 'ds_quota', CAST(ds_quota AS VARCHAR) FROM i
)
SELECT path AS row_key, 'meta' AS family, q AS qualifier, epoch_us(mtime) AS ts, inode_id AS seq,
       'put' AS op, v AS value
FROM u WHERE v IS NOT NULL
"""


def as_of_sql(t: int) -> str:
    """Current cells of the log cut at ``t``, with NULL qualifiers equal to each other."""
    return f"""
SELECT row_key, family, qualifier, value FROM cell_log b WHERE op = 'put' AND ts <= {t}
  AND NOT EXISTS (SELECT 1 FROM cell_log m WHERE m.row_key = b.row_key AND m.family = b.family AND m.ts <= {t} AND m.ts >= b.ts
    AND (m.op = 'del_family' OR (m.qualifier IS NOT DISTINCT FROM b.qualifier
         AND (m.op = 'del_column' OR (m.op = 'del_version' AND m.ts = b.ts)))))
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) = 1
"""


EXPORT_CELL_CHANGES_SQL = f"""
WITH u AS (SELECT *, 1 AS side FROM ({as_of_sql(1794009600000000)}) UNION ALL SELECT *, 2 FROM ({as_of_sql(1794096000000000)})),
g AS (SELECT row_key, family, qualifier, bool_or(side = 1) AS had, bool_or(side = 2) AS has,
             max(value) FILTER (WHERE side = 1) AS old_value, max(value) FILTER (WHERE side = 2) AS new_value FROM u GROUP BY ALL)
SELECT row_key, family, qualifier, CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value
FROM g WHERE had <> has OR old_value IS DISTINCT FROM new_value
"""

def repair_stale_replicas(spark: SparkSession, replica_paths: list[str], out: str) -> DataFrame:
    """Give each replica of the log what only others hold, and report every cell that it read wrongly before.

    The replicas are Parquet tables; the repaired ones are written to
    ``replica=<number>`` below ``out``. Mutations are told apart by ``seq``.
    Those that all replicas hold and read alike are left out once merged.
    """
    replicas = [spark.read.parquet(path) for path in replica_paths]
    n = len(replicas)
    alike = (F.col("held_by") == (1 << n) - 1) & F.col("read_by").isin(0, (2 << n) - 1)
    merged = stored(C.merge_replicas(replicas, NOW).where(~alike), "replica-differences")
    for i, replica in enumerate(replicas):
        lacking = merged.where(F.col("held_by").bitwiseAND(F.lit(1 << i).cast("bigint")) == 0)
        replica.select(*C.CELL_COLUMNS).unionByName(lacking.select(*C.CELL_COLUMNS)).write.parquet(f"{out}/replica={i}")
    return C.replica_differences(merged, n, NOW)


STATS_AT_PROFILE_CHANGES_SQL = f"""
WITH v AS ({visible_versions_sql()}),
c AS (SELECT DISTINCT row_key, ts AS changed FROM v WHERE family = 'info')
SELECT c.row_key, c.changed, v.qualifier, v.ts, v.value
FROM c JOIN v ON v.row_key = c.row_key AND v.family = 'stat' AND v.ts <= c.changed
QUALIFY row_number() OVER (PARTITION BY c.row_key, c.changed, v.qualifier ORDER BY v.ts DESC) = 1
"""
