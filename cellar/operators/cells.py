"""Versioned wide-column tables kept as a long-form mutation log.

A table is a DataFrame of cells::

    row_key STRING, family STRING, qualifier STRING, ts BIGINT, seq BIGINT,
    op STRING, value STRING

``op`` is ``put`` or a delete marker: ``del_version`` hides exactly its
``ts`` of one cell, ``del_column`` hides the cell at or before its ``ts``,
``del_family`` (qualifier NULL) hides the row's family at or before its
``ts``. ``ts`` is the version time in epoch microseconds, ``seq`` the write
order; of two puts on one cell and ``ts`` the higher ``seq`` counts. Markers
act on timestamps, not on arrival order. Names compare as exact strings.

Read order: key and family restrictions (safe for markers) -> visibility
against *all* markers -> time range and time-to-live on the surviving puts
-> version limit -> user filter. A value filter therefore never brings back
an overwritten or deleted value, and a time bound never lets a marker be
missed.

Plan shape: markers are aggregated first (per family, per column, per
version; map-side combined). When their measured size fits the broadcast
budget they are broadcast and the puts are never shuffled before the final
per-cell aggregate, itself combined on the map side; otherwise puts and
markers are shuffled together once, by row key and family.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.ordered import as_of_join
from cellar.session import cache

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "op", "value"]
MARKER_OPS = ("del_version", "del_column", "del_family")

# Largest marker set, in bytes of key data, that is shipped to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def stamp_missing_ts(cells: DataFrame, now: int | None) -> DataFrame:
    """Give puts without ``ts`` the time ``now``; with ``now`` None drop them."""
    is_put = F.col("op") == "put"
    if now is None:
        return cells.filter(~(is_put & F.col("ts").isNull()))
    return cells.withColumn(
        "ts", F.when(is_put & F.col("ts").isNull(), F.lit(now).cast("bigint")).otherwise(F.col("ts")))


def _markers(cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, bool]:
    """Aggregated family, column and version markers, and whether to broadcast."""
    m = (cells.filter(F.col("op").isin(*MARKER_OPS))
         .groupBy("row_key", "family",
                  F.when(F.col("op") != "del_family", F.col("qualifier")).alias("qualifier"),
                  "op",
                  F.when(F.col("op") == "del_version", F.col("ts")).alias("vts"))
         .agg(F.max("ts").alias("mts")))
    m = cache(m)
    stats = m.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.coalesce(F.octet_length("row_key"), F.lit(0))
                        + F.coalesce(F.octet_length("family"), F.lit(0))
                        + F.coalesce(F.octet_length("qualifier"), F.lit(0)) + 32).alias("bytes")).first()
    budget = int(cells.sparkSession.conf.get("cellar.markers.broadcastBytes", str(DEFAULT_BROADCAST_BYTES)))
    small = (stats["bytes"] or 0) <= budget
    fam = m.filter(F.col("op") == "del_family").select("row_key", "family", F.col("mts").alias("_fam_ts"))
    col = m.filter(F.col("op") == "del_column").select(*CELL, F.col("mts").alias("_col_ts"))
    ver = m.filter(F.col("op") == "del_version").select(*CELL, F.col("vts").alias("ts"))
    return fam, col, ver, small


def _join_cells(puts: DataFrame, markers: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join markers to puts on keys that may be NULL, such as a missing qualifier."""
    own = markers.withColumnsRenamed({k: f"_m_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & puts[k].eqNullSafe(own[f"_m_{k}"])
    return puts.join(own, same, how).drop(*[f"_m_{k}" for k in keys])


def _beside_markers(puts: DataFrame, fam: DataFrame, col: DataFrame, ver: DataFrame) -> DataFrame:
    """Puts with their family's and column's furthest marker, without those that a version marker hides.

    Puts and markers are shuffled together once, by row key and family; later
    aggregates per cell need no other shuffle.
    """
    rows = puts.withColumn("_put", F.lit(True))
    for markers in (fam, col, ver.withColumn("_gone", F.lit(True))):
        rows = rows.unionByName(markers, allowMissingColumns=True)
    rows = rows.repartition("row_key", "family")
    for name, keys in (("_gone", [*CELL, "ts"]), ("_col_ts", CELL), ("_fam_ts", CELL[:2])):
        rows = rows.withColumn(name, F.max(name).over(Window.partitionBy(*keys)))
    return rows.where("_put and _gone is null").drop("_put", "_gone")


def visible_puts(cells: DataFrame, now: int | None, put_filter: Column | None = None,
                 times: Iterable[Column] = ()) -> DataFrame:
    """Puts not hidden by any marker: ``row_key, family, qualifier, ts, seq, value``.

    ``put_filter`` and the conditions ``times`` on ``ts`` restrict the puts
    only; markers are always taken whole, so a filter cannot unhide a put. The
    times also hold for the stored ``ts``, where the scan can skip data. Exact
    repeated rows need no removal: they carry the same ``seq`` and the same
    verdict.
    """
    stamped = stamp_missing_ts(cells, now)
    raw = cells.filter(F.col("op") == "put")
    for t in times:
        raw = raw.filter(F.col("ts").isNull() | t)
    puts = stamp_missing_ts(raw, now)
    for t in times:
        puts = puts.filter(t)
    if put_filter is not None:
        puts = puts.filter(put_filter)
    puts = puts.select("row_key", "family", "qualifier", "ts", "seq", "value")
    fam, col, ver, small = _markers(stamped)
    if small:
        fam, col, ver = F.broadcast(fam), F.broadcast(col), F.broadcast(ver)
        joined = _join_cells(_join_cells(puts.join(fam, ["row_key", "family"], "left"), col, CELL, "left"),
                             ver, CELL + ["ts"], "left_anti")
    else:
        joined = _beside_markers(puts, fam, col, ver)
    hidden = ((F.col("_fam_ts").isNotNull() & (F.col("_fam_ts") >= F.col("ts")))
              | (F.col("_col_ts").isNotNull() & (F.col("_col_ts") >= F.col("ts"))))
    return joined.filter(~hidden).drop("_fam_ts", "_col_ts")


def latest(visible: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Newest visible version per cell: largest ``ts``, then largest ``seq``."""
    best = F.max(F.struct("ts", "seq", "value")).alias("_b")
    return (visible.groupBy(*keys).agg(best)
            .select(*keys, F.col("_b.ts").alias("ts"), F.col("_b.value").alias("value")))


def versions(visible: DataFrame, n: int | None = None, with_seq: bool = False) -> DataFrame:
    """Distinct visible ``ts`` per cell (highest ``seq`` each), newest ``n`` of them.

    Adds ``version`` (1 = newest). The limit plans as a window group limit,
    applied per map partition before the shuffle as well as after it.
    """
    per_ts = (visible.groupBy(*CELL, "ts").agg(F.max(F.struct("seq", "value")).alias("_b"))
              .select(*CELL, "ts", F.col("_b.seq").alias("seq"), F.col("_b.value").alias("value")))
    w = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    ranked = per_ts.withColumn("version", F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col("version") <= n)
    cols = [*CELL, "ts"] + (["seq"] if with_seq else []) + ["value", "version"]
    return ranked.select(*cols)


def _restrict_rows(cells: DataFrame, start: str | None = None, stop: str | None = None,
                   prefix: str | None = None, row_key: str | None = None,
                   families: Iterable[str] | None = None) -> DataFrame:
    """Key and family restrictions, safe to apply to markers as well as puts."""
    if row_key is not None:
        cells = cells.filter(F.col("row_key") == row_key)
    if start is not None:
        cells = cells.filter(F.col("row_key") >= start)
    if stop is not None:
        cells = cells.filter(F.col("row_key") < stop)
    if prefix is not None:
        cells = cells.filter(F.col("row_key").startswith(prefix))
    if families is not None:
        cells = cells.filter(F.col("family").isin(*sorted(set(families))))
    return cells


def _column_filter(columns: Iterable[str]) -> tuple[list[str], Column]:
    """Families referenced and a put filter for ``family`` / ``family:qualifier`` specs."""
    whole, exact = set(), set()
    for spec in columns:
        fam, sep, qual = spec.partition(":")
        (exact.add((fam, qual)) if sep else whole.add(fam))
    cond = F.lit(False)
    if whole:
        cond = cond | F.col("family").isin(*sorted(whole))
    for fam, qual in sorted(exact):
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return sorted(whole | {f for f, _ in exact}), cond


def scan(cells: DataFrame, *, now: int | None, start: str | None = None, stop: str | None = None,
         prefix: str | None = None, row_key: str | None = None, keys: DataFrame | None = None,
         columns: Iterable[str] | None = None, time_range: tuple[int | None, int | None] | None = None,
         ttl_seconds: int | None = None, max_versions: int | None = 1,
         value_filter: Column | None = None, with_version: bool = False) -> DataFrame:
    """General read of a cell table in the read order of this module.

    ``start``/``stop`` bound row keys half-open in byte order, ``prefix`` and
    ``row_key`` select rows, ``keys`` is a DataFrame of requested row keys,
    ``columns`` lists families or ``family:qualifier`` columns, ``time_range``
    is half-open ``[lo, hi)``, ``ttl_seconds`` drops versions older than
    ``now - ttl``, ``max_versions`` keeps the newest versions per cell (None
    keeps all), ``value_filter`` applies last.
    """
    families, put_filter = (None, None)
    if columns is not None:
        families, put_filter = _column_filter(columns)
    rows = _restrict_rows(cells, start, stop, prefix, row_key, families)
    if keys is not None:
        rows = rows.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    times = []
    if time_range is not None:
        lo, hi = time_range
        if lo is not None:
            times.append(F.col("ts") >= lo)
        if hi is not None:
            times.append(F.col("ts") < hi)
    if ttl_seconds is not None:
        if now is None:
            raise ValueError("a time-to-live needs now")
        times.append(F.col("ts") >= now - ttl_seconds * 1_000_000)
    vis = visible_puts(rows, now, put_filter, times)
    if max_versions == 1 and not with_version:
        out = latest(vis)
    else:
        out = versions(vis, max_versions)
        if not with_version:
            out = out.drop("version")
    if value_filter is not None:
        out = out.filter(value_filter)
    return out


def latest_cells(cells: DataFrame, now: int) -> DataFrame:
    """Newest visible version of every cell."""
    return scan(cells, now=now)


def keep_versions(cells: DataFrame, n: int, now: int) -> DataFrame:
    """Newest ``n`` visible versions per cell with their version number."""
    return scan(cells, now=now, max_versions=n, with_version=True)


def snapshot_as_of(cells: DataFrame, as_of: int, now: int) -> DataFrame:
    """The table as read at ``as_of``; markers of any time still hide data."""
    return scan(cells, now=now, time_range=(None, as_of + 1))


def snapshots_at(history: DataFrame, instants: DataFrame) -> DataFrame:
    """The cells of chosen rows as they read at many instants: row_key, at, family, qualifier, ts, value.

    ``instants`` has ``row_key`` and ``at``; ``history`` holds visible versions
    as :func:`versions` returns them. For each instant of a row there is one
    row per cell that had a version by then, as :func:`snapshot_as_of` gives
    for a single instant.
    """
    began = history.groupBy(*CELL).agg(F.min("ts").alias("_began"))
    asked = instants.select("row_key", "at").join(began, "row_key").where("_began <= at").drop("_began")
    found = as_of_join(asked, history.select(*CELL, "ts", "value"), CELL, "at", "ts")
    return found.select("row_key", "at", "family", "qualifier", "found.ts", "found.value")


def get_row(cells: DataFrame, row_key: str, now: int) -> DataFrame:
    """One whole row: newest visible value of each of its columns."""
    return scan(cells, now=now, row_key=row_key).drop("row_key")


def get_rows(cells: DataFrame, keys: DataFrame, now: int) -> DataFrame:
    """Point lookups for a table of row keys; unknown keys give nothing."""
    return scan(cells, now=now, keys=keys)


def scan_range(cells: DataFrame, start: str | None, stop: str | None, now: int) -> DataFrame:
    """Rows with ``start <= row_key < stop`` (None is unbounded)."""
    return scan(cells, now=now, start=start, stop=stop)


def scan_prefix(cells: DataFrame, prefix: str, now: int) -> DataFrame:
    """Rows whose key starts with ``prefix``."""
    return scan(cells, now=now, prefix=prefix)


def select_columns(cells: DataFrame, columns: Iterable[str], now: int) -> DataFrame:
    """Only the given families and ``family:qualifier`` columns."""
    return scan(cells, now=now, columns=columns)


def scan_time_range(cells: DataFrame, lo: int | None, hi: int | None, now: int) -> DataFrame:
    """Newest visible version per cell with ``lo <= ts < hi``."""
    return scan(cells, now=now, time_range=(lo, hi))


def filter_cells(cells: DataFrame, predicate: Column, now: int) -> DataFrame:
    """Current cells matching a user predicate, applied after the newest version is chosen."""
    return scan(cells, now=now, value_filter=predicate)


def expire_cells(cells: DataFrame, ttl_seconds: int, now: int) -> DataFrame:
    """Newest visible version per cell under a time-to-live; the boundary is kept."""
    return scan(cells, now=now, ttl_seconds=ttl_seconds)


def newest_first(cells: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest visible versions, ordered by a reversed-time row key.

    ``rev_key`` is ``Long.MAX_VALUE - ts`` zero-padded to 19 digits, so byte
    order is newest first. Puts without ``ts`` are left out. The limit plans
    as a distributed top-k.
    """
    vis = visible_puts(cells, None)
    per_ts = (vis.groupBy(*CELL, "ts").agg(F.max(F.struct("seq", "value")).alias("_b"))
              .select(*CELL, "ts", F.col("_b.seq").alias("seq"), F.col("_b.value").alias("value")))
    rev = F.lpad((F.lit(2**63 - 1).cast("bigint") - F.col("ts")).cast("string"), 19, "0")
    return (per_ts.withColumn("rev_key", rev)
            .orderBy(F.col("rev_key").asc(), F.col("seq").desc()).limit(k)
            .select("rev_key", *CELL, "ts", "seq", "value"))


def scan_page(cells: DataFrame, after_key: str | None, n: int, now: int) -> DataFrame:
    """Keyset pagination: the ``n`` next rows after ``after_key`` with their cells.

    Takes the next few hundred row keys, resolves what is visible in that key
    range only, and goes on with a wider range until the page is full, so a
    page costs the same wherever it begins. The page is at most ``n`` keys.
    """
    keys: list[str] = []
    step = max(256, 2 * n)
    while len(keys) < n:
        rest = cells if after_key is None else cells.filter(F.col("row_key") > after_key)
        ahead = [r["row_key"] for r in rest.filter(F.col("op") == "put").select("row_key").distinct()
                 .orderBy("row_key").limit(step).collect()]
        if not ahead:
            break
        shown = visible_puts(rest.filter(F.col("row_key") <= ahead[-1]), now).select("row_key").distinct()
        keys += [r["row_key"] for r in shown.orderBy("row_key").limit(n - len(keys)).collect()]
        after_key, step = ahead[-1], min(2 * step, 100_000)
    return scan(cells.filter(F.col("row_key").isin(*keys)) if keys else cells.limit(0), now=now)


def to_rows(cells: DataFrame, family: str, schema: dict[str, str], now: int,
            parse: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Current cells of one family as typed rows, one column per qualifier.

    ``schema`` maps qualifier -> Spark type; values that do not convert are
    NULL, as are missing cells. One shuffle on ``row_key`` after visibility.
    """
    quals = list(schema)
    vis = visible_puts(_restrict_rows(cells, families=[family]), now,
                       F.col("qualifier").isin(*quals))
    aggs = []
    for q in quals:
        match = F.col("qualifier") == q
        raw = F.max_by(F.when(match, F.col("value")), F.when(match, F.struct("ts", "seq")))
        conv = parse[q](raw) if parse and q in parse else raw.try_cast(schema[q])
        aggs.append(conv.alias(q))
    return vis.groupBy("row_key").agg(*aggs)


def register_view(cells: DataFrame, name: str, columns: dict[str, str], now: int) -> DataFrame:
    """Register the current cells as a SQL view, one row per row key.

    ``columns`` maps ``family:qualifier`` to a Spark type; each becomes a
    column of that name holding the newest visible value, so SQL can query
    the wide-column table with backquoted names. Rows with any visible cell
    appear, also when none of the chosen columns is set.
    """
    vis = visible_puts(cells, now)
    aggs = []
    for spec, typ in columns.items():
        fam, _, qual = spec.partition(":")
        match = (F.col("family") == fam) & (F.col("qualifier") == qual)
        raw = F.max_by(F.when(match, F.col("value")), F.when(match, F.struct("ts", "seq")))
        aggs.append((raw if typ == "string" else raw.try_cast(typ)).alias(spec))
    view = vis.groupBy("row_key").agg(*aggs)
    view.createOrReplaceTempView(name)
    return view


def to_cells(df: DataFrame, row_key: str, family: str, ts: Column, seq: Column,
             columns: Sequence[str], as_string: dict[str, Column] | None = None) -> DataFrame:
    """Typed rows to sparse string cells; a NULL value makes no cell.

    Each of ``columns`` becomes a cell with that qualifier. Values are cast
    to string unless ``as_string`` gives an expression for the column.
    """
    as_string = as_string or {}
    values = [F.struct(F.lit(c).alias("q"),
                       (as_string.get(c, F.col(c).cast("string"))).alias("v")) for c in columns]
    return (df.select(F.col(row_key).alias("row_key"), ts.alias("ts"), seq.alias("seq"),
                      F.explode(F.array(*values)).alias("_c"))
            .filter(F.col("_c.v").isNotNull())
            .select("row_key", F.lit(family).alias("family"), F.col("_c.q").alias("qualifier"),
                    "ts", "seq", F.lit("put").alias("op"), F.col("_c.v").alias("value")))


def compact_history(cells: DataFrame, max_versions: int, ttl_seconds: int | None, now: int) -> DataFrame:
    """Surviving puts of a log under a version limit and time-to-live, no markers.

    Every read under the same retention gives the same rows before and after.
    Run it on settled history: once a marker is dropped, a late put with an
    old time would show again.
    """
    times = [] if ttl_seconds is None else [F.col("ts") >= now - ttl_seconds * 1_000_000]
    vis = visible_puts(cells, now, times=times)
    return versions(vis, max_versions, with_seq=True).drop("version")


def compact_log(cells: DataFrame, now: int) -> DataFrame:
    """The log without what no read can show any more, also when older rows still arrive.

    Drops overwritten, repeated and hidden puts. Every other version stays,
    because a late marker may hide the newer ones. Of the markers the furthest
    of each column and family stays, and each version marker once.
    """
    puts = versions(visible_puts(cells, now), with_seq=True).withColumn("op", F.lit("put"))
    markers = (cells.filter(F.col("op").isin(*MARKER_OPS) & F.col("ts").isNotNull())
               .groupBy("row_key", "family", F.when(F.col("op") != "del_family", F.col("qualifier")).alias("qualifier"), "op",
                        F.when(F.col("op") == "del_version", F.col("ts")).alias("_version"))
               .agg(F.max("ts").alias("ts"), F.max("seq").alias("seq")).withColumn("value", F.lit(None).cast("string")))
    return puts.select(*CELL_COLUMNS).unionByName(markers.select(*CELL_COLUMNS))


def changes_between(cells: DataFrame, t1: int, t2: int) -> DataFrame:
    """Cells that differ between the tables as of two instants: ``added``, ``removed`` or ``changed``.

    Only rows logged with a time up to an instant count for it, markers
    included. Both states meet in one aggregate per cell, where NULL values
    and qualifiers equal each other.
    """
    def as_of(t: int, side: str) -> DataFrame:
        return latest(visible_puts(cells.filter(F.col("ts") <= t), None)).select(*CELL, F.struct("value").alias(side))

    both = as_of(t1, "_old").unionByName(as_of(t2, "_new"), allowMissingColumns=True)
    cell = both.groupBy(*CELL).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    change = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return cell.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *CELL, change.alias("change"), F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value"))


def merge_replicas(replicas: Sequence[DataFrame], now: int) -> DataFrame:
    """Every mutation that any of ``n`` replicas of a log holds, once, with two bit sets.

    ``held_by`` has bit ``i`` for each replica that has the mutation.
    ``read_by`` has it for each replica where the mutation is what its cell
    reads, and bit ``n`` if all replicas together read it. The rows are
    shuffled once, by row key and family, which markers never cross.
    """
    n, bit = len(replicas), lambda i: F.lit(1 << i).cast("bigint")
    together = reduce(DataFrame.unionByName, [r.select(*CELL_COLUMNS, bit(i).alias("_bit")) for i, r in enumerate(replicas)])
    merged = (together.repartition("row_key", "family").groupBy(*CELL_COLUMNS).agg(F.bit_or("_bit").alias("held_by"))
              .withColumn("_in", F.col("held_by").bitwiseOR(bit(n)))
              .withColumn("_ts", F.when(F.col("op") == "put", F.coalesce("ts", F.lit(now).cast("bigint"))).otherwise(F.col("ts"))))

    def has(bits: str, i: int) -> Column:
        return F.col(bits).bitwiseAND(bit(i)) != 0

    def furthest(op: str, i: int) -> Column:
        return F.max(F.when((F.col("op") == op) & has("_in", i), F.col("_ts")))

    version, cell, family = (Window.partitionBy(*keys) for keys in ([*CELL, "_ts"], CELL, CELL[:2]))
    sides = range(n + 1)
    marked = (merged.withColumn("_gone", F.coalesce(F.bit_or(F.when(F.col("op") == "del_version", F.col("_in"))).over(version), F.lit(0)))
              .withColumns({f"_col{i}": furthest("del_column", i).over(cell) for i in sides})
              .withColumns({f"_fam{i}": furthest("del_family", i).over(family) for i in sides}))
    place = F.struct("_ts", "seq")
    shown = {f"_at{i}": F.when((F.col("op") == "put") & has("_in", i) & ~has("_gone", i)
                               & F.coalesce(F.col("_ts") > F.greatest(f"_col{i}", f"_fam{i}"), F.lit(True)), place) for i in sides}
    newest = marked.withColumns(shown).withColumns({f"_top{i}": F.max(f"_at{i}").over(cell) for i in sides})
    read = reduce(Column.bitwiseOR, [F.when(F.col(f"_at{i}") == F.col(f"_top{i}"), bit(i)).otherwise(F.lit(0).cast("bigint")) for i in sides])
    return newest.select(*CELL_COLUMNS, "held_by", read.alias("read_by"))


def replica_differences(merged: DataFrame, n: int, now: int) -> DataFrame:
    """Cells that one of ``n`` replicas reads otherwise than all of them together.

    ``merged`` comes from :func:`merge_replicas`. Cells where all read the
    same mutation are left out before the others are grouped.
    """
    state = F.struct(F.coalesce("ts", F.lit(now).cast("bigint")).alias("ts"), "value")
    cells = merged.where(~F.col("read_by").isin(0, (2 << n) - 1)).groupBy(*CELL).agg(
        *[F.max(F.when(F.col("read_by").bitwiseAND(F.lit(1 << i).cast("bigint")) != 0, state)).alias(f"_{i}") for i in range(n + 1)])
    cell = cells.select(*CELL, F.col(f"_{n}").alias("_new"), F.posexplode(F.array(*[f"_{i}" for i in range(n)])).alias("replica", "_old"))
    kind = (F.when(F.col("_old").isNull(), F.lit("missing")).when(F.col("_new").isNull(), F.lit("extra")).otherwise(F.lit("stale")))
    return cell.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        "replica", *CELL, kind.alias("state"), F.col("_old.ts").alias("old_ts"), F.col("_old.value").alias("old_value"),
        F.col("_new.ts").alias("ts"), F.col("_new.value").alias("value"))
