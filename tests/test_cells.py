"""Wide-column reads against a dictionary model of versions and delete markers."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cellar.operators import cells as C

NOW = 100
SCHEMA = "row_key string, family string, qualifier string, ts bigint, seq bigint, op string, value string"

mutation = st.tuples(
    st.sampled_from(["r1", "r2", "r10"]),
    st.sampled_from(["f", "g"]),
    st.sampled_from(["a", "b", "A", None]),
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(["put", "put", "put", "del_version", "del_column", "del_family"]),
    st.sampled_from(["", "1", " x", "v"]),
)


def frame(spark, muts):
    rows = []
    for seq, (row, fam, qual, ts, op, value) in enumerate(muts):
        rows.append((row, fam, None if op == "del_family" else qual, ts, seq,
                     op, value if op == "put" else None))
    return spark.createDataFrame(rows, SCHEMA), rows


def visible_model(rows, now=NOW):
    """Puts not hidden by any marker, with missing times stamped ``now``."""
    out = []
    for r in rows:
        row, fam, qual, ts, seq, op, value = r
        if op != "put":
            continue
        ts = now if ts is None else ts
        hidden = False
        for m in rows:
            mrow, mfam, mqual, mts, _, mop, _ = m
            if mop == "put" or mts is None or (mrow, mfam) != (row, fam):
                continue
            if mop == "del_family" and mts >= ts:
                hidden = True
            if mop == "del_column" and mqual == qual and mts >= ts:
                hidden = True
            if mop == "del_version" and mqual == qual and mts == ts:
                hidden = True
        if not hidden:
            out.append((row, fam, qual, ts, seq, value))
    return out


def versions_model(visible, n):
    per_ts = {}
    for row, fam, qual, ts, seq, value in visible:
        key = (row, fam, qual, ts)
        if key not in per_ts or per_ts[key][0] < seq:
            per_ts[key] = (seq, value)
    cells = {}
    for (row, fam, qual, ts), (_, value) in per_ts.items():
        cells.setdefault((row, fam, qual), []).append((ts, value))
    out = set()
    for cell, vs in cells.items():
        for i, (ts, value) in enumerate(sorted(vs, reverse=True)[:n]):
            out.add((*cell, ts, value, i + 1))
    return out


def latest_model(visible):
    return {(r, f, q, ts, v) for r, f, q, ts, v, _ in versions_model(visible, 1)}


@settings(max_examples=15, deadline=None)
@given(st.lists(mutation, max_size=30))
def test_latest_and_versions_match_model(spark, muts):
    df, rows = frame(spark, muts)
    vis = visible_model(rows)
    assert {tuple(r) for r in C.latest_cells(df, NOW).collect()} == latest_model(vis)
    assert {tuple(r) for r in C.keep_versions(df, 2, NOW).collect()} == versions_model(vis, 2)


@settings(max_examples=10, deadline=None)
@given(st.lists(mutation, max_size=30), st.integers(1, 6))
def test_time_bounds_never_unhide(spark, muts, as_of):
    df, rows = frame(spark, muts)
    vis = visible_model(rows)
    snap = latest_model([v for v in vis if v[3] <= as_of])
    assert {tuple(r) for r in C.snapshot_as_of(df, as_of, NOW).collect()} == snap
    ttl = latest_model([v for v in vis if v[3] >= NOW - 2_000_000])
    assert {tuple(r) for r in C.expire_cells(df, 2, NOW).collect()} == ttl


@settings(max_examples=10, deadline=None)
@given(st.lists(mutation, max_size=30))
def test_filters_apply_after_versions(spark, muts):
    df, rows = frame(spark, muts)
    current = latest_model(visible_model(rows))
    got = {tuple(r) for r in C.filter_cells(df, F.col("value") == "1", NOW).collect()}
    assert got == {c for c in current if c[4] == "1"}
    rng = {tuple(r) for r in C.scan_range(df, "r1", "r2", NOW).collect()}
    assert rng == {c for c in current if "r1" <= c[0] < "r2"}
    cols = {tuple(r) for r in C.select_columns(df, ["g", "f:a"], NOW).collect()}
    assert cols == {c for c in current if c[1] == "g" or (c[1], c[2]) == ("f", "a")}


@settings(max_examples=8, deadline=None)
@given(st.lists(mutation, max_size=30))
def test_compaction_keeps_every_read(spark, muts):
    df, rows = frame(spark, muts)
    compacted = C.compact_history(df, 2, None, NOW).withColumn("op", F.lit("put"))
    before = {tuple(r) for r in C.keep_versions(df, 2, NOW).collect()}
    after = {tuple(r) for r in C.keep_versions(compacted.select(*C.CELL_COLUMNS), 2, NOW).collect()}
    assert before == after


def test_markers_hide_exact_names_only(spark):
    rows = [("r1", "f", "a", 5, 0, "put", "old"),
            ("r1", "f", "A", 5, 1, "put", "case"),
            ("r1", "f", "a", 5, 2, "del_version", None),
            ("r1", "f", "a", 7, 3, "put", "new"),
            ("r1", "f", "a", 7, 4, "put", "newer"),
            ("r1", "g", "a", 3, 5, "put", "fam"),
            ("r1", "g", None, 4, 6, "del_family", None),
            ("r1", "g", "a", 9, 7, "put", "after")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in C.latest_cells(df, NOW).collect()}
    assert got == {("r1", "f", "A", 5, "case"), ("r1", "f", "a", 7, "newer"), ("r1", "g", "a", 9, "after")}


def test_newest_first_orders_by_reversed_time(spark):
    rows = [("r1", "f", "a", t, t, "put", str(t)) for t in (3, 10, 7)] + [("r2", "f", "a", None, 9, "put", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r["ts"], r["rev_key"]) for r in C.newest_first(df, 2).collect()]
    assert got == [(10, str(2**63 - 1 - 10).zfill(19)), (7, str(2**63 - 1 - 7).zfill(19))]


def test_scan_page_walks_all_rows(spark):
    rows = [(f"k{i:02d}", "f", "a", 1, i, "put", "v") for i in range(7)]
    df = spark.createDataFrame(rows, SCHEMA)
    seen, after = [], None
    while True:
        page = sorted({r["row_key"] for r in C.scan_page(df, after, 3, NOW).collect()})
        if not page:
            break
        seen += page
        after = page[-1]
    assert seen == [f"k{i:02d}" for i in range(7)]


def test_to_cells_and_back(spark):
    df = spark.createDataFrame([("u1", 5, None), ("u2", None, "x")], "id string, n int, s string")
    cells = C.to_cells(df, "id", "m", F.lit(1).cast("bigint"), F.lit(0).cast("bigint"), ["n", "s"])
    assert {(r["row_key"], r["qualifier"], r["value"]) for r in cells.collect()} == {("u1", "n", "5"), ("u2", "s", "x")}
    back = {tuple(r) for r in C.to_rows(cells, "m", {"n": "int", "s": "string"}, NOW).collect()}
    assert back == {("u1", 5, None), ("u2", None, "x")}
