"""Namespace, checksum and replica jobs against small hand-built tables and Python models."""

import random
import datetime as dt
import zlib

from hypothesis import given, settings, strategies as st

from cellar.operators import namespace as N

INVENTORY = ("inode_id bigint, path string, parent string, is_dir boolean, permission string, owner string, "
             "grp string, length bigint, replication smallint, block_size bigint, mtime timestamp, "
             "atime timestamp, ns_quota bigint, ds_quota bigint")
EDITS = ("txid bigint, inode_id bigint, op string, path string, new_path string, length bigint, "
         "replication smallint, op_time timestamp")
T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def entry(inode, path, parent, is_dir, length=0, repl=3, ns=None, ds=None):
    return (inode, path, parent, is_dir, "rwxr-xr-x", "u", "g", 0 if is_dir else length,
            0 if is_dir else repl, 0 if is_dir else 128, T0, T0,
            (ns if ns is not None else -1) if is_dir else None, (ds if ds is not None else -1) if is_dir else None)


TREE = [
    entry(1, "/", None, True),
    entry(2, "/a", "/", True, ns=3),
    entry(3, "/a/b", "/a", True),
    entry(4, "/a/b/f", "/a/b", False, 300, 2),
    entry(5, "/a/g", "/a", False, 100),
    entry(6, "/a/b/c", "/a/b", True),
    entry(7, "/a/b/c/h", "/a/b/c", False, 5),
    entry(8, "/z", "/", True, ds=100),
    entry(9, "/z/big", "/z", False, 50, 3),
    # broken links: a NULL parent, and a child of a directory missing from the inventory
    entry(10, "/a/lost", None, False, 1),
    entry(11, "/a/gone/x", "/a/gone", False, 1),
    entry(12, "/a/b/c/d", "/a/b/c", True),
    entry(13, "/a/b/c/d/e", "/a/b/c/d", False, 7),
]


def test_list_tree_follows_links_only(spark):
    inv = spark.createDataFrame(TREE, INVENTORY)
    got = {(r["root"], r["path"], r["depth"]) for r in N.list_tree(inv, ["/a/b", "/a/", "/nope"]).collect()}
    assert got == {
        ("/a/b", "/a/b/f", 1), ("/a/b", "/a/b/c", 1), ("/a/b", "/a/b/c/h", 2), ("/a/b", "/a/b/c/d", 2),
        ("/a/b", "/a/b/c/d/e", 3),
        ("/a", "/a/b", 1), ("/a", "/a/g", 1), ("/a", "/a/b/f", 2), ("/a", "/a/b/c", 2),
        ("/a", "/a/b/c/h", 3), ("/a", "/a/b/c/d", 3), ("/a", "/a/b/c/d/e", 4)}


def test_list_tree_of_root_and_children(spark):
    inv = spark.createDataFrame(TREE, INVENTORY)
    got = {(r["path"], r["depth"]) for r in N.list_tree(inv, ["/"]).collect()}
    assert got == {("/a", 1), ("/a/b", 2), ("/a/b/f", 3), ("/a/g", 2), ("/a/b/c", 3), ("/a/b/c/h", 4),
                   ("/a/b/c/d", 4), ("/a/b/c/d/e", 5), ("/z", 1), ("/z/big", 2)}
    kids = {(r["dir"], r["path"]) for r in N.list_children(inv, ["/z", "/nope"]).collect()}
    assert kids == {("/z", "/z/big")}


def test_directory_usage_matches_brute_force(spark):
    inv = spark.createDataFrame(TREE, INVENTORY)
    got = {r["path"]: r for r in N.directory_usage(inv).collect()}
    for d in [e for e in TREE if e[3]]:
        path = d[1]
        under = [e for e in TREE if e[1] != path and e[1].startswith(path.rstrip("/") + "/")]
        files = [e for e in under if not e[3]]
        r = got[path]
        assert r["files"] == len(files) and r["dirs"] == len(under) - len(files)
        assert r["bytes"] == sum(e[7] for e in files)
        assert r["raw_bytes"] == sum(e[7] * e[8] for e in files)
    assert got["/a"]["ns_over"] and not got["/z"]["ns_over"]
    assert got["/z"]["ds_over"] and not got["/a"]["ds_over"]


op = st.sampled_from(["create", "delete", "rename", "append", "set_replication"])
edit = st.tuples(st.sampled_from([4, 5, 3, 20, 21]), op, st.integers(0, 9), st.sampled_from([1, 2, 5]))


def fold_model(tree, edits):
    state = {e[0]: dict(path=e[1], is_dir=e[3], length=e[7], replication=e[8], mtime=e[10]) for e in tree}
    dirs = {e[0] for e in tree if e[3]}
    seen = set()
    for txid, inode, kind, path, new_path, length, repl, when in sorted(edits):
        if txid in seen or inode in dirs:
            continue
        seen.add(txid)
        if kind == "create":
            state[inode] = dict(path=path, is_dir=False, length=length, replication=3, mtime=when)
        elif kind == "delete":
            state.pop(inode, None)
        elif inode not in state:
            continue
        elif kind == "rename":
            state[inode]["path"] = new_path
        elif kind == "append":
            state[inode]["length"] += length
            state[inode]["mtime"] = when
        else:
            state[inode]["replication"] = repl
    return {(i, s["path"], s["is_dir"], s["length"], s["replication"], local(s["mtime"])) for i, s in state.items()}


def local(ts):
    """A UTC time as the naive local time Spark hands back to Python."""
    return ts.astimezone().replace(tzinfo=None)


@settings(max_examples=15, deadline=None)
@given(st.lists(edit, max_size=25))
def test_change_log_matches_sequential_fold(spark, raw):
    edits = []
    for n, (inode, kind, k, size) in enumerate(raw):
        edits.append((n + 1, inode, kind, f"/new/{inode}", f"/moved/{inode}/{k}", size, k % 4,
                      T0 + dt.timedelta(minutes=n)))
    edits += edits[: len(edits) // 3]
    inv = spark.createDataFrame(TREE, INVENTORY)
    log = spark.createDataFrame(edits, EDITS)
    got = {(r["inode_id"], r["path"], r["is_dir"], r["length"], r["replication"], r["mtime"])
           for r in N.apply_change_log(inv, log).collect()}
    assert got == fold_model(TREE, edits)


def crcs(data):
    return [zlib.crc32(data[i:i + 512]) for i in range(0, len(data), 512)]


def test_verify_checksums_finds_every_problem(spark):
    good = bytes(range(256)) * 5
    flipped = bytearray(good)
    flipped[700] ^= 0xFF  # a flipped byte made up for the test
    rows = [("/ok", good, crcs(good)),
            ("/flip", bytes(flipped), crcs(good)),
            ("/short", good, crcs(good)[:1]),
            ("/long", good[:512], crcs(good[:512]) + [7]),
            ("/empty", b"", [])]
    blobs = spark.createDataFrame(rows, "path string, content binary, chunk_crc array<bigint>")
    got = {(r["path"], r["chunk"], r["status"]) for r in N.verify_checksums(blobs).collect()}
    assert got == {("/flip", 1, "corrupt"), ("/short", 1, "missing_checksum"), ("/short", 2, "missing_checksum"),
                   ("/long", 1, "extra_checksum")}


def test_replica_audit(spark):
    blocks = spark.createDataFrame(
        [(1, "/a/f", 10, 3, 1), (2, "/a/f", 4, 2, 1), (3, "/z/g", 8, 2, 1), (4, "/z/h", 8, 1, 1)],
        "block_id bigint, path string, num_bytes bigint, replication smallint, gen_stamp bigint")
    t = T0
    reports = spark.createDataFrame(
        [("n1", "/r1", 1, 10, t), ("n2", "/r2", 1, 10, t), ("n3", "/r1", 1, 9, t),
         ("n1", "/r1", 2, 4, t), ("n2", "/r1", 2, 4, t), ("n2", "/r1", 2, 4, t),
         ("n1", "/r1", 4, 8, t), ("n2", "/r2", 4, 8, t), ("n9", "/r9", 99, 1, t)],
        "node string, rack string, block_id bigint, num_bytes bigint, reported timestamp")
    got = {(r["block_id"], r["live"], r["corrupt"], r["issue"]) for r in N.audit_replicas(blocks, reports).collect()}
    assert got == {(1, 2, 1, "under"), (2, 2, 0, "one_rack"), (3, 0, 0, "missing"), (4, 2, 0, "over")}
    orphans = {(r["block_id"], r["kind"]) for r in N.orphan_blocks(
        blocks, reports, spark.createDataFrame(TREE, INVENTORY)).collect()}
    assert (99, "unknown_block") in orphans and (3, "no_file") in orphans


def test_quota_headroom_after_edits(spark):
    edits = [(1, 20, "create", "/a/new", None, 40, None, T0), (2, 5, "delete", "/a/g", None, None, None, T0),
             (3, 9, "append", "/z/big", None, 10, None, T0), (4, 4, "rename", "/a/b/f", "/z/f", None, None, T0)]
    inv = spark.createDataFrame(TREE, INVENTORY)
    got = {r["path"]: r for r in N.quota_headroom(inv, spark.createDataFrame(edits, EDITS)).collect()}
    assert set(got) == {"/a", "/z"}
    a, z = got["/a"], got["/z"]
    # /a holds b, b/c, b/c/h, b/c/d, b/c/d/e, lost, gone/x and new once f is moved and g deleted
    assert (a["ns_used"], a["ns_quota"], a["ns_left"], a["ns_over"]) == (9, 3, -6, True)
    assert a["ds_left"] is None and a["used_share"] == 3.0
    assert (z["raw_bytes"], z["ds_left"], z["ds_over"]) == (60 * 3 + 300 * 2, 100 - 780, True)
    assert z["ns_left"] is None and z["used_share"] == 7.8


def test_list_tree_follows_a_parent_outside_the_path(spark):
    inv = spark.createDataFrame([*TREE, entry(20, "/x/y", "/a/b", True), entry(21, "/x/y/k", "/x/y", False, 4)], INVENTORY)
    got = {(r["path"], r["depth"]) for r in N.list_tree(inv, ["/a/b"]).collect()}
    assert {("/x/y", 1), ("/x/y/k", 2)} <= got


def test_list_tree_of_a_deep_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    keep = N.stored
    monkeypatch.setattr(N, "stored", lambda df, name: rounds.append(1) or keep(df, name))
    chain = [entry(i, "/d" * i or "/", ("/d" * (i - 1) or "/") if i else None, True) for i in range(32)]
    got = {r["path"]: r["depth"] for r in N.list_tree(spark.createDataFrame(chain, INVENTORY), ["/"]).collect()}
    assert got == {"/d" * i: i for i in range(1, 32)} and len(rounds) <= 2 + 2 * 6


def test_rename_without_a_target_leaves_no_path(spark):
    log = spark.createDataFrame([(1, 4, "rename", None, "/a/new", None, None, T0), (2, 4, "rename", None, None, None, None, T0)], EDITS)
    got = {r["inode_id"]: r["path"] for r in N.apply_change_log(spark.createDataFrame(TREE, INVENTORY), log).collect()}
    assert got[4] is None and got[5] == "/a/g"


def test_subtree_sizes_stay_within_one_percent_of_the_rank(spark):
    rng = random.Random(7)
    sizes = {f"/big/d{i % 40}/f{i}": rng.choice([0, i, i * i]) for i in range(20_000)} | {"/small/.x": 3, "/small/_y": 9, "/small/z/w": 5, "/top": 1}
    dirs = ["/", "/big", "/small", "/small/z", "/empty", "/bi", *(f"/big/d{i}" for i in range(40))]
    rows = [(i, p, True, 0) for i, p in enumerate(dirs)] + [(100 + i, p, False, n) for i, (p, n) in enumerate(sizes.items())]
    table = spark.createDataFrame(rows, "inode_id long, path string, is_dir boolean, length long").repartition(6)
    got = {r.path: r for r in N.subtree_file_sizes(table).collect()}
    assert set(got) == set(dirs) - {"/empty", "/bi"}
    for path, row in got.items():
        below = [n for p, n in sizes.items() if p.startswith(path.rstrip("/") + "/")]
        assert row.files == len(below) and row["median"] <= row.p99
        for q, value in ((0.5, row["median"]), (0.99, row.p99)):
            assert value in below
            assert sum(n < value for n in below) / len(below) <= q + 0.01 and sum(n <= value for n in below) / len(below) >= q - 0.01
