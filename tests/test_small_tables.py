"""Whole jobs over a few rows, with results worked out by hand."""

import datetime as dt
import itertools

import pytest

from cellar.plans import cell_jobs, doc_jobs, fs_jobs, log_jobs, text_jobs

UTC = dt.timezone.utc
CELLS = "row_key string, family string, qualifier string, ts long, seq long, op string, value string"
INVENTORY = ("inode_id long, path string, parent string, is_dir boolean, permission string, owner string, grp string, length long, "
             "replication smallint, block_size long, mtime timestamp, atime timestamp, ns_quota long, ds_quota long")


@pytest.fixture()
def folder(spark, tmp_dir):
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{name}.parquet")
        return tmp_dir
    return write


def test_deletes_leave_older_and_later_versions(spark, folder):
    late = 1793923200000001
    seq = itertools.count()
    put = lambda key, family, name, ts, value: (key, family, name, ts, next(seq), "put", value)
    path = folder(cell_log=([
        put("r1", "info", "name", 10, "old"), put("r1", "info", "name", 20, "new"), put("r1", "info", "once", 5, "gone"),
        put("r1", "stat", "score", 5, "kept"), put("r2", "stat", "score", 10, "gone"), put("r2", "stat", "visits", 10, "kept"),
        put("s2", "stat", "score", late, "later"), put("r3", "tag", "a", 10, "gone"), put("r3", "tag", "b", late, "later"),
        put("r3", "info", "a", 10, "kept"), put(cell_jobs.HOT_ROW, "tag", "a", 10, "gone"), put(cell_jobs.HOT_ROW, "stat", "a", 10, "kept")], CELLS))
    values = lambda df: {(r.row_key, r.family, r.qualifier): r.value for r in df.collect()}
    assert values(cell_jobs.delete_versions(spark, path)) == {("r1", "info", "name"): "old", ("r1", "stat", "score"): "kept"}
    assert values(cell_jobs.delete_columns(spark, path)) == {("r2", "stat", "visits"): "kept", ("s2", "stat", "score"): "later"}
    assert values(cell_jobs.delete_families(spark, path)) == {
        ("r3", "tag", "b"): "later", ("r3", "info", "a"): "kept", (cell_jobs.HOT_ROW, "stat", "a"): "kept"}


def test_namespace_reports(spark, folder):
    day = lambda d: dt.datetime(2026, 11, d, 12, tzinfo=UTC)
    entry = lambda i, path, parent, is_dir, length=0, copies=0, when=day(2): (
        i, path, parent, is_dir, "rwx------", "u", "g", length, copies, 0 if is_dir else 100, when, when, None, None)
    block = "block_id long, path string, num_bytes long, replication smallint, gen_stamp long"
    report = "node string, rack string, block_id long, num_bytes long, reported timestamp"
    path = folder(
        fs_inventory=([entry(1, "/", None, True), entry(2, "/a", "/", True), entry(3, "/a/x", "/a", False, 250, 2), entry(4, "/a/y", "/a", False, 0, 3),
                       entry(5, "/a/z", "/a", False, 100, 1, day(9))], INVENTORY),
        fs_edits=([(1, 3, "append", "/a/x", None, 50, None, day(10)), (2, 5, "delete", "/a/z", None, None, None, day(10))],
                  "txid long, inode_id long, op string, path string, new_path string, length long, replication smallint, op_time timestamp"),
        fs_blocks=([(1, "/a/x", 100, 2, 1), (2, "/a/x", 100, 2, 1), (3, "/a/z", 50, 1, 1)], block),
        block_reports=([("n1", "r1", 1, 90, day(2)), ("n1", "r1", 1, 100, day(3)), ("n2", "r1", 1, 100, day(3)), ("n1", "r1", 2, 100, day(3))], report))
    small = fs_jobs.small_file_report(spark, path).collect()
    assert [(r.dir, r.files, r.small_files, r.blocks, r.bytes) for r in small] == [("/a", 3, 1, 4, 350)]
    growth = [(str(r.week), r.files, round(r.raw_bytes, 6), round(r.cumulative, 6)) for r in fs_jobs.storage_growth(spark, path).orderBy("week").collect()]
    assert growth == [("2026-11-02", 2, 650.0, 650.0), ("2026-11-09", 1, 130.0, 780.0)]
    nodes = {r.node: (r.blocks, r.bytes, round(r.share, 6)) for r in fs_jobs.node_storage_usage(spark, path).collect()}
    assert nodes == {"n1": (2, 200, 0.666667), "n2": (1, 100, 0.333333)}
    short = [tuple(r)[1:] for r in fs_jobs.replication_shortfall_by_directory(spark, path).collect()]
    assert short == [(3, 2, 1, 150)]
    after = {r.path: (r.files, r.bytes) for r in fs_jobs.directory_usage_after_edits(spark, path).collect()}
    assert after["/a"] == (2, 300)


def test_documents_and_their_groups(spark, folder):
    at = lambda d: dt.datetime(2026, 11, d, tzinfo=UTC)
    rows = [("1", at(1), '{"dept": {"name": "old"}}'), ("1", at(2), '{"dept": {"name": "cs"}, "courses": [{"score": 80}, {"score": "90"}]}'),
            ("2", at(1), '{"dept": {"name": "cs"}, "courses": [{"score": 91.0}]}'), ("3", at(1), '{"dept": {"name": "cs"}}'), ("3", at(2), '{"dept"')]
    path = folder(student_docs=(rows, "doc_id string, updated timestamp, body string"))
    loaded = {r.doc_id: r.updated.astimezone(UTC) for r in doc_jobs.load_json_documents(spark, path).collect()}
    assert loaded == {"1": at(2), "2": at(1)}
    assert [tuple(r) for r in doc_jobs.aggregate_docs_by_dept(spark, path).collect()] == [("cs", 2, 3, 85.5)]


def test_attempts_nest_and_their_durations(spark, folder):
    at = lambda s: dt.datetime(2026, 11, 2, tzinfo=UTC) + dt.timedelta(seconds=s)
    name = lambda kind, task, n: f"attempt_202611020000_0001_{kind}_{task:06d}_{n}"
    rows = [(name("m", 1, 0), "n1", "FAILED", at(0), at(5), 1), (name("m", 1, 1), "n2", "SUCCEEDED", at(5), at(15), 1),
            (name("m", 0, 0), "n1", "SUCCEEDED", at(0), at(30), 1), (name("m", 0, 0), "n1", "SUCCEEDED", at(0), at(30), 1), ("broken", "n1", "FAILED", at(0), at(1), 1)]
    path = folder(task_attempts=(rows, "attempt_id string, node string, status string, started timestamp, finished timestamp, input_bytes long"))
    (job,) = log_jobs.nest_job_documents(spark, path).collect()
    assert [[(a.attempt, a.node, a.status) for a in t.attempts] for t in job.tasks] == [
        [(0, "n1", "SUCCEEDED")], [(0, "n1", "FAILED"), (1, "n2", "SUCCEEDED")]]
    (kind,) = log_jobs.approx_attempt_duration_quantiles(spark, path).collect()
    assert (kind.task_type, kind.p50_s, kind.p99_s) == ("m", 10.0, 30.0)


def test_every_word_counts(spark, folder):
    path = folder(documents=([("a b  a",), (None,), ("b\ta",), ("",)], "text string"))
    assert {tuple(r) for r in text_jobs.word_count_all_tokens(spark, path).collect()} == {("a", 3), ("b", 2)}
