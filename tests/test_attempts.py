"""Attempt-log and heartbeat analytics against small hand-built logs and brute force."""

import datetime as dt
import statistics

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cellar.operators import attempts as A

ATTEMPTS = ("attempt_id string, node string, status string, started timestamp, finished timestamp, "
            "input_bytes bigint")
T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def attempt(job, kind, task, n, status, node="n1", start=0, secs=10):
    aid = f"attempt_202611020000_{job:04d}_{kind}_{task:06d}_{n}"
    return (aid, node, status, at(start), None if status == "RUNNING" else at(start + secs), 1)


def test_task_and_job_status(spark):
    rows = [attempt(1, "m", 0, 0, "FAILED"), attempt(1, "m", 0, 1, "SUCCEEDED"),
            attempt(1, "r", 0, 0, "SUCCEEDED"), attempt(1, "r", 0, 0, "SUCCEEDED"),
            attempt(2, "m", 0, 0, "SUCCEEDED"), attempt(2, "m", 1, 0, "RUNNING"),
            attempt(3, "m", 0, 0, "KILLED"), attempt(3, "m", 1, 0, "RUNNING"),
            ("attempt_bad", "n1", "FAILED", at(0), at(1), 1), (None, "n1", "FAILED", at(0), at(1), 1)]
    df = spark.createDataFrame(rows, ATTEMPTS)
    jobs = {r["job_id"]: (r["tasks"], r["status"]) for r in A.job_status(df).collect()}
    assert jobs == {"job_202611020000_0001": (2, "SUCCEEDED"), "job_202611020000_0002": (2, "RUNNING"),
                    "job_202611020000_0003": (2, "FAILED")}
    assert A.parse_attempts(df).rejected.count() == 2


def test_failing_nodes_count_distinct_attempts(spark):
    rows = [attempt(1, "m", t, 0, "FAILED", node="bad") for t in range(5)]
    rows += rows[:2] + [attempt(1, "m", t, 0, "FAILED", node="ok") for t in range(4)]
    rows += [attempt(2, "m", t, 0, "FAILED", node="ok") for t in range(3)]
    got = [(r["node"], r["failures"]) for r in A.failing_nodes(spark.createDataFrame(rows, ATTEMPTS)).collect()]
    assert got == [("bad", 5)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=40), st.integers(2, 60))
def test_exact_median_matches_statistics(spark, values, accuracy):
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("h", 1.0)], "k string, v double")
    got = {r["k"]: r["median"] for r in A.exact_median(df, ["k"], "v", accuracy=accuracy).collect()}
    assert got == {"g": statistics.median(values), "h": 1.0}


def test_stragglers_against_peer_median(spark):
    secs = [10, 10, 12, 30, 50]
    rows = [attempt(1, "m", i, 0, "SUCCEEDED", secs=s) for i, s in enumerate(secs)]
    rows += [attempt(1, "r", 0, 0, "SUCCEEDED", secs=100), attempt(1, "m", 9, 0, "FAILED", secs=900)]
    got = {(r["attempt_id"][-10:], r["median_s"]) for r in A.find_stragglers(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    assert got == {("m_000003_0", 12.0), ("m_000004_0", 12.0)}


def brute_gaps(beats, timeout, now):
    out = set()
    by_node = {}
    for node, t in set(beats):
        by_node.setdefault(node, []).append(t)
    for node, ts in by_node.items():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            if b - a >= timeout:
                out.add((node, a, b))
        if now - ts[-1] >= timeout:
            out.add((node, ts[-1], None))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["n1", "n2"]), st.integers(0, 40)), min_size=1, max_size=40))
def test_heartbeat_gaps_match_brute_force(spark, beats):
    df = spark.createDataFrame([(n, at(t * 60)) for n, t in beats], "node string, ts timestamp")
    start = T0.astimezone().replace(tzinfo=None)

    def minute(ts):
        return None if ts is None else int((ts - start).total_seconds()) // 60

    got = {(r["node"], minute(r["gap_start"]), minute(r["gap_end"]))
           for r in A.heartbeat_gaps(df, 5 * 60, F.lit(at(45 * 60)), bucket_s=600).collect()}
    assert got == brute_gaps(beats, 5, 45)
