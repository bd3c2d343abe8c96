"""Analytics on batch-job attempt histories and worker heartbeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.keyed import Split

# attempt_<tracker start>_<job>_<m|r>_<task>_<attempt>
ATTEMPT_ID = r"\Aattempt_([0-9]+)_([0-9]+)_([mr])_([0-9]+)_([0-9]+)\z"


def parse_attempts(attempts: DataFrame) -> Split:
    """Split attempt ids into job, task, type and attempt number; malformed ids are rejected."""
    aid = F.col("attempt_id")
    ok = F.coalesce(aid.rlike(ATTEMPT_ID), F.lit(False))
    def part(i: int) -> Column:
        return F.regexp_extract(aid, ATTEMPT_ID, i)
    parsed = attempts.filter(ok).select(
        "*",
        F.concat(F.lit("job_"), part(1), F.lit("_"), part(2)).alias("job_id"),
        F.concat(F.lit("task_"), part(1), F.lit("_"), part(2), F.lit("_"), part(3), F.lit("_"), part(4)).alias("task_id"),
        part(3).alias("task_type"),
        part(5).try_cast("int").alias("attempt"))
    return Split(good=parsed, rejected=attempts.filter(~ok).withColumn("reason", F.lit("malformed_id")))


def task_status(parsed: DataFrame) -> DataFrame:
    """A task succeeds if any attempt did, else runs if any attempt runs, else fails.

    Duplicated attempt rows change nothing (the aggregates are idempotent).
    """
    return parsed.groupBy("job_id", "task_id").agg(
        F.bool_or(F.col("status") == "SUCCEEDED").alias("_s"),
        F.bool_or(F.col("status") == "RUNNING").alias("_r")).select(
        "job_id", "task_id",
        F.when(F.col("_s"), F.lit("SUCCEEDED")).when(F.col("_r"), F.lit("RUNNING"))
        .otherwise(F.lit("FAILED")).alias("status"))


def job_status_from_tasks(tasks: DataFrame) -> DataFrame:
    """A job succeeds if all its tasks do, else fails if any task failed, else runs."""
    j = tasks.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.count_if(F.col("status") == "FAILED").alias("failed"))
    return j.withColumn("status", F.when(F.col("succeeded") == F.col("tasks"), F.lit("SUCCEEDED"))
                        .when(F.col("failed") > 0, F.lit("FAILED")).otherwise(F.lit("RUNNING")))


def job_status(attempts: DataFrame) -> DataFrame:
    """Job status from raw attempts: parse ids, then task status, then job status."""
    return job_status_from_tasks(task_status(parse_attempts(attempts).good))


def failing_nodes(attempts: DataFrame, limit: int = 4) -> DataFrame:
    """Nodes with more than ``limit`` failed attempts within one job."""
    parsed = parse_attempts(attempts).good.filter(F.col("node").isNotNull())
    failed = parsed.filter(F.col("status") == "FAILED").select("job_id", "node", "attempt_id").distinct()
    return (failed.groupBy("job_id", "node").agg(F.count(F.lit(1)).alias("failures"))
            .filter(F.col("failures") > limit))


def durations(attempts: DataFrame) -> DataFrame:
    """Successful, finished attempts (one row per id) with duration in seconds."""
    parsed = parse_attempts(attempts).good
    ok = parsed.filter((F.col("status") == "SUCCEEDED") & F.col("finished").isNotNull()
                       & (F.col("finished") >= F.col("started")))
    secs = (F.unix_micros("finished") - F.unix_micros("started")) / F.lit(1_000_000.0)
    return (ok.groupBy("attempt_id").agg(F.first("job_id").alias("job_id"),
                                         F.first("task_type").alias("task_type"),
                                         F.first(secs).alias("duration_s")))


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group without gathering a group in one place.

    A quantile sketch per group brackets the median between two values whose
    ranks are known to lie below and above it. Rows are counted per value
    inside that bracket, so a group keeps few (value, count) pairs however
    many durations are tied. The mean of the two middle values is returned for
    an even count.
    """
    eps = 2.0 / accuracy
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"))
    v, lo, hi = F.col(value), F.col("_b")[0], F.col("_b")[1]
    counted = (df.join(stats, keys).filter(v <= hi)
               .groupBy(*keys, "_n", F.when(v >= lo, v).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    middle = counted.groupBy(*keys, "_n").agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        F.sort_array(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_v", "_c")))).alias("_w"))

    def at(rank: Column) -> Column:
        start = F.struct((rank - F.col("_below")).cast("bigint").alias("left"), F.lit(None).cast("double").alias("v"))
        return F.aggregate("_w", start, lambda s, p: F.when(s["v"].isNotNull(), s).otherwise(F.struct(
            (s["left"] - p["_c"]).alias("left"), F.when(s["left"] < p["_c"], p["_v"].cast("double")).alias("v"))))["v"]

    half = (F.col("_n") - 1) / 2
    return middle.select(*keys, ((at(F.floor(half)) + at(F.ceil(half))) / 2).alias("median"))


def find_stragglers(attempts: DataFrame, factor: float = 2.0) -> DataFrame:
    """Successful attempts slower than ``factor`` times their job and task type's median."""
    d = durations(attempts)
    med = exact_median(d, ["job_id", "task_type"], "duration_s")
    return (d.join(med, ["job_id", "task_type"])
            .filter(F.col("duration_s") > factor * F.col("median"))
            .select("attempt_id", "job_id", "task_type", "duration_s", F.col("median").alias("median_s")))


def duration_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per task type (rank error 1/accuracy)."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return durations(attempts).groupBy("task_type").agg(q.alias("_q")).select(
        "task_type", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"))


def nest_jobs(attempts: DataFrame) -> DataFrame:
    """One document per job: tasks sorted by id, each with attempts sorted by number.

    Built bottom-up with two aggregations; a task's attempts and a job's tasks
    are its own output, so their size is that of the result.
    """
    parsed = parse_attempts(attempts).good
    one = parsed.groupBy("attempt_id").agg(*[F.first(c).alias(c) for c in
                                             ("job_id", "task_id", "attempt", "node", "status", "started", "finished")])
    att = F.struct("attempt", "node", "status", "started", "finished")
    tasks = one.groupBy("job_id", "task_id").agg(F.sort_array(F.collect_list(att)).alias("attempts"))
    return tasks.groupBy("job_id").agg(
        F.sort_array(F.collect_list(F.struct("task_id", "attempts"))).alias("tasks"))


def heartbeat_gaps(beats: DataFrame, timeout_s: float, now: Column | str,
                   bucket_s: int = 3600) -> DataFrame:
    """Silences of at least ``timeout_s`` per node, the last one possibly still open at ``now``.

    Beats are ordered inside (node, hour) buckets, and only the first and
    last beat of each bucket take part in ordering across buckets, so a node
    with very many beats is split over many tasks.
    """
    b = beats.select("node", F.unix_micros(F.col("ts").cast("timestamp")).alias("_t")).distinct()
    b = b.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_s * 1_000_000)))
    t_us = int(timeout_s * 1_000_000)
    w_in = Window.partitionBy("node", "_bucket").orderBy("_t")
    inner = (b.withColumn("_next", F.lead("_t").over(w_in))
             .filter(F.col("_next").isNotNull() & (F.col("_next") - F.col("_t") >= t_us))
             .select("node", F.col("_t").alias("_s"), F.col("_next").alias("_e")))
    edges = b.groupBy("node", "_bucket").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    w_node = Window.partitionBy("node").orderBy("_bucket")
    across = (edges.withColumn("_e", F.lead("_first").over(w_node))
              .select("node", F.col("_last").alias("_s"), "_e"))
    now_us = F.unix_micros(F.lit(now).cast("timestamp") if isinstance(now, str) else now)
    cross = across.filter((F.col("_e").isNull() & (now_us - F.col("_s") >= t_us))
                          | (F.col("_e").isNotNull() & (F.col("_e") - F.col("_s") >= t_us)))
    gaps = inner.unionByName(cross)
    return gaps.select(
        "node", F.timestamp_micros("_s").alias("gap_start"), F.timestamp_micros("_e").alias("gap_end"),
        ((F.coalesce(F.col("_e"), now_us) - F.col("_s")) / F.lit(1_000_000.0)).alias("seconds"))


def task_retry_profile(attempts: DataFrame) -> DataFrame:
    """Per job and task type: tasks, attempts, tasks that needed a retry and the most attempts of one task.

    Attempts count once per id however often they are logged; malformed ids
    are left out. Two aggregations, both combined map-side, so a job holding
    a tenth of all attempts spreads over all map tasks.
    """
    per_task = (parse_attempts(attempts).good.select("job_id", "task_type", "task_id", "attempt_id").distinct()
                .groupBy("job_id", "task_type", "task_id").agg(F.count(F.lit(1)).alias("_n")))
    return per_task.groupBy("job_id", "task_type").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("_n").cast("bigint").alias("attempts"),
        F.count_if(F.col("_n") > 1).alias("retried_tasks"),
        F.max("_n").cast("bigint").alias("max_attempts")).withColumn(
        "retry_share", F.col("retried_tasks") / F.col("tasks"))


def map_data_locality(attempts: DataFrame, inputs: DataFrame, reports: DataFrame) -> DataFrame:
    """Per job, how near its map attempts ran to their input block, and the bytes that crossed the network.

    ``inputs`` names the block each attempt read. An attempt is local to a
    node or a rack that holds a replica; without a node, a known block or a
    replica its locality is unknown. A node's rack is the one it is reported
    in most often, then the first in byte order. A block keeps one short list
    of holders, so attempts meet one row per block, not one per replica.
    """
    seen = reports.groupBy("node", "rack").agg(F.count(F.lit(1)).alias("n"))
    racks = seen.groupBy("node").agg(F.min(F.struct(-F.col("n"), "rack"))["rack"].alias("rack"))
    holders = (reports.select("block_id", "node").distinct().join(racks, "node")
               .groupBy("block_id").agg(F.collect_set("node").alias("_nodes"), F.collect_set("rack").alias("_racks")))
    maps = (parse_attempts(attempts).good.filter(F.col("task_type") == "m").dropDuplicates(["attempt_id"])
            .select("attempt_id", "job_id", "node", "input_bytes"))
    placed = (maps.join(inputs.select("attempt_id", "block_id"), "attempt_id", "left")
              .join(holders, "block_id", "left").join(racks, "node", "left"))
    kind = (F.when(F.col("node").isNull() | F.col("_nodes").isNull(), F.lit("unknown"))
            .when(F.array_contains("_nodes", F.col("node")), F.lit("node_local"))
            .when(F.array_contains("_racks", F.col("rack")), F.lit("rack_local")).otherwise(F.lit("remote")))
    moved = F.sum(F.when(F.col("_kind").isin("rack_local", "remote"), F.col("input_bytes")))
    return placed.withColumn("_kind", kind).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(F.col("_kind") == k).alias(k) for k in ("node_local", "rack_local", "remote", "unknown")],
        F.coalesce(moved, F.lit(0)).cast("bigint").alias("moved_bytes"))


HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def slot_usage_by_hour(attempts: DataFrame, now: str) -> DataFrame:
    """Slots that map and reduce attempts hold in each UTC hour: attempts, mean and peak.

    An attempt holds a slot from its start up to its end, or ``now`` while it
    runs. Starts and ends are summed per instant and then per minute. Levels
    are carried from minute to minute, and instants are only ordered within a
    minute, so a busy hour spreads over tasks.
    """
    end = F.unix_micros(F.coalesce("finished", F.lit(now).cast("timestamp")))
    held = (parse_attempts(attempts).good.dropDuplicates(["attempt_id"])
            .select("task_type", F.unix_micros("started").alias("_s"), end.alias("_e")).filter("_e > _s"))
    hours = F.expr(f"sequence(_s div {HOUR_US} * {HOUR_US}, _e - 1, {HOUR_US})")
    parts = (held.withColumn("_h", F.explode(hours))
             .select("task_type", "_h", F.greatest("_s", "_h").alias("_s"), F.least("_e", F.col("_h") + HOUR_US).alias("_e")))
    hour = ["task_type", "_h"]
    totals = parts.groupBy(*hour).agg(F.count(F.lit(1)).alias("attempts"),
                                      (F.sum(F.col("_e") - F.col("_s")) / HOUR_US).alias("mean_slots"))
    change = F.explode(F.array(F.struct(F.col("_s").alias("t"), F.lit(1).alias("d")),
                               F.struct(F.col("_e").alias("t"), F.lit(-1).alias("d"))))
    steps = (parts.select(*hour, change.alias("_c")).groupBy(*hour, F.col("_c.t").alias("_t")).agg(F.sum("_c.d").alias("_d"))
             .withColumn("_m", F.expr(f"_t div {MINUTE_US}")))
    before = Window.partitionBy(*hour).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    carried = (steps.groupBy(*hour, "_m").agg(F.sum("_d").alias("_d"))
               .select(*hour, "_m", F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy(*hour, "_m").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (steps.withColumn("_level", F.sum("_d").over(within)).join(carried, [*hour, "_m"])
             .groupBy(*hour).agg(F.max(F.col("_base") + F.col("_level")).alias("peak_slots")))
    return totals.join(peaks, hour).select(
        "task_type", F.timestamp_micros("_h").alias("hour"), "attempts", "mean_slots", "peak_slots")
