"""File-system namespace snapshots, edit logs, blocks and replica reports.

The inputs are tables a storage team already has: an inventory (one row per
file or directory), an edit log after the snapshot, the block list and the
data nodes' replica reports. Every job is a join or aggregation on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import stored

INODE_COLUMNS = ["inode_id", "path", "is_dir", "length", "replication", "mtime"]


def ancestor_dirs(path: Column) -> Column:
    """Every proper prefix of an absolute path that ends before a '/': its ancestors.

    ``/a/b/c`` gives ``["/", "/a", "/a/b"]``; ``/`` gives an empty array.
    """
    parts = F.split(F.substring(path, 2, 1 << 30), "/", -1)
    n = F.size(parts)
    return F.when(path == "/", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(0), n - 1),
                    lambda i: F.when(i == 0, F.lit("/")).otherwise(
                        F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, i), "/")))))


def directory_usage(inventory: DataFrame) -> DataFrame:
    """Files, directories, bytes and replicated bytes under every directory, with quota breaches.

    Each entry is counted once per ancestor (at most the tree depth per
    entry); the per-directory sums are combined on the map side, so even the
    root, which holds everything, costs one row per map task.
    """
    under = inventory.select(
        F.explode(ancestor_dirs(F.col("path"))).alias("dir"), "is_dir", "length", "replication")
    sums = under.groupBy("dir").agg(
        F.count_if(~F.col("is_dir")).alias("files"),
        F.count_if(F.col("is_dir")).alias("dirs"),
        F.sum(F.when(~F.col("is_dir"), F.col("length"))).alias("bytes"),
        F.sum(F.when(~F.col("is_dir"), F.col("length") * F.col("replication"))).alias("raw_bytes"))
    dirs = inventory.filter(F.col("is_dir")).select(F.col("path").alias("dir"), "ns_quota", "ds_quota")
    out = dirs.join(sums, "dir", "left").select(
        F.col("dir").alias("path"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "dirs", "bytes", "raw_bytes")],
        "ns_quota", "ds_quota")
    ns_used = F.col("files") + F.col("dirs") + 1
    return out.select(
        "path", "files", "dirs", "bytes", "raw_bytes", ns_used.alias("ns_used"), "ns_quota", "ds_quota",
        F.coalesce((F.col("ns_quota") >= 0) & (ns_used > F.col("ns_quota")), F.lit(False)).alias("ns_over"),
        F.coalesce((F.col("ds_quota") >= 0) & (F.col("raw_bytes") > F.col("ds_quota")), F.lit(False)).alias("ds_over"))


def subtree_file_sizes(inventory: DataFrame, k: int = 1000) -> DataFrame:
    """Number of files below every directory at any depth, and their median and 99th percentile length.

    Lengths go into one sketch per containing directory, and the directories'
    sketches merge up the tree, so each file is read once however deep it
    lies. The quantiles are lengths of actual files, within one percent of the
    rank asked for; small directories are exact. Directories without files
    have no row.
    """
    folder = F.regexp_extract("path", r"\A((?s:.*))/", 1)
    own = inventory.filter(~F.col("is_dir") & F.col("path").startswith("/")).groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.kll_sketch_agg_bigint("length", F.lit(k)).alias("sizes"))
    above = own.select(F.explode(ancestor_dirs(F.concat("folder", F.lit("/.")))).alias("path"), "files", "sizes")
    merged = above.groupBy("path").agg(F.sum("files").alias("files"), F.kll_merge_agg_bigint("sizes", F.lit(k)).alias("sizes"))
    at = lambda share: F.kll_sketch_get_quantile_bigint("sizes", F.lit(share))
    return inventory.filter("is_dir").select("inode_id", "path").join(merged, "path").select(
        "inode_id", "path", "files", at(0.5).alias("median"), at(0.99).alias("p99"))


def small_file_report(inventory: DataFrame) -> DataFrame:
    """Per parent directory: files, files under one block, blocks, bytes, small share."""
    files = inventory.filter(~F.col("is_dir"))
    blocks = F.when(F.col("length") > 0, F.ceil(F.col("length") / F.col("block_size"))).otherwise(F.lit(0))
    return files.groupBy(F.col("parent").alias("dir")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("length") < F.col("block_size")).alias("small_files"),
        F.sum(blocks).cast("bigint").alias("blocks"),
        F.sum("length").cast("bigint").alias("bytes")).withColumn(
        "small_share", F.col("small_files") / F.col("files"))


def apply_change_log(snapshot: DataFrame, edits: DataFrame, default_replication: int = 3) -> DataFrame:
    """Roll a snapshot forward through an edit log, per inode in ``txid`` order.

    ``create`` makes a file (replication ``default_replication``), ``delete``
    removes it, ``rename`` moves it (to no path if the record has none), ``append`` adds bytes and sets ``mtime``,
    ``set_replication`` changes replication; edits on an inode that does not
    exist at that point are ignored; directories stay as in the snapshot.

    The fold is expressed as aggregates: an inode's state at the end depends
    only on its last create or delete and on the edits after it, so edits are
    summarised per inode without a sequential loop. Repeated ``txid`` records
    count once (removed map-side first). Every aggregate combines partially,
    so an inode with millions of appends costs one row per map task; the one
    join of edits to their inode's last create or delete is split by
    adaptive execution when an inode is hot.
    """
    base = snapshot.select(*INODE_COLUMNS)
    dirs = base.filter(F.col("is_dir")).select("inode_id")
    e = (edits.join(dirs, "inode_id", "left_anti")
         .groupBy("inode_id", "txid").agg(*[F.first(c).alias(c) for c in
                                             ("op", "path", "new_path", "length", "replication", "op_time")]))
    life = F.col("op").isin("create", "delete")
    last_life = e.groupBy("inode_id").agg(F.max(F.when(life, F.col("txid"))).alias("_L"))
    e = e.join(last_life, "inode_id")
    after = e.filter(F.col("_L").isNull() | (F.col("txid") > F.col("_L")))
    key = F.col("txid")
    seg = after.groupBy("inode_id").agg(
        F.max_by(F.when(F.col("op") == "rename", F.struct("new_path")), F.when(F.col("op") == "rename", key)).alias("_path"),
        F.sum(F.when(F.col("op") == "append", F.col("length"))).alias("_appended"),
        F.max_by(F.when(F.col("op") == "append", F.col("op_time")), F.when(F.col("op") == "append", key)).alias("_mtime"),
        F.max_by(F.when(F.col("op") == "set_replication", F.col("replication")),
                 F.when(F.col("op") == "set_replication", key)).alias("_repl"))
    lifecycle = e.filter(F.col("txid") == F.col("_L")).select(
        "inode_id", F.col("op").alias("_life_op"), F.col("path").alias("_c_path"),
        F.col("length").alias("_c_length"), F.col("op_time").alias("_c_time"))
    s = (base.withColumn("_known", F.lit(True)).join(lifecycle, "inode_id", "full").join(seg, "inode_id", "left"))
    created = F.col("_life_op") == "create"
    alive = created | (F.col("_life_op").isNull() & F.col("_known").isNotNull())
    b_path = F.when(created, F.col("_c_path")).otherwise(F.col("path"))
    b_len = F.when(created, F.col("_c_length")).otherwise(F.col("length"))
    b_repl = F.when(created, F.lit(default_replication).cast("smallint")).otherwise(F.col("replication"))
    b_time = F.when(created, F.col("_c_time")).otherwise(F.col("mtime"))
    b_dir = F.when(created, F.lit(False)).otherwise(F.col("is_dir"))
    return s.filter(alive).select(
        "inode_id",
        F.when(F.col("_path").isNotNull(), F.col("_path.new_path")).otherwise(b_path).alias("path"),
        b_dir.alias("is_dir"),
        (b_len + F.coalesce(F.col("_appended"), F.lit(0))).cast("bigint").alias("length"),
        F.coalesce(F.col("_repl"), b_repl).cast("smallint").alias("replication"),
        F.coalesce(F.col("_mtime"), b_time).alias("mtime"))


def top_level_usage(namespace: DataFrame) -> DataFrame:
    """Files and bytes under each directory whose path has exactly one '/'."""
    files = namespace.filter(~F.col("is_dir")).select(
        F.regexp_extract("path", r"\A(/[^/]*)/", 1).alias("top"), "length").filter(F.col("top") != "")
    sums = files.groupBy("top").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    tops = namespace.filter(F.col("is_dir") & F.col("path").rlike(r"\A/[^/]*\z")).select(F.col("path").alias("top"))
    return tops.join(sums, "top", "left").select(
        F.col("top").alias("path"), F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))


CHUNK = 512


def verify_checksums(blobs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Chunks whose CRC-32 differs from the stored one, or that lack a match.

    All work stays inside each row (array functions), with no shuffle:
    ``corrupt``, ``missing_checksum`` (no stored value) or ``extra_checksum``
    (a stored value with no chunk).
    """
    n = F.ceil(F.octet_length("content") / F.lit(chunk)).cast("int")
    actual = F.when(n > 0, F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda k: F.crc32(F.substring(F.col("content"), k * chunk + 1, chunk)))).otherwise(
        F.array().cast("array<bigint>"))
    zipped = blobs.select("path", F.posexplode(F.arrays_zip(actual.alias("a"), F.col("chunk_crc").alias("e"))))
    rows = zipped.select("path", F.col("pos").cast("int").alias("chunk"),
                         F.col("col.e").cast("bigint").alias("expected"), F.col("col.a").cast("bigint").alias("actual"))
    status = (F.when(F.col("expected").isNull(), F.lit("missing_checksum"))
              .when(F.col("actual").isNull(), F.lit("extra_checksum"))
              .when(F.col("expected") != F.col("actual"), F.lit("corrupt")))
    return rows.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "path", "chunk", "status", "expected", "actual")


def live_replicas(blocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Per block: live nodes (matching length), corrupt nodes and racks of live nodes."""
    per_node = (reports.join(blocks.select("block_id", F.col("num_bytes").alias("_want")), "block_id")
                .groupBy("block_id", "node")
                .agg(F.bool_or(F.col("num_bytes") == F.col("_want")).alias("_ok"), F.max("rack").alias("rack")))
    return per_node.groupBy("block_id").agg(
        F.count_if(F.col("_ok")).alias("live"),
        F.count_if(~F.col("_ok")).alias("corrupt"),
        F.count_distinct(F.when(F.col("_ok"), F.col("rack"))).alias("racks"))


def audit_replicas(blocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Blocks that are missing, under- or over-replicated, or on a single rack."""
    b = blocks.select("block_id", "path", "replication").join(live_replicas(blocks, reports), "block_id", "left")
    live, corrupt, racks = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("live", "corrupt", "racks"))
    issue = (F.when(live == 0, F.lit("missing")).when(live < F.col("replication"), F.lit("under"))
             .when((live >= 2) & (racks == 1), F.lit("one_rack")).when(live > F.col("replication"), F.lit("over")))
    return b.select("block_id", "path", "replication", live.alias("live"), corrupt.alias("corrupt"),
                    racks.alias("racks"), issue.alias("issue")).filter(F.col("issue").isNotNull())


def replication_shortfall(blocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Per top-level directory: blocks, short blocks, missing blocks and missing replica bytes."""
    b = blocks.join(live_replicas(blocks, reports).select("block_id", "live"), "block_id", "left")
    live = F.coalesce(F.col("live"), F.lit(0))
    short = live < F.col("replication")
    top = F.concat(F.lit("/"), F.regexp_extract("path", r"\A/([^/]*)", 1))
    return b.groupBy(top.alias("top")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(short).alias("short_blocks"),
        F.count_if(live == 0).alias("missing_blocks"),
        F.coalesce(F.sum(F.when(short, (F.col("replication") - live) * F.col("num_bytes"))), F.lit(0))
        .cast("bigint").alias("missing_bytes"))


def orphan_blocks(blocks: DataFrame, reports: DataFrame, inventory: DataFrame) -> DataFrame:
    """Blocks of files gone from the namespace, and reported blocks nobody owns."""
    files = inventory.filter(~F.col("is_dir")).select("path").distinct()
    nodes = reports.groupBy("block_id").agg(F.count_distinct("node").alias("nodes"))
    no_file = (blocks.select("block_id", "path").join(files, "path", "left_anti")
               .join(nodes, "block_id", "left")
               .select("block_id", F.lit("no_file").alias("kind"), "path",
                       F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes")))
    unknown = (nodes.join(blocks.select("block_id"), "block_id", "left_anti")
               .select("block_id", F.lit("unknown_block").alias("kind"),
                       F.lit(None).cast("string").alias("path"), F.col("nodes").cast("bigint")))
    return no_file.unionByName(unknown)


def node_storage_usage(reports: DataFrame) -> DataFrame:
    """Replicas and bytes per data node from each replica's latest report, with share of all bytes."""
    latest = reports.groupBy("node", "block_id").agg(
        F.max_by("num_bytes", "reported").alias("num_bytes"), F.max("rack").alias("rack"))
    per_node = latest.groupBy("node").agg(
        F.max("rack").alias("rack"), F.count(F.lit(1)).alias("blocks"), F.sum("num_bytes").alias("bytes"))
    return per_node.withColumn("share", F.col("bytes") / F.sum("bytes").over(Window.partitionBy()))


def storage_growth(inventory: DataFrame, overhead: float = 0.3) -> DataFrame:
    """Weekly and cumulative raw storage demand by week (Monday, UTC) of modification."""
    files = inventory.filter(~F.col("is_dir"))
    weekly = files.groupBy(F.to_date(F.date_trunc("week", "mtime")).alias("week")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("length").cast("double") * F.col("replication") * (1 + overhead)).alias("raw_bytes"))
    w = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative", F.sum("raw_bytes").over(w))


def list_children(inventory: DataFrame, dirs: Sequence[str] | DataFrame) -> DataFrame:
    """Direct children of many directories at once: ``dir`` plus the child's fields."""
    if isinstance(dirs, DataFrame):
        wanted = dirs.select(F.col(dirs.columns[0]).alias("dir")).distinct()
    else:
        wanted = F.broadcast(inventory.sparkSession.createDataFrame([(d,) for d in dirs], "dir string"))
    return inventory.join(wanted, inventory["parent"] == wanted["dir"]).select(
        "dir", "path", "is_dir", "permission", "owner", "grp")


def _normalise_root(r: str) -> str:
    return r if r == "/" else r.rstrip("/")


def list_tree(inventory: DataFrame, roots: Sequence[str] | DataFrame) -> DataFrame:
    """Every descendant of the given roots by parent links, with its depth below the root.

    An entry is a child of the directory that its ``parent`` names, wherever
    its own path lies. Links between directories double in length with each
    round, so a tree of 31 levels takes 6 rounds; each round is written out,
    so plans stay short. Roots that are no directories of the inventory have
    no tree.
    """
    spark = inventory.sparkSession
    fields = ["path", "is_dir", "length", "permission", "owner", "grp"]
    if isinstance(roots, DataFrame):
        root_df = roots.select(F.col(roots.columns[0]).alias("root")).dropna().distinct()
    else:
        root_df = spark.createDataFrame([(r,) for r in sorted({_normalise_root(r) for r in roots if r})], "root string")
    dirs = inventory.filter("is_dir").select("path", "parent")
    links = stored(dirs.filter("parent != path").select(F.col("parent").alias("above"), F.col("path").alias("below")).distinct(), "links")
    reached = stored(root_df.join(dirs.select(F.col("path").alias("root")).distinct(), "root").select(
        "root", F.col("root").alias("dir"), F.lit(0).alias("depth")), "tree")
    length, most = 1, links.count()
    while length <= most:
        further = stored(reached.join(links, F.col("dir") == F.col("above")).select(
            "root", F.col("below").alias("dir"), (F.col("depth") + length).alias("depth")), "tree")
        if further.isEmpty():
            break
        reached, length = reached.unionByName(further), 2 * length
        after = links.select(F.col("above").alias("below"), F.col("below").alias("end"))
        links = stored(links.join(after, "below").select("above", F.col("end").alias("below")), "links")
    return (reached.join(inventory.select("parent", *fields), F.col("dir") == F.col("parent")).filter("path != root")
            .select("root", "path", (F.col("depth") + 1).alias("depth"), *fields[1:]))


def rack_storage_balance(reports: DataFrame) -> DataFrame:
    """Per rack: nodes, replicas and bytes, with the rack's share of all replica bytes.

    A replica is a (node, block) pair; when it is reported more than once the
    latest report counts (ties go to the larger length, then rack). Both
    aggregates combine map-side, so the largest rack costs one partial row per
    map task; the share is one window over the per-rack rows, as many as racks.
    """
    latest = reports.groupBy("node", "block_id").agg(
        F.max(F.struct("reported", "num_bytes", "rack")).alias("_r"))
    per_rack = latest.groupBy(F.col("_r.rack").alias("rack")).agg(
        F.count_distinct("node").alias("nodes"),
        F.count(F.lit(1)).alias("replicas"),
        F.sum("_r.num_bytes").cast("bigint").alias("bytes"))
    return per_rack.withColumn("share", F.col("bytes") / F.sum("bytes").over(Window.partitionBy()))


def quota_headroom(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Directories with a name or space quota, their use and what is left after the edit log.

    The namespace is rolled forward with :func:`apply_change_log`; quotas stay
    those of the snapshot's directories (joined back by inode). Usage is
    :func:`directory_usage` of the result, so every entry is counted once per
    ancestor with map-side combined sums. ``ns_left`` and ``ds_left`` are NULL
    for an unlimited quota; ``used_share`` is the larger of the two used
    fractions, so sorting by it puts the tightest directories first.
    """
    ns = apply_change_log(snapshot, edits)
    quotas = snapshot.filter(F.col("is_dir")).select("inode_id", "ns_quota", "ds_quota")
    usage = directory_usage(ns.join(quotas, "inode_id", "left"))
    limited = usage.filter((F.col("ns_quota") >= 0) | (F.col("ds_quota") >= 0))
    ns_left = F.when(F.col("ns_quota") >= 0, F.col("ns_quota") - F.col("ns_used"))
    ds_left = F.when(F.col("ds_quota") >= 0, F.col("ds_quota") - F.col("raw_bytes"))
    ns_share = F.when(F.col("ns_quota") > 0, F.col("ns_used") / F.col("ns_quota"))
    ds_share = F.when(F.col("ds_quota") > 0, F.col("raw_bytes") / F.col("ds_quota"))
    return limited.select(
        "path", "ns_used", "ns_quota", ns_left.alias("ns_left"), "raw_bytes", "ds_quota", ds_left.alias("ds_left"),
        F.greatest(ns_share, ds_share).alias("used_share"), "ns_over", "ds_over")


#: Storage policies as (kind of one replica, kind of the others); every other policy wants disks only.
STORAGE_POLICIES = {
    "HOT": ("DISK", "DISK"),
    "WARM": ("DISK", "ARCHIVE"),
    "COLD": ("ARCHIVE", "ARCHIVE"),
    "ALL_SSD": ("SSD", "SSD"),
    "ONE_SSD": ("SSD", "DISK"),
    "LAZY_PERSIST": ("RAM_DISK", "DISK"),
}


def storage_policy_of(paths: DataFrame, policies: DataFrame) -> DataFrame:
    """``path`` and ``policy`` of every distinct path: its own, else the nearest ancestor's, else HOT."""
    wanted = paths.select("path").distinct()
    above = wanted.select(F.col("path").alias("_file"), F.explode(F.concat(F.array("path"), ancestor_dirs(F.col("path")))).alias("path"))
    found = (above.join(policies.select("path", "policy"), "path").groupBy(F.col("_file").alias("path"))
             .agg(F.max_by("policy", F.length("path")).alias("policy")))
    return wanted.join(found, "path", "left").select("path", F.coalesce("policy", F.lit("HOT")).alias("policy"))


def audit_storage_tiers(blocks: DataFrame, policies: DataFrame, replicas: DataFrame) -> DataFrame:
    """Blocks with replicas on other kinds of storage than their policy wants, and the least work to mend it.

    ``replicas`` has one kind of storage for each block and node; NULL is a disk.
    """
    kind = F.coalesce("storage", F.lit("DISK"))
    kinds = sorted({k for pair in STORAGE_POLICIES.values() for k in pair})
    stored = (replicas.groupBy("block_id", "node").agg(F.max(kind).alias("_k"))
              .groupBy("block_id").agg(F.count(F.lit(1)).alias("replicas"), *[F.count_if(F.col("_k") == k).alias(f"_{k}") for k in kinds]))

    def in_place(one: str, rest: str) -> Column:
        if one == rest:
            return F.col(f"_{one}")
        return F.least(F.col(f"_{one}"), F.lit(1)) + F.least(F.col(f"_{rest}"), F.col("replicas") - 1)

    right = in_place(*STORAGE_POLICIES["HOT"])
    for policy, pair in STORAGE_POLICIES.items():
        right = F.when(F.col("policy") == policy, in_place(*pair)).otherwise(right)
    return (blocks.select("block_id", "path", "num_bytes").join(stored, "block_id")
            .join(storage_policy_of(blocks, policies), "path")
            .withColumn("moves", F.col("replicas") - right).filter("moves > 0")
            .select("block_id", "path", "policy", "replicas", "moves", (F.col("moves") * F.col("num_bytes")).alias("move_bytes")))


def replicas_on_live_nodes(blocks: DataFrame, reports: DataFrame, beats: DataFrame, timeout_s: int) -> DataFrame:
    """Blocks with ``sources``, the nodes that hold a whole replica and sent a beat within the timeout.

    The newest beat of all nodes is taken as the present.
    """
    last = beats.groupBy("node").agg(F.max(F.unix_micros(F.col("ts").cast("timestamp"))).alias("_t"))
    alive = (last.withColumn("_now", F.max("_t").over(Window.partitionBy()))
             .filter(F.col("_now") - F.col("_t") < timeout_s * 1_000_000).select("node"))
    whole = (reports.select("block_id", "num_bytes", "node").join(blocks.select("block_id", "num_bytes"), ["block_id", "num_bytes"])
             .join(alive, "node").groupBy("block_id").agg(F.sort_array(F.collect_set("node")).alias("sources")))
    return (blocks.select("block_id", "path", "num_bytes", "replication").join(whole, "block_id", "left")
            .withColumn("sources", F.coalesce("sources", F.array().cast("array<string>"))))


def copy_work_list(live: DataFrame) -> DataFrame:
    """Blocks that lack replicas but still have one: copies needed and the nodes to copy from."""
    return (live.withColumn("copies", (F.col("replication") - F.size("sources")).cast("bigint"))
            .filter((F.col("copies") > 0) & (F.size("sources") > 0))
            .select("block_id", "path", "num_bytes", "copies", "sources"))


def file_damage(inventory: DataFrame, live: DataFrame) -> DataFrame:
    """Files that cannot be read in full (``unreadable``) or lack replicas (``at_risk``), from the blocks' live replicas."""
    n = F.size("sources")
    short = (n > 0) & (n < F.col("replication"))
    per_path = live.groupBy("path").agg(
        F.count(F.lit(1)).alias("blocks"), F.count_if(n == 0).alias("missing"), F.count_if(short).alias("short"),
        F.sum("num_bytes").alias("_bytes"), F.sum(F.when(short, (F.col("replication") - n) * F.col("num_bytes"))).alias("copy_bytes"))
    files = inventory.filter(~F.col("is_dir")).select("inode_id", "path", "length").join(per_path, "path", "left").fillna(
        0, ["blocks", "missing", "short", "_bytes", "copy_bytes"])
    status = (F.when((F.col("missing") > 0) | (F.col("_bytes") != F.col("length")), F.lit("unreadable"))
              .when(F.col("short") > 0, F.lit("at_risk")))
    return (files.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("inode_id", "path", "status", "blocks", "missing", "short", F.col("copy_bytes").cast("bigint").alias("copy_bytes")))
