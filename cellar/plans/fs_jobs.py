"""Jobs over a distributed file system's namespace, edit log, blocks and replica reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import namespace as N
from cellar.plans.log_jobs import DEAD_NODE_TIMEOUT_S
from cellar.session import materialize, read_table, scratch_dir


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and quota breaches under every directory."""
    return N.directory_usage(read_table(spark, data_dir, "fs_inventory"))


def subtree_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of the file sizes below every directory."""
    return N.subtree_file_sizes(read_table(spark, data_dir, "fs_inventory"))


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-file build-up per directory."""
    return N.small_file_report(read_table(spark, data_dir, "fs_inventory"))


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The namespace after the edit log, written as a new snapshot table."""
    out = scratch_dir(spark, "apply_change_log")
    N.apply_change_log(read_table(spark, data_dir, "fs_inventory"),
                       read_table(spark, data_dir, "fs_edits")).write.parquet(out)
    return spark.read.parquet(out)


def directory_usage_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per top-level directory after the edit log."""
    ns = N.apply_change_log(read_table(spark, data_dir, "fs_inventory"), read_table(spark, data_dir, "fs_edits"))
    return N.top_level_usage(ns)


def quota_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directories with quotas and what is left of them once the edit log is applied."""
    return N.quota_headroom(read_table(spark, data_dir, "fs_inventory"), read_table(spark, data_dir, "fs_edits"))


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt and unmatched 512-byte chunks of the stored file contents."""
    return N.verify_checksums(read_table(spark, data_dir, "fs_blobs"))


def audit_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks with missing, too few, too many or single-rack replicas."""
    return N.audit_replicas(read_table(spark, data_dir, "fs_blocks"), read_table(spark, data_dir, "block_reports"))


def storage_growth(spark: SparkSession, data_dir: str, overhead: float = 0.3) -> DataFrame:
    """Weekly and cumulative raw storage demand."""
    return N.storage_growth(read_table(spark, data_dir, "fs_inventory"), overhead)


def orphan_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks without a file and reports for unknown blocks."""
    return N.orphan_blocks(read_table(spark, data_dir, "fs_blocks"), read_table(spark, data_dir, "block_reports"),
                           read_table(spark, data_dir, "fs_inventory"))


def node_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicas and bytes per data node."""
    return N.node_storage_usage(read_table(spark, data_dir, "block_reports"))


def rack_storage_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica bytes per rack with each rack's share, to spot racks filling faster than others."""
    return N.rack_storage_balance(read_table(spark, data_dir, "block_reports"))


RACK_STORAGE_BALANCE_SQL = """
WITH r AS (SELECT node, block_id, rack, num_bytes,
                  row_number() OVER (PARTITION BY node, block_id
                                     ORDER BY reported DESC, num_bytes DESC, rack DESC) AS rn
           FROM block_reports),
k AS (SELECT rack, count(DISTINCT node) AS nodes, count(*) AS replicas, sum(num_bytes) AS bytes
      FROM r WHERE rn = 1 GROUP BY rack)
SELECT rack, nodes, replicas, bytes, bytes / sum(bytes) OVER () AS share FROM k
"""


def replication_shortfall_by_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks lacking replicas per top-level directory."""
    return N.replication_shortfall(read_table(spark, data_dir, "fs_blocks"),
                                   read_table(spark, data_dir, "block_reports"))


def list_directory(spark: SparkSession, data_dir: str,
                   dirs: tuple[str, ...] = ("/", "/user", "/data/raw", "/no/such/dir")) -> DataFrame:
    """Direct children of several directories."""
    return N.list_children(read_table(spark, data_dir, "fs_inventory"), list(dirs))


def list_tree(spark: SparkSession, data_dir: str, roots: tuple[str, ...] = ("/tmp", "/warehouse")) -> DataFrame:
    """All descendants of the roots with their depth."""
    return N.list_tree(read_table(spark, data_dir, "fs_inventory"), list(roots))


def audit_storage_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks on other kinds of storage than their path's policy wants, with replicas and bytes to move."""
    return N.audit_storage_tiers(read_table(spark, data_dir, "fs_blocks"), read_table(spark, data_dir, "storage_policies"),
                                 read_table(spark, data_dir, "replica_storage"))


AUDIT_STORAGE_TIERS_SQL = """
WITH p AS (SELECT b.block_id, b.path, b.num_bytes, coalesce((
             SELECT s.policy FROM storage_policies s
             WHERE s.path = b.path OR s.path = '/' OR starts_with(b.path, s.path || '/')
             ORDER BY length(s.path) DESC LIMIT 1), 'HOT') AS policy FROM fs_blocks b),
r AS (SELECT DISTINCT block_id, node, coalesce(storage, 'DISK') AS k FROM replica_storage),
c AS (SELECT block_id, count(*) AS n, count(*) FILTER (WHERE k = 'DISK') AS disk, count(*) FILTER (WHERE k = 'SSD') AS ssd,
        count(*) FILTER (WHERE k = 'ARCHIVE') AS arch, count(*) FILTER (WHERE k = 'RAM_DISK') AS ram FROM r GROUP BY block_id),
m AS (SELECT p.*, n AS replicas, n - CASE policy
        WHEN 'COLD' THEN arch WHEN 'ALL_SSD' THEN ssd WHEN 'WARM' THEN least(disk, 1) + least(arch, n - 1)
        WHEN 'ONE_SSD' THEN least(ssd, 1) + least(disk, n - 1)
        WHEN 'LAZY_PERSIST' THEN least(ram, 1) + least(disk, n - 1) ELSE disk END AS moves FROM p JOIN c USING (block_id))
SELECT block_id, path, policy, replicas, moves, moves * num_bytes AS move_bytes FROM m WHERE moves > 0
"""


def file_damage_report(spark: SparkSession, data_dir: str, timeout_s: int = DEAD_NODE_TIMEOUT_S) -> DataFrame:
    """Files that dead nodes left unreadable or short of replicas.

    The blocks to copy again, with the nodes to copy from, are written as a
    table below the shared scratch folder.
    """
    live = materialize(N.replicas_on_live_nodes(read_table(spark, data_dir, "fs_blocks"), read_table(spark, data_dir, "block_reports"),
                                                read_table(spark, data_dir, "node_beats"), timeout_s))
    N.copy_work_list(live).write.parquet(scratch_dir(spark, "file_damage_report") + "/copies")
    return N.file_damage(read_table(spark, data_dir, "fs_inventory"), live)


FILE_DAMAGE_REPORT_SQL = """
WITH alive AS (SELECT node FROM node_beats GROUP BY node
               HAVING epoch_us(max(ts)) > (SELECT epoch_us(max(ts)) FROM node_beats) - 630000000),
b AS (SELECT f.*, (SELECT count(DISTINCT r.node) FROM block_reports r JOIN alive USING (node)
                   WHERE r.block_id = f.block_id AND r.num_bytes = f.num_bytes) AS live FROM fs_blocks f),
f AS (SELECT i.inode_id, i.path, any_value(i.length) AS length, count(b.block_id) AS blocks,
        count(*) FILTER (WHERE live = 0) AS missing, count(*) FILTER (WHERE live > 0 AND live < b.replication) AS short,
        coalesce(sum(b.num_bytes), 0) AS bytes,
        coalesce(sum((b.replication - live) * b.num_bytes) FILTER (WHERE live > 0 AND live < b.replication), 0) AS copy_bytes
      FROM fs_inventory i LEFT JOIN b ON b.path = i.path WHERE NOT i.is_dir GROUP BY i.inode_id, i.path)
SELECT inode_id, path, CASE WHEN missing > 0 OR bytes <> length THEN 'unreadable' ELSE 'at_risk' END AS status,
       blocks, missing, short, CAST(copy_bytes AS BIGINT) AS copy_bytes
FROM f WHERE missing > 0 OR bytes <> length OR short > 0
"""
