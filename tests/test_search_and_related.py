"""The search index, related items and repaired replicas against plain Python."""

import os
import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellar.operators import cells, keyed, search
from cellar.operators.search import search_index, write_search_index
from cellar.plans import cell_jobs
from cellar.session import stored


def index_by_hand(docs):
    found = defaultdict(lambda: defaultdict(list))
    for doc_id, text in docs:
        text, word, place = unicodedata.normalize("NFC", text or "").lower() + " ", "", 0
        for c in text:
            if unicodedata.category(c)[0] in "LMN":
                word += c
            elif word:
                place += 1
                found[word][doc_id].append(place)
                word = ""
    return {(w, d, tuple(at), len(held)) for w, held in found.items() for d, at in held.items()}


def test_search_index_of_odd_texts(spark):
    docs = [(1, "Été, ÉTÉ été!"), (2, None), (3, " .,- "), (4, "x²-Y_z été\x00İ ½"), (5, "x²-Y_z été\x00İ ½"), (6, "long " * 5000)]
    got = search_index(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.word, r.doc_id, tuple(r.positions), r.docs) for r in got} == index_by_hand(docs)


def test_search_index_is_the_same_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(search, "HELD_CHARS", 7)
    docs = [(i, f"w{i % 3} a b a" if i % 4 else None) for i in range(50)]
    got = search_index(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.word, r.doc_id, tuple(r.positions), r.docs) for r in got} == index_by_hand(docs)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_search_index_of_documents(spark, data_root, tables):
    table = spark.read.parquet(os.path.join(data_root, tables, "documents.parquet")).select("doc_id", "text")
    got = search_index(table).collect()
    expected = index_by_hand([tuple(r) for r in table.collect()])
    assert {(r.word, r.doc_id, tuple(r.positions), r.docs) for r in got} == expected and len(got) == len(expected)


def test_stored_search_index_is_computed_once_and_sorted(spark, tmp_dir):
    docs = [(i, f"w{i % 7} both w{i % 5}" if i % 9 else None) for i in range(200)] + [(1, "twice")] * 2
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    index = search_index(spark.createDataFrame(docs, "doc_id long, text string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_search_index(index.mapInArrow(counted, index.schema), f"{tmp_dir}/index")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = spark.read.parquet(f"{tmp_dir}/index").select("*", F.input_file_name().alias("file")).collect()
    assert computed.value == len(rows) == index.count()
    assert [(r.positions, r.docs) for r in rows if r.word == "twice"] == [([1], 2)] * 2
    files = defaultdict(list)
    for r in rows:
        files[r.file].append((r.word, r.doc_id))
    assert len(files) > 1 and all(part == sorted(part) for part in files.values())
    assert len({(r.word, r.file) for r in rows}) == len({r.word for r in rows})


def test_search_index_splits_a_word_of_all_documents(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        index = search_index(spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", "concat('all w', id % 40) AS text"))
        assert index.where("docs = 4000 and word = 'all' or docs = 100").count() == 8000
        index.collect()
        assert "skew=true" in index._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_related_items_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(f"b{int(rng.random() ** 2 * 30)}", f"g{rng.randrange(25)}") for _ in range(300)] + [(None, "g1"), ("b1", None), ("solo", "rare")]
    owners = defaultdict(set)
    for buyer, goods in rows:
        if buyer and goods:
            owners[goods].add(buyer)
    expected = set()
    for a in owners:
        ranked = sorted((-len(owners[a] & owners[b]) / len(owners[a] | owners[b]), b) for b in owners
                        if b != a and len(owners[a] & owners[b]) >= 2)
        expected |= {(a, place, b, len(owners[a] & owners[b]), round(-s, 9)) for place, (s, b) in enumerate(ranked[:4], 1)}
    got = keyed.related_items(spark.createDataFrame(rows, "buyer string, goods string"), "buyer", "goods", n=4).collect()
    assert {(*r[:4], round(r.similarity, 9)) for r in got} == expected and len(got) == len(expected)


def related_by_hand(rows, n):
    owners = defaultdict(set)
    for buyer, goods in rows:
        owners[goods].add(buyer)
    for a in owners:
        ranked = sorted((-len(owners[a] & owners[b]) / len(owners[a] | owners[b]), b) for b in owners
                        if b != a and len(owners[a] & owners[b]) >= 2)
        yield from ((a, place, b, len(owners[a] & owners[b]), round(-s, 9)) for place, (s, b) in enumerate(ranked[:n], 1))


@pytest.mark.parametrize("bulk", [0, 5, 20])
def test_related_items_with_bulk_owners(spark, bulk):
    rng = random.Random(6)
    rows = [(f"all{k}", f"g{g}") for k in range(4) for g in range(60) if rng.random() < 0.7]
    rows += [(f"b{rng.randrange(40)}", f"g{rng.randrange(70)}") for _ in range(150)]
    got = keyed.related_items(spark.createDataFrame(rows, "buyer string, goods string"), "buyer", "goods", n=3, bulk=bulk).collect()
    assert sorted((*r[:4], round(r.similarity, 9)) for r in got) == sorted(related_by_hand(rows, 3))


def test_related_items_do_not_expand_an_owner_of_all_items(spark):
    """One owner has 60,000 items; all pairs of them would be 1.8 billion."""
    everything = spark.range(60000).select(F.lit("all").alias("buyer"), F.col("id").cast("string").alias("goods"))
    couples = spark.range(60000).select(F.expr("concat('b', id div 2)").alias("buyer"), F.col("id").cast("string").alias("goods"))
    got = keyed.related_items(everything.unionByName(couples), "buyer", "goods")
    assert got.where("place = 1 and common = 2 and similarity = 1 and (cast(goods as int) div 2) = (cast(related as int) div 2)").count() == 60000
    assert got.count() == 60000


def test_repaired_replicas_read_alike(spark, tmp_dir):
    rng = random.Random(5)
    log = spark.createDataFrame(
        [(rng.choice(["a", "b:c", ""]), "f", rng.choice(["x", None]), rng.randrange(20), i,
          rng.choice(["put"] * 6 + ["del_version", "del_column"]), str(i)) for i in range(200)],
        "row_key string, family string, qualifier string, ts long, seq long, op string, value string")
    paths = [f"{tmp_dir}/r{r}" for r in range(2)]
    for r, path in enumerate(paths):
        log.where(F.col("seq") % 2 != r).write.parquet(path)
    report = cell_jobs.repair_stale_replicas(spark, paths, tmp_dir + "/repaired").collect()
    read = lambda table: {r[:3]: r[3:] for r in map(tuple, cells.latest_cells(table, cell_jobs.NOW).collect())}
    right = read(log)
    assert all(read(spark.read.parquet(f"{tmp_dir}/repaired/replica={r}")) == right for r in range(2))
    for r, path in enumerate(paths):
        before = read(spark.read.parquet(path))
        wrong = {c for c in before.keys() | right.keys() if before.get(c) != right.get(c)}
        mine = [row for row in report if row.replica == r]
        assert {(row.row_key, row.family, row.qualifier) for row in mine} == wrong and len(mine) == len(wrong)
        for row in mine:
            cell = (row.row_key, row.family, row.qualifier)
            assert (row.old_ts, row.old_value) == before.get(cell, (None, None)) and (row.ts, row.value) == right.get(cell, (None, None))


def test_repair_keeps_only_mutations_that_differ(spark, tmp_dir, monkeypatch):
    """Of 300 cells one replica lacks two and the marker of a third; a repeated row stays repeated."""
    rows = [(f"r{i}", "f", None if i % 3 else "x", i, i, "put", str(i)) for i in range(300)]
    rows += [("r7", "f", None, 7, 300, "del_column", None), ("r8", "f", None, None, 301, "put", None), rows[9]]
    log = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, seq long, op string, value string")
    log.write.parquet(f"{tmp_dir}/0")
    log.where("seq not in (1, 2, 300)").write.parquet(f"{tmp_dir}/1")
    kept = []

    def keep(df, name):
        kept.append(stored(df, name))
        return kept[-1]

    monkeypatch.setattr(cell_jobs, "stored", keep)
    report = cell_jobs.repair_stale_replicas(spark, [f"{tmp_dir}/0", f"{tmp_dir}/1"], f"{tmp_dir}/repaired").collect()
    assert sorted((r.replica, r.row_key, r.state) for r in report) == [(1, "r1", "missing"), (1, "r2", "missing"), (1, "r7", "extra")]
    assert sorted(r.seq for r in kept[0].collect()) == [1, 2, 7, 300]
    for i in range(2):
        repaired = spark.read.parquet(f"{tmp_dir}/repaired/replica={i}").collect()
        assert sorted(map(repr, repaired)) == sorted(map(repr, log.collect()))


def test_merged_replicas_are_shuffled_once_and_know_what_is_read(spark, tmp_dir):
    """Markers without a time, puts without one, whole families deleted, and a qualifier that is missing."""
    rng = random.Random(8)
    log = spark.createDataFrame(
        [(rng.choice("ab"), rng.choice("fg"), rng.choice(["x", "y", None]), rng.choice([None, *range(12)]), i,
          rng.choice(["put"] * 9 + ["del_version", "del_column", "del_family"]), rng.choice(["1", "2", None])) for i in range(300)],
        "row_key string, family string, qualifier string, ts long, seq long, op string, value string")
    log.write.parquet(f"{tmp_dir}/log")
    log = spark.read.parquet(f"{tmp_dir}/log")
    replicas = [log.where(F.col("seq") % 3 != r) for r in range(3)]
    merged = cells.merge_replicas(replicas, 6)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    rows = merged.collect()
    assert len(rows) == 300
    for i, table in enumerate([*replicas, log]):
        read = {(r.row_key, r.family, r.qualifier): (6 if r.ts is None else r.ts, r.value) for r in rows if r.read_by >> i & 1}
        assert read == {tuple(r)[:3]: tuple(r)[3:] for r in cells.latest_cells(table, 6).collect()}


def test_cells_read_alike_beside_more_markers_than_can_be_sent(spark):
    rng = random.Random(9)
    log = spark.createDataFrame(
        [(rng.choice("abc"), rng.choice("fg"), rng.choice(["x", "y", None]), rng.choice([None, *range(15)]), i,
          rng.choice(["put"] * 12 + ["del_version", "del_column", "del_family"]), str(i)) for i in range(400)],
        "row_key string, family string, qualifier string, ts long, seq long, op string, value string")
    expected = sorted(map(str, cells.visible_puts(log, 7).collect()))
    spark.conf.set("cellar.markers.broadcastBytes", "0")
    try:
        apart = cells.latest(cells.visible_puts(log, 7))
        assert sorted(map(str, cells.visible_puts(log, 7).collect())) == expected and len(expected) > 50
        assert apart._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("cellar.markers.broadcastBytes")
