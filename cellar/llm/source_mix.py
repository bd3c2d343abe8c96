"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the distinct sources, by code point and null last, ``weights`` in turn: source, weight."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).alias("weight"))


def capped_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target``: each source's share of all sizes by weight, at most ``max_repeats`` times its size.

    ``sizes`` has source, source_size and weight. What a capped source cannot
    take is shared again among the others by weight, until none is above its
    cap. Each round needs two sums, whatever the number of sources.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total = float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level > before:  # rises until no further source reaches its cap
        free = cap > F.col("weight") * F.lit(level)
        capped, weight = sizes.agg(F.sum(F.when(~free, cap)), F.sum(F.when(free, F.col("weight")))).first()
        before, level = level, (total - (capped or 0)) / weight if weight else level
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, party: str, out: str) -> DataFrame:
    """Sainte-Laguë: give each group's ``seats`` to its parties by the highest quotients votes / (2k + 1).

    The quotient that wins the last seat lies between two known bounds. All
    seats above the upper bound are sure; only those between the bounds, at
    most about two for each party, are ranked. Ties go to the smaller
    ``party``. A group without votes or seats gets none.
    """
    w = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(w), F.sum(votes).over(w).cast("double")
    share = F.when((total > 0) & (F.col(seats) > 0), F.col(votes) / total).otherwise(0.0)
    sure = F.greatest(F.round(share * (F.col(seats) - n / 2)), F.lit(0)).cast("long")
    most = F.round(share * (F.col(seats) + n / 2)).cast("long") + 1
    bounds = parties.withColumns({"_sure": F.greatest(sure - 1, F.lit(0)), "_most": most})
    bounds = bounds.withColumn("_left", F.col(seats) - F.sum("_sure").over(w))
    ranked = (bounds.where((F.col(votes) > 0) & (F.col("_left") > 0))
              .withColumn("_k", F.explode(F.sequence("_sure", "_most")))
              .withColumn("_rank", F.row_number().over(w.orderBy(
                  (F.col(votes) / (F.col("_k") * 2 + 1)).desc(), F.col(party).asc_nulls_last(), "_k"))))
    won = ranked.where(F.col("_rank") <= F.col("_left")).groupBy(*group, party).agg(F.count(F.lit(1)).alias("_won"))
    keys = [F.col(f"p.{c}").eqNullSafe(F.col(f"w.{c}")) for c in [*group, party]]
    same = keys[0]
    for key in keys[1:]:
        same = same & key
    return bounds.alias("p").join(won.alias("w"), same, "left").select(
        *[f"p.{c}" for c in parties.columns], (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias(out))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_tokens: int = 64, max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """Words that the mix takes from every document: doc_id, version, size, source, source_size, target, taken.

    The mix is as large as all documents together. Its equal blocks of
    ``block_tokens`` words go to the sources by Sainte-Laguë quotients of their
    targets, and each source's blocks in the same way to its shards, about as
    many as a shard has documents. In a shard the documents are shuffled by
    ``seed`` and repeated; its first blocks are taken, so at most one document
    of a shard is taken in part. A source at its cap may miss up to half a
    block in each shard. No document is taken more than
    ``max_repeats`` times. ``weights`` has source and weight; by default the
    sources weigh 1, 2 and 3 in turn. Nothing is taken of texts without words
    or of a source without a weight. A null source is a source. ``version`` is a hash of the text.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("text").alias("version")), "sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")),
                     "sources")
    weighed = sources.alias("s").join((weights or cyclic_weights(sources)).alias("w"),
                                      F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.*", F.coalesce("weight", F.lit(0)).alias("weight"))
    targets = capped_targets(weighed, max_repeats).withColumn("everything", F.lit(0)).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy("everything")) / block_tokens).cast("long"))
    quotas = stored(apportion(targets, ["everything"], "target", "blocks", "source", "source_blocks")
                    .withColumn("shards", F.ceil(F.sqrt("n_docs"))), "quotas")
    placed = sized.alias("d").join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))).select(
        "d.*", "source_size", "target", "source_blocks",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "version"), F.col("shards")).alias("shard"))
    shards = apportion(placed.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size")),
                       ["source"], "shard_size", "source_blocks", "shard", "shard_blocks")
    dealt = placed.alias("d").join(shards.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) &
                                   (F.col("d.shard") == F.col("s.shard"))).select("d.*", "shard_size", "shard_blocks")
    order = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id", "version"), "doc_id", "version")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wanted = F.least(F.col("shard_blocks") * block_tokens, F.col("shard_size") * max_repeats)
    taken = F.when(F.col("shard_size") > 0, F.expr("size * (wanted div nullif(shard_size, 0))") + F.greatest(
        F.lit(0), F.least(F.col("size"), F.expr("wanted % nullif(shard_size, 0)") - F.col("end") + F.col("size")))).otherwise(0)
    return dealt.withColumns({"end": end, "wanted": wanted}).select(
        "doc_id", "version", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, **options: int) -> DataFrame:
    """Documents of the mix with all their columns and ``taken``, the words to read of each.

    More words than a document has mean that it is read again from its start.
    Documents of which nothing is taken are left out; a column ``taken`` of the
    input is replaced. Rows that repeat a doc_id and its text are mixed one by
    one, and each gets the mean of its twins.
    """
    taken = mix_sources(docs, weights, **options).groupBy(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.round(F.avg("taken")).cast("long").alias("taken"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_version"))
    return rows.join(taken.where("taken > 0"), same).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "taken"], "taken")
