"""Chat logs without the snapshots that longer logs repeat, rendered as training text."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _prefix_hashes(turns: Column) -> Column:
    """Rolling 128-bit hash after each turn of a conversation."""
    @F.arrow_udf("array<binary>")
    def roll(conversations: pa.Array) -> pa.Array:
        out = []
        for digests in conversations.to_pylist():
            state, prefixes = b"", []
            for digest in digests:
                state = xxhash.xxh3_128_digest(state + digest.encode())
                prefixes.append(state)
            out.append(prefixes)
        return pa.array(out, pa.list_(pa.binary()))
    return roll(turns)


def _in_order(turn: Column) -> Column:
    """A conversation's turns by number, without exact repeats."""
    turns = F.sort_array(F.collect_list(turn))
    return F.filter(turns, lambda t, i: ~t.eqNullSafe(F.get(turns, i - 1)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: conv_id, n_turns, n_copies.

    A client that sends the whole history with each request leaves a log for
    every turn. Rolling hashes of roles and texts tell whether a whole
    conversation is the beginning of a longer one. Of equal conversations the
    smallest conv_id stays, and ``n_copies`` is their number. Hashes of shared
    beginnings, common first turns too, are made distinct before they are
    joined. Turns without a conv_id are left out.
    """
    digest = F.md5(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}))
    logged = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", digest.alias("digest")).alias("turn"))
    listed = logged.groupBy("conv_id").agg(_in_order(F.col("turn")).alias("turns"))
    hashed = listed.select("conv_id", F.size("turns").alias("n_turns"), _prefix_hashes(F.col("turns.digest")).alias("prefixes"))
    whole = hashed.groupBy(F.element_at("prefixes", -1).alias("hash")).agg(
        F.min("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"), F.count(F.lit(1)).alias("n_copies"))
    begun = hashed.select(F.explode(F.slice("prefixes", 1, F.col("n_turns") - 1)).alias("hash")).distinct()
    return whole.join(begun, "hash", "left_anti").drop("hash")


def chat_texts(turns: DataFrame) -> DataFrame:
    """Each maximal conversation as one text: conv_id, n_turns, n_copies, text.

    A turn is rendered as ``<|role|>``, a newline, its text and ``<|end|>``; a
    null role or text is empty. A ``<|`` within a role or text becomes ``<\\|``
    (and ``<\\|`` gains another backslash), so no text can pass for a turn. An
    empty table gives no rows; other columns are ignored.
    """
    kept = maximal_conversations(turns)
    said = turns.select("conv_id", F.struct("turn", "role", "text").alias("turn")).join(kept.select("conv_id"), "conv_id", "left_semi")
    plain = lambda part: F.regexp_replace(F.coalesce(part, F.lit("")), r"<(\\*)\|", r"<\\$1|")
    line = lambda t: F.concat(F.lit("<|"), plain(t["role"]), F.lit("|>\n"), plain(t["text"]), F.lit("<|end|>"))
    texts = said.groupBy("conv_id").agg(_in_order(F.col("turn")).alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", line), "\n").alias("text"))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", "text")
