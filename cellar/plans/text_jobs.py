"""Jobs over text input lines: buyer favourites and goods clicks.

The ``text_lines`` table holds lines of two inputs, keyed by source file:
favourites (``buyer<TAB>goods<TAB>time``) under ``/in/buyer_favorite/`` and
clicks (``goods<TAB>clicks``) under ``/in/goods_click/``. The jobs take lines
byte for byte: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import field, split_fields
from cellar.operators import keyed, usercode
from cellar.operators.approx import distinct_count_by_key
from cellar.session import read_table, scratch_dir
from cellar.sources.text import lines_under, read_kv_text, read_lines, write_kv_text

FAVOURITES = "/in/buyer_favorite/"
CLICKS = "/in/goods_click/"


def favourite_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_under(read_table(spark, data_dir, "text_lines"), FAVOURITES)


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_under(read_table(spark, data_dir, "text_lines"), CLICKS)


def _write_rejected(rejected: DataFrame, out: str) -> None:
    rejected.write.mode("errorifexists").parquet(out)


def file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files or folders, as input for the jobs that take lines."""
    return read_lines(spark, paths).withColumnRenamed("value", "line")


def buyer_favourite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite lines per buyer, from the ``text_lines`` table."""
    return count_favourites(favourite_lines(spark, data_dir), scratch_dir(spark, "buyer_favourite_counts"))


def count_favourites(lines: DataFrame, out: str) -> DataFrame:
    """Lines per buyer, keyed by each line's first TAB token.

    Lines without a token are set aside in ``rejected/``; the counts are
    written as ``key<TAB>n`` text in key byte order to ``counts/``, which must
    not exist yet. Returns the written counts.
    """
    spark = lines.sparkSession
    split = keyed.keyed_by_first_token(lines)
    _write_rejected(split.rejected, f"{out}/rejected")
    write_kv_text(keyed.count_by_key(split.good), f"{out}/counts", "key", "n")
    return (read_kv_text(spark, f"{out}/counts", "key", "n")
            .select("key", F.col("n").cast("bigint").alias("n")).orderBy("key"))


BUYER_FAVOURITE_COUNTS_SQL = r"""
SELECT regexp_extract(line, '[^\t]+') AS key, count(*) AS n
FROM text_lines
WHERE starts_with(src_file, '/in/buyer_favorite/') AND regexp_matches(line, '[^\t]')
GROUP BY 1
"""


def goods_click_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean of clicks per goods key, from the ``text_lines`` table."""
    return mean_clicks(click_lines(spark, data_dir), scratch_dir(spark, "goods_click_means"))


def mean_clicks(lines: DataFrame, out: str) -> DataFrame:
    """Integer mean of clicks per goods key, truncated toward zero.

    Invalid click lines are set aside in ``rejected/`` with their reason; the
    means are written as ``key<TAB>mean`` text in key byte order.
    """
    spark = lines.sparkSession
    split = keyed.keyed_int_values(lines)
    _write_rejected(split.rejected, f"{out}/rejected")
    write_kv_text(keyed.int_mean_by_key(split.good), f"{out}/means", "key", "mean")
    return (read_kv_text(spark, f"{out}/means", "key", "mean")
            .select("key", F.col("mean").cast("bigint").alias("mean")).orderBy("key"))


# Valid click lines: field 1 after splitting at TAB (trailing empty fields
# dropped) is a sign plus ASCII digits within the 32-bit range.
VALID_CLICKS_SQL = r"""
WITH split AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM text_lines WHERE starts_with(src_file, '/in/goods_click/')
)
SELECT f[1] AS key, CAST(f[2] AS BIGINT) AS value
FROM split
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
"""

GOODS_CLICK_MEANS_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL})
SELECT key, CAST(sum(value) AS BIGINT) // count(*) AS mean FROM v GROUP BY key
"""

SUM_BY_KEY_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL})
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM v GROUP BY key
"""

COLLECT_BY_KEY_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL})
SELECT key, list_sort(list(CAST(value AS INTEGER))) AS clicks FROM v GROUP BY key
"""


def distinct_favourite_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each goods key of the favourite lines once, from the ``text_lines`` table."""
    return distinct_goods(favourite_lines(spark, data_dir), scratch_dir(spark, "distinct_favourite_goods"))


def distinct_goods(lines: DataFrame, out: str) -> DataFrame:
    """Each distinct second field of the lines, written sorted as text.

    Lines with fewer than two fields are set aside in ``rejected/``.
    """
    spark = lines.sparkSession
    split = keyed.second_field(lines, out="goods")
    _write_rejected(split.rejected, f"{out}/rejected")
    write_kv_text(keyed.distinct_values(split.good, "goods"), f"{out}/goods", "goods")
    return read_kv_text(spark, f"{out}/goods", "goods", None).orderBy("goods")


DISTINCT_FAVOURITE_GOODS_SQL = r"""
WITH split AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM text_lines WHERE starts_with(src_file, '/in/buyer_favorite/')
)
SELECT DISTINCT f[2] AS goods FROM split WHERE len(f) >= 2
"""


def quarantine_click_lines(spark: SparkSession, data_dir: str,
                           max_bad_ratio: float = 0.05) -> DataFrame:
    """Split click lines into good and rejected ones under a bad-record budget.

    Fails with :class:`keyed.RejectBudgetExceeded` when more than
    ``max_bad_ratio`` of the lines are rejected; otherwise writes good lines to
    ``good/`` and rejected lines with their reason to ``rejected/`` and
    returns the rejected rows.
    """
    lines = click_lines(spark, data_dir).select("src_file", "line_no", "line")
    split = keyed.keyed_int_values(lines)
    flagged = split.good.select(F.lit(False).alias("bad")).unionByName(
        split.rejected.select(F.lit(True).alias("bad")))
    keyed.check_reject_budget(flagged, "bad", max_bad_ratio)
    out = scratch_dir(spark, "quarantine_click_lines")
    split.good.select("src_file", "line_no", "line").write.parquet(f"{out}/good")
    split.rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected").select("src_file", "line_no", "line", "reason")


QUARANTINE_CLICK_LINES_SQL = r"""
WITH split AS (
  SELECT src_file, line_no, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM text_lines WHERE starts_with(src_file, '/in/goods_click/')
), tagged AS (
  SELECT src_file, line_no, line,
    CASE WHEN len(f) < 2 OR (len(f) = 1 AND f[1] = '') THEN 'missing_field'
         WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'bad_integer'
         WHEN TRY_CAST(f[2] AS HUGEINT) IS NULL
           OR TRY_CAST(f[2] AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
    END AS reason
  FROM split
)
SELECT * FROM tagged WHERE reason IS NOT NULL
"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks per goods key over the valid click lines (the combine step)."""
    split = keyed.keyed_int_values(click_lines(spark, data_dir))
    return keyed.sum_by_key(split.good)


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All click values per goods key in one ascending list (the merge step)."""
    split = keyed.keyed_int_values(click_lines(spark, data_dir))
    return keyed.collect_by_key(split.good, out="clicks")


def partition_sorted(spark: SparkSession, data_dir: str, n_parts: int = 8) -> DataFrame:
    """Per-buyer favourite counts written as ``n_parts`` sorted text outputs.

    Each key lands in exactly one output file, keys sorted inside each file,
    like a job with ``n_parts`` reducers. Returns key, n and the output index.
    """
    out = scratch_dir(spark, "partition_sorted")
    split = keyed.keyed_by_first_token(favourite_lines(spark, data_dir))
    counts = keyed.partition_sorted(keyed.count_by_key(split.good), "key", n_parts)
    (counts.select(F.concat_ws("\t", "key", F.col("n").cast("string")).alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").text(out))
    back = read_kv_text(spark, out, "key", "n").withColumn("_file", F.input_file_name())
    return back.select(
        "key", F.col("n").cast("bigint").alias("n"),
        F.regexp_extract("_file", r"part-(\d+)", 1).cast("int").alias("part"))


def approx_distinct_goods_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct goods per buyer: exact below 100, an HLL estimate (2% standard error) above."""
    fields = favourite_lines(spark, data_dir).select(
        F.split(F.regexp_replace("line", "\t+\\z", ""), "\t", -1).alias("f"))
    pairs = fields.filter(F.size("f") >= 2).select(
        F.col("f")[0].alias("buyer"), F.col("f")[1].alias("goods"))
    return distinct_count_by_key(pairs, "buyer", "goods", "n_goods", exact_below=100, rsd=0.02)


def goods_interest_report(spark: SparkSession, favourites: str, clicks: str) -> DataFrame:
    """Saves, distinct buyers, click lines and clicks per goods, from two folders of text files.

    Invalid lines of either input are set aside in ``rejected/``. The report is
    written to ``report/`` as tab-separated text in goods order. Buyers are
    first counted once per goods, and both inputs meet in one sum per goods, so
    a popular one costs one row per task.
    """
    out = scratch_dir(spark, "goods_interest_report")
    saved = keyed.second_field(file_lines(spark, favourites), out="goods")
    clicked = keyed.keyed_int_values(file_lines(spark, clicks))
    _write_rejected(saved.rejected.select("src_file", "line", "reason").unionByName(
        clicked.rejected.select("src_file", "line", "reason")), f"{out}/rejected")
    saves = (saved.good.groupBy("goods", field(split_fields("line"), 0).alias("buyer")).agg(F.count(F.lit(1)).alias("saves"))
             .groupBy("goods").agg(F.sum("saves").alias("saves"), F.count(F.lit(1)).alias("buyers")))
    sums = clicked.good.groupBy(F.col("key").alias("goods")).agg(
        F.count(F.lit(1)).alias("click_lines"), F.sum(F.col("value").cast("bigint")).alias("clicks"))
    numbers = ["saves", "buyers", "click_lines", "clicks"]
    report = saves.unionByName(sums, allowMissingColumns=True).groupBy("goods").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numbers])
    write_kv_text(report.select("goods", F.concat_ws("\t", *numbers).alias("numbers")), f"{out}/report", "goods", "numbers")
    back = read_kv_text(spark, f"{out}/report", "goods", "numbers").withColumn("numbers", F.split("numbers", "\t"))
    return back.select("goods", *[F.col("numbers")[i].cast("bigint").alias(c) for i, c in enumerate(numbers)]).orderBy("goods")


# --- user-defined map and reduce -------------------------------------------

_WORD = re.compile(r"[^ \t\n\r\f]+")


def word_pairs(text):
    """User mapper: ``(word, 1)`` for every run of non-delimiter characters."""
    if text is None:
        return ()
    return ((w, 1) for w in _WORD.findall(text))


def sum_values(key, values):
    """User reducer and combiner: one ``(key, sum)`` pair."""
    return [(key, sum(values))]


def word_count_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word of ``documents.text`` with a user mapper.

    The mapper emits one pair per word; pairs are combined per Arrow batch
    and the final count is a built-in aggregate.
    """
    docs = read_table(spark, data_dir, "documents").select("text")
    pairs = usercode.flat_map(docs, word_pairs, "word string, one long", input_col="text",
                              combiner=sum_values)
    return pairs.groupBy("word").agg(F.sum("one").alias("n"))


def user_job_word_count(spark: SparkSession, data_dir: str, use_combiner: bool = True) -> DataFrame:
    """Token counts of all text lines as a whole user map, combine and reduce job."""
    lines = read_table(spark, data_dir, "text_lines").select("line")
    return usercode.map_reduce(
        lines, word_pairs, sum_values,
        pair_schema="token string, n long", out_schema="token string, n long",
        combiner=sum_values if use_combiner else None, input_col="line")


_INT = re.compile(r"[+-]?[0-9]+")


def click_pairs(line):
    """User mapper: ``(goods, clicks)`` for a valid click line, nothing otherwise."""
    fields = line.rstrip("\t").split("\t") if line else []
    if len(fields) < 2 or not _INT.fullmatch(fields[1]) or not fields[1].isascii():
        return ()
    digits = fields[1].lstrip("+-").lstrip("0")[:11]  # enough to tell that a number is too large
    value = int(digits or "0") * (-1 if fields[1].startswith("-") else 1)
    if not -2**31 <= value < 2**31:
        return ()
    return ((fields[0], value),)


def truncated_mean(key, values):
    """User reducer: exact sum over count, truncated toward zero."""
    total = count = 0
    for v in values:
        total += int(v)
        count += 1
    quotient = abs(total) // count
    return [(key, quotient if total >= 0 else -quotient)]


def user_reduce_click_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click mean job through user map and reduce functions."""
    lines = click_lines(spark, data_dir).select("line")
    return usercode.map_reduce(
        lines, click_pairs, truncated_mean,
        pair_schema="key string, value int", out_schema="key string, mean long",
        input_col="line")


class FavouriteFields:
    """User-written map code: one favourite line to its buyer, goods and time, or to the reason it is invalid."""

    def eval(self, line: str) -> Iterator[tuple]:
        fields = line.removesuffix("\r").split("\t")
        if len(fields) < 3 or not fields[0] or not fields[1]:
            yield None, None, None, "missing field"
        elif not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", fields[2]):
            yield None, None, None, "bad time"
        else:
            try:
                yield fields[0], fields[1], dt.datetime.fromisoformat(fields[2] + "+00:00"), None
            except ValueError:
                yield None, None, None, "no such time"


class Visits:
    """User-written reduce code: a buyer's favourites in time order to visits, holding one visit at a time."""

    def __init__(self):
        self.visit = None

    def eval(self, row) -> Iterator[tuple]:
        if self.visit and row["saved"] - self.visit[2] < dt.timedelta(hours=6):
            buyer, start, _, saves, first, _ = self.visit
            self.visit = (buyer, start, row["saved"], saves + 1, first, row["goods"])
            return
        if self.visit:
            yield self.visit
        self.visit = (row["buyer"], row["saved"], row["saved"], 1, row["goods"], row["goods"])

    def terminate(self) -> Iterator[tuple]:
        if self.visit:
            yield self.visit


def buyer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's favourites in visits: series of saves less than 6 hours apart.

    The map and reduce code above runs as table functions of one SQL
    statement. Invalid lines are set aside with their reason.
    """
    out = scratch_dir(spark, "buyer_visits")
    spark.udtf.register("favourite_fields", F.udtf(
        FavouriteFields, returnType="buyer string, goods string, saved timestamp, reason string"))
    spark.udtf.register("visits", F.udtf(
        Visits, returnType="buyer string, visit_start timestamp, visit_end timestamp, saves bigint, first_goods string, last_goods string"))
    lines = read_table(spark, data_dir, "text_lines").where(F.col("src_file").startswith(FAVOURITES)).dropDuplicates(["src_file", "line_no"])
    spark.sql("SELECT line, reason FROM {lines}, LATERAL favourite_fields(line) WHERE reason IS NOT NULL",
              lines=lines).write.parquet(f"{out}/rejected")
    return spark.sql("""
        SELECT v.* FROM visits(TABLE(SELECT buyer, goods, saved FROM {lines}, LATERAL favourite_fields(line) WHERE reason IS NULL)
                               PARTITION BY buyer ORDER BY (saved, goods)) v""", lines=lines)


BUYER_VISITS_SQL = r"""
WITH l AS (SELECT DISTINCT src_file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
           FROM text_lines WHERE starts_with(src_file, '/in/buyer_favorite/')),
v AS (SELECT f[1] AS buyer, f[2] AS goods, timezone('UTC', try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) AS t FROM l
      WHERE len(f) >= 3 AND f[1] <> '' AND f[2] <> ''
        AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS new FROM v WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY buyer ORDER BY t, goods)),
n AS (SELECT *, sum(new) OVER (PARTITION BY buyer ORDER BY t, goods ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT buyer, min(t) AS visit_start, max(t) AS visit_end, count(*) AS saves,
       arg_min(goods, (t, goods)) AS first_goods, arg_max(goods, (t, goods)) AS last_goods
FROM n GROUP BY buyer, visit
"""


def related_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each goods the ten others whose buyers overlap most with its own."""
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), "\t")
    saved = favourite_lines(spark, data_dir).select(F.get(fields, 0).alias("buyer"), F.get(fields, 1).alias("goods"))
    return keyed.related_items(saved.where("buyer != '' and goods != ''"), "buyer", "goods")


RELATED_GOODS_SQL = r"""
WITH l AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM text_lines
           WHERE starts_with(src_file, '/in/buyer_favorite/')),
s AS (SELECT DISTINCT f[1] AS buyer, f[2] AS goods FROM l WHERE f[1] <> '' AND f[2] <> ''),
n AS (SELECT goods, count(*) AS n FROM s GROUP BY goods),
c AS (SELECT a.goods, b.goods AS related, count(*) AS common FROM s a JOIN s b ON a.buyer = b.buyer AND a.goods <> b.goods
      GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT c.*, common / (x.n + y.n - common) AS similarity FROM c JOIN n x USING (goods) JOIN n y ON y.goods = related)
SELECT goods, CAST(row_number() OVER (PARTITION BY goods ORDER BY similarity DESC, related) AS INTEGER) AS place,
       related, common, similarity
FROM r QUALIFY place <= 10
"""
