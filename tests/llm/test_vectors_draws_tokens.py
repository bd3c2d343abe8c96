"""Clustering, importance draws and token counts against plain Python over small odd tables."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellar.llm import bit_plane_clusters, importance_draw, jobs, token_counts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def clusters_by_hand(vectors, k, rounds, scale):
    rows = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(rows, key=lambda r: sha(f"1:{r[0]}"))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    place = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        near = [place(v) for _, v in rows]
        for c in set(near):
            mine = [v for (_, v), n in zip(rows, near) if n == c]
            centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    near = [(i, place(v), far(v, centroids[place(v)])) for i, v in rows]
    inertia = Counter()
    for _, c, d in near:
        inertia[c] += d
    return sorted((i, c, d, inertia[c], inertia.total(), centroids[c]) for i, c, d in near)


@pytest.mark.parametrize("spread, kind", [(1.0, "float"), (300.0, "double")])
def test_clusters_match_plain_distances(spark, spread, kind):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-64, 65) / 64 * spread for _ in range(64)]) for i in range(60)]
    rows += [(100 + i, rows[i % 3][1]) for i in range(9)] + [(200, None), (201, [0.0] * 63), (202, [float("nan")] * 64),
                                                             (203, [None] + [0.5] * 63), (204, [float("inf")] * 64), (205, [])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], f"vec_id long, embedding array<{kind}>, cluster string")
    got = bit_plane_clusters.cluster_vectors(table.repartition(4), k=5).collect()
    assert sorted(map(tuple, got)) == clusters_by_hand(rows, 5, 3, 64)


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_plane_clusters.cluster_vectors(none).collect() == []
    two = spark.createDataFrame([(1, [1.0] * 64), (None, [2.0] * 64), (3, [3e30] * 64)], "vec_id long, embedding array<float>")
    got = bit_plane_clusters.cluster_vectors(two).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in got} == {(1, 0, 0), (None, 0, 0)}


def draw_by_hand(docs, target, percent, min_words, run, buckets):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if run == 2 else [])
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    corpus, wanted = (Counter(bucket(f) for t in texts for f in features(t)[1]) for texts in ([t for _, t in docs], target))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets)
                                                / ((corpus[b] + 1) * (wanted.total() + buckets))))
    rows = []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(sha(f"2024:{'' if i is None else i}")[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words)])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    ranks = {id(r): n for n, r in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize("run", [1, 2])
def test_draw_matches_plain_counts(spark, run):
    rng = random.Random(4)
    words = ["the", "The", "of", "naïve", "ÉTÉ", "x1", "rare\x00mark", "don't", "日本"] + [f"w{i}" for i in range(40)]
    docs = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.randrange(0, 30)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, " .,- "), (None, "the of the of"), (7, docs[7][1]), (503, "the of x1 " * 5000)]
    target = [" ".join(rng.choices(words[:12], k=20)) for _ in range(10)] + [None]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_draw.draw_like_target(table, wanted, percent=40, min_words=3, run=run, buckets=500)
    assert sorted(((r.row.doc_id, *r[1:]) for r in got.collect()), key=repr) == draw_by_hand(docs, target, 40, 3, run, 500)


def test_draw_from_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance_draw.draw_like_target(docs, docs).collect() == []
    short = spark.createDataFrame([(1, "too short")], "doc_id long, text string")
    assert importance_draw.draw_like_target(short, docs).select("rank").collect() == [(None,)]


def test_long_texts_split_alike_in_blocks(monkeypatch):
    text = b"One two,three " * 200
    whole = [w for words in importance_draw.word_lists(text) for w in words]
    monkeypatch.setattr(importance_draw, "BLOCK", 7)
    assert [w for words in importance_draw.word_lists(text) for w in words] == whole == [b"one", b"two", b"three"] * 200


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_has_the_librarys_count(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer
    library, rng = Tokenizer.from_file(tokenizer), random.Random(5)
    count = lambda text: len(library.encode(text, add_special_tokens=False))
    parts = [" ", "  ", "\n", "\t", "　", "\xa0", "\x1c", "a", "The", "'re", "'s", "'ve", "'", "!", "--", "1", "23", "é", "é",
             "日本", "<|endoftext|>", "<|endof", "\U0001F600", " hello", "ing", "՘", "l", "-" * 30, " " * 20]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)] + [None, "", "word " * 3000 + "x" * 3000]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").repartition(3)
    monkeypatch.setattr(token_counts, "BLOCK", 1000)
    found = table.select("*", token_counts.prefix_counts(F.col("text"), tokenizer).alias("t")).cache()
    for row in found.where("doc_id < 302").collect():
        text, total = row.text or "", 0
        assert len(row.t.steps) == len(text)
        for end, step in enumerate(row.t.steps, 1):
            total += step - 256 if step > 127 else step
            assert total == count(text[:end]), text[:end]
        assert row.t.n_tokens == total
    assert found.where("doc_id = 302").first().t.n_tokens == count(texts[-1])
    cut = found.where("length(text) > 5").select("text", token_counts.tokens_within(F.col("t.steps"), F.lit(5)).alias("five"),
                                                 token_counts.characters_within(F.col("t.steps"), F.lit(4)).alias("fits"))
    for text, five, fits in cut.collect():
        assert five == count(text[:5]) and count(text[:fits]) <= 4
        assert all(count(text[:end]) > 4 for end in range(fits + 1, min(len(text), fits + 40)))


def test_character_classes_cover_all_of_unicode(tokenizer):
    from tokenizers import Tokenizer
    split = Tokenizer.from_file(tokenizer).pre_tokenizer.pre_tokenize_str
    assert all(len(split("!" + "".join(map(chr, range(at, at + 4096))))) == 1
               for at in range(token_counts.LAST_ASSIGNED, 0x110000, 4096))


def test_jobs_have_a_row_for_each_input_row(spark, data_root, tokenizer):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").count()
    tokens = jobs.document_tokens(spark, folder, tokenizer, limit=10)
    assert tokens.count() == rows and tokens.where("over_limit != (n_tokens > 10) or n_tokens > n_bytes").count() == 0
    drawn = jobs.documents_like_benchmark(spark, folder)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == rows
    cluster = jobs.vector_clusters(spark, folder).first()
    assert cluster is None or re.fullmatch("[0-9a-f]{64}", cluster.centroid_sha256)
