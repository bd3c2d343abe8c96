"""Jobs and pipeline stages over small stored tables, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cellar.llm import jobs, ngram_scoring

BOILER = "All rights reserved by the people of this place"
PASSAGE = "which of these seven rivers runs north through two old towns before it meets the sea"
SPACE = " \t\n\v\f\r"


def _texts() -> dict[int, str | None]:
    """Made-up texts: shared lines, exact and near copies, benchmark passages, abuse, odd spaces, nulls."""
    rng = np.random.default_rng(11)
    say = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 2000, n))
    texts = {i: say(60) for i in range(1, 200)}
    for i in range(1, 13):
        texts[i] += f"\n\t{BOILER.upper() if i % 2 else BOILER} \r\nlast {i}"
    texts[20] = texts[21] = texts[22]
    texts[31] = texts[30] + " w1"
    texts[40] += " " + PASSAGE.replace(" ", ", ").title()
    for i in range(100, 160):
        texts[i] += " vile rotten foul scum" * 3
    return texts | {200: None, 201: "", 202: " \n\n\x0b", 203: "\u2003É é\x1fİ", 204: "one", 205: "ONE"}


TEXTS = _texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"s{i % 3}" if i % 10 else None, len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(path + "/documents.parquet")
    labels = [(i, 1, int(100 <= i < 160)) for i in range(50, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    spark.createDataFrame([(9, PASSAGE), (10, PASSAGE + " again"), (11, None), (12, "é")], "item_id long, text string").write.parquet(path + "/benchmark.parquet")
    return path


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_line_digests(spark, folder):
    keys = {i: [lower(line).strip(SPACE) for line in (t or "").split("\n")] for i, t in TEXTS.items()}
    docs_with = Counter(key for found in keys.values() for key in set(found) if key)
    assert docs_with[BOILER.lower()] == 12
    for r in jobs.common_line_digests(spark, folder).collect():
        kept = [line for line, key in zip((TEXTS[r.doc_id] or "").split("\n"), keys[r.doc_id]) if docs_with[key] < 10]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(keys[r.doc_id]), len(keys[r.doc_id]) - len(kept), sha("\n".join(kept)))


def test_simhash_fingerprints_and_groups(spark, folder):
    prints = {}
    for i, text in TEXTS.items():
        words = split(text)
        runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in range(5):
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.simhash_groups(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert label[22] == 20 and label[202] == 200 and label[205] == 204


def test_benchmark_overlap_digests(spark, folder):
    got = {r.doc_id: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    n = len(PASSAGE.split())
    assert (got[40].n_hit, got[40].n_items, got[40].items_sha256, got[40].contaminated) == (n, 2, sha("10,9"), True)
    assert (got[203].n_words, got[203].n_hit, got[203].items_sha256) == (3, 1, sha("12"))
    assert all(r.n_hit == 0 and r.items_sha256 == sha("") for i, r in got.items() if i not in (40, 203))


def test_language_model_scores(spark, folder, monkeypatch):
    mix = (0.5, 0.4, 0.1)
    monkeypatch.setattr(ngram_scoring, "_fit_weights", lambda cells: np.tile(mix, (ngram_scoring.LEVELS, 1)))
    tokens = {i: [*split(t), None] for i, t in TEXTS.items()}
    train = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    one, two = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(["start", *t], t))
    before = Counter({**{(w,): c for w, c in one.items()}, "start": len(train)})
    n, v = sum(one.values()), len(one)
    for r in jobs.language_model_scores(spark, folder).collect():
        score, context = 0.0, "start"
        for word in tokens[r.doc_id]:
            pair = two[("start" if context == "start" else context[0], word)]
            score += math.log10(mix[0] * pair / max(1, before[context]) + mix[1] * one[word] / n + mix[2] / (v + 1))
            context = (word,)
        base = sum(math.log10((one[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[r.doc_id])
        assert (r.score, r.base_score) == (pytest.approx(score), pytest.approx(base))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(one[w] > 0 for w in tokens[r.doc_id]), n)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)


def test_toxicity_and_quality_have_a_row_for_each_document(spark, folder):
    toxic = {r.doc_id: r for r in jobs.toxicity_scores(spark, folder).collect()}
    assert {i for i, r in toxic.items() if r.predicted} == set(range(100, 160)) and len(toxic) == len(TEXTS)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in toxic.items())
    assert {r.doc_id for r in jobs.quality_scores(spark, folder).collect() if 0 <= r.score <= 1} == set(TEXTS)


def test_each_stage_of_the_pipeline(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns[:5] == docs.columns
        after[name] = {r.doc_id: r for r in found.collect()}
    everything = set(TEXTS)
    assert set(after["toxicity"]) == everything - set(range(100, 160))
    lines = after["line dedup"]
    assert set(lines) == everything and [i for i, r in lines.items() if BOILER.lower() in lower(r.text)] == [1]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines.values()) and lines[5].text == TEXTS[5].split("\n")[0] + "\nlast 5"
    copies = after["simhash near-dedup"]
    assert {20, 21, 22} & set(copies) == {20} and {200, 201, 202} & set(copies) == {200} and set(range(50, 200)) <= set(copies)
    assert set(after["benchmark decontamination"]) == everything - {40, 203}
    assert set(after["source mix"]) <= everything and sum(r.taken for r in after["source mix"].values()) > 0


def test_whole_pipeline(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).where(F.col("taken") > 0).collect()}
    assert kept and not kept & ({21, 22, 40, 203} | set(range(100, 160)))
