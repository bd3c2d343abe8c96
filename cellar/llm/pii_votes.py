"""Personal data and secrets: exact patterns, and tokens on which weak labelers vote."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, str]

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: from each @, the name's characters to its left and the host to its right."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        at += 1
        if host:
            done = at = host.end()
            yield start, done, "email"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Email and IP addresses, card numbers and international phone numbers, by start and kind."""
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


#: A run of letters, digits and a few signs with both a letter and a digit, that may be a password or key.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+")
#: Beginnings of keys that well-known services issue.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk-", "sk_live_", "AIza", "eyJ")
#: Words that announce a secret.
SECRET_CONTEXT = re.compile(r"(?:password|passwd|pwd|token|secret|api[_ -]?key|access[_ -]?key|credential|bearer)\W{0,5}$", re.I)
LICENSE_CONTEXT = re.compile(r"(?:version|license|copyright|isbn|page|figure|http\S*)\W{0,3}$", re.I)
HEX = re.compile(r"[0-9a-f]{16,}|[0-9A-F]{16,}")


def _mixing(token: str) -> float:
    """Share of neighbouring characters of which exactly one is a digit."""
    return sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) / (len(token) - 1)


def votes(text: str, start: int, end: int) -> list[int]:
    """Five labelers on one token: 1 for a secret, -1 against, 0 for no opinion."""
    token, before = text[start:end], text[max(0, start - 24):start]
    pattern = 1 if HEX.fullmatch(token) else -1 if len(token) < 12 else 0
    gazetteer = 1 if token.startswith(KEY_PREFIXES) else 0
    context = 1 if SECRET_CONTEXT.search(before) else -1 if LICENSE_CONTEXT.search(before) else 0
    mixed = 1 if _mixing(token) > 0.25 else -1 if _mixing(token) < 0.15 else 0
    word_like = -1 if re.search(r"[a-z]{6}|[A-Z][a-z]{4}", token) else 1 if len(token) >= 16 else 0
    return [pattern, gazetteer, context, mixed, word_like]


def features(text: str, start: int, end: int) -> list[float]:
    """What the span classifier sees of a token: its form, and whether a secret is announced."""
    token = text[start:end]
    digits = sum(map(str.isdigit, token)) / len(token)
    return [1.0, min(len(token), 64) / 16, digits, _mixing(token), len(set(token)) / len(token),
            float(token.startswith(KEY_PREFIXES)), float(bool(SECRET_CONTEXT.search(text[max(0, start - 24):start])))]


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Tokens that labelers vote on; none that reaches into a longer span found exactly."""
    i = 0
    for m in CANDIDATE.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end() or m.start() <= taken[i][0] and taken[i][1] <= m.end():
            yield m.span()


@dataclass(frozen=True)
class SecretModel:
    """Weights of the span classifier over ``features``."""

    weights: tuple[float, ...]


def _reliabilities(patterns: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that each vote pattern marks a secret, by expectation-maximisation over all patterns.

    Each labeler has a chance of every vote for secrets and for other tokens.
    They start from the majority and take one more vote of each kind that
    favours labelers which are right more often than not.
    """
    chance = 1 / (1 + np.exp(-1.5 * patterns.sum(axis=1)))
    ballots = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        odds = np.log((n @ chance + 1) / (n @ (1 - chance) + 1))
        yes, no = (np.einsum("p,plv->lv", n * c, ballots) + np.array(prior)
                   for c, prior in ((chance, (0.5, 1, 2)), (1 - chance, (2, 1, 0.5))))
        logs = np.log(yes / yes.sum(axis=1, keepdims=True)) - np.log(no / no.sum(axis=1, keepdims=True))
        chance = 1 / (1 + np.exp(-np.clip(odds + np.einsum("plv,lv->p", ballots, logs), -30, 30)))
    return chance


def fit(docs: DataFrame) -> SecretModel:
    """Learn from all documents, without labels, which tokens are secrets.

    The labelers' votes are counted over the whole corpus, together with the
    tokens' features rounded to a tenth. Expectation-maximisation turns vote
    patterns into chances, and a logistic span classifier learns these from
    the features. Without candidates nothing counts as a secret.
    """
    @F.arrow_udf("array<struct<votes: array<int>, features: array<double>>>")
    def ballots(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            text = text or ""
            spans = list(candidates(text, exact_spans(text))) if CANDIDATE.search(text) else []
            out.append([{"votes": votes(text, a, b), "features": [round(x, 1) for x in features(text, a, b)]} for a, b in spans])
        return pa.array(out, pa.list_(pa.struct([("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.float64()))])))

    seen = stored(docs.select(F.explode(ballots("text")).alias("b")).groupBy("b.votes", "b.features").agg(
        F.count(F.lit(1)).alias("n")), "ballots")
    patterns = seen.groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    if not patterns:
        return SecretModel((-10.0, 0, 0, 0, 0, 0, 0))
    chance = _reliabilities(np.array([p.votes for p in patterns]), np.array([float(p.n) for p in patterns]))
    soft = docs.sparkSession.createDataFrame([(p.votes, float(c)) for p, c in zip(patterns, chance)], "votes array<int>, chance double")
    points = seen.join(F.broadcast(soft), "votes").groupBy("features").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("chance")) / F.sum("n")).alias("chance")).toPandas()
    return SecretModel(_logistic(np.stack(points["features"].to_numpy()), points["chance"].to_numpy(), points["n"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x.T * (n * p * (1 - p))) @ x + ridge * np.eye(len(beta))
        beta = beta + np.clip(np.linalg.solve(hessian, x.T @ (n * (y - p)) - ridge * beta), -2, 2)
    return tuple(map(float, beta))


def personal_data(text: Column, model: SecretModel) -> Column:
    """Array of exact spans and array of all spans of a text column.

    A span has start and end, in code points and end exclusive, and kind. The
    model adds spans of kind ``secret`` and never removes an exact one. Null
    and empty texts have none.
    """
    kind = "array<struct<start: long, end: long, kind: string>>"

    @F.arrow_udf(f"struct<exact: {kind}, every: {kind}>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        rows = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        for text in texts.to_pylist():
            text = text or ""
            exact = exact_spans(text)
            secrets = [(a, b, "secret") for a, b in candidates(text, exact) if np.dot(features(text, a, b), model.weights) > 0]
            out.append({"exact": rows(exact), "every": rows(sorted(exact + secrets, key=_order))})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        return pa.array(out, pa.struct([("exact", span), ("every", span)]))
    return find(text)


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
