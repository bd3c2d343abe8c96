"""Token counts of every prefix of a text, by dynamic programming over a byte-level BPE vocabulary.

The last token of a prefix and the one before it must be a pair that merging
leaves apart. That settles the last token of each prefix from those of shorter
prefixes, so one pass over a text counts the tokens of all its prefixes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellar.llm.common import as_bytes

#: No letter, number or white space is assigned from this code point on.
LAST_ASSIGNED = 0x40000
#: Characters of a long text that are split at once, and units remembered by a worker.
BLOCK, MEMORY = 1 << 20, 1 << 19


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranges(member: np.ndarray) -> str:
    """Code points whose flag is set, as the inside of a character class."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], member.astype(np.int8), [0]])))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


def character_classes(split: Callable[[str], list]) -> tuple[str, str, str]:
    """Letters, numbers and white space as ``split``, the tokenizer's own splitter, tells them apart.

    Libraries follow different versions of Unicode, so their classes differ.
    """
    cut = np.ones((3, LAST_ASSIGNED), dtype=bool)  # whether a letter, a number or a mark is parted from each character
    for at in range(0, LAST_ASSIGNED, 256):
        some = [c for c in range(at, at + 256) if not 0xD800 <= c < 0xE000]
        block = "".join(map(chr, some))
        alike = [len(split(first + block)) == 1 for first in "a1!"]
        if any(alike):
            cut[alike.index(True), some] = False
        elif some:
            starts = np.zeros(7 * len(some), dtype=bool)
            starts[[start for _, (start, _) in split("".join(f"a{c}1{c}!{c}\n" for c in block))]] = True
            cut[:, some] = starts.reshape(-1, 7)[:, 1:6:2].T
    space = cut.all(axis=0)
    space[0xD800:0xE000] = False
    return _ranges(~cut[0]), _ranges(~cut[1]), _ranges(space)


class _Remembered(dict):
    """Results of ``work`` for short units, up to a bounded number of them."""

    def __init__(self, work: Callable[[str], bytes]):
        super().__init__()
        self.work = work

    def __missing__(self, unit: str) -> bytes:
        steps = self.work(unit)
        if len(unit) <= 64:
            if len(self) >= MEMORY:
                self.clear()
            self[unit] = steps
        return steps


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


class PrefixCounter:
    """Counts the tokens of all prefixes of a text.

    ``merges`` are the pairs of the vocabulary in order of rank, ``special``
    the strings that are one token each, ``classes`` the character classes
    for splitting a text into words.
    """

    def __init__(self, merges: list[tuple[str, str]], special: list[str], classes: tuple[str, str, str]):
        code = _byte_names()
        as_token = lambda name: bytes(code[c] for c in name)
        self.ranks = {(as_token(a), as_token(b)): rank for rank, (a, b) in enumerate(merges)}
        #: Rank and parts of the merge that makes a token; single bytes are there from the start.
        self.made = {bytes([b]): (-1, b"", b"") for b in range(256)} | {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        if max(map(len, self.made)) > 128:
            raise ValueError("tokens of more than 128 bytes are not supported")
        letter, number, space = classes
        word = f"[{letter}]+|[{number}]+|[^{letter}{number}{space}]+"
        short = "'(?:s|t|re|ve|m|ll|d)"
        self.unit = re.compile(f"{short}| ?(?:{word})|[{space}]{{2,}}(?:(?<= )(?:{word})|(?<! )(?:{short}|{word}))?|[{space}]")
        self.blank = re.compile(f"[{space}]*")
        self.gap = re.compile(f"[^{space}](?=[{space}])")
        self.special = re.compile("|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) or "(?!)")
        self.known = _Remembered(self._unit_steps)

    def steps(self, text: str) -> bytes:
        """Change of the token count with each character, one signed byte each; their sum is the text's count."""
        out, start = [], 0
        for found in self.special.finditer(text):
            out.append(self._plain_steps(text[start:found.end() - 1]))
            before = _total(self._plain_steps(text[start:found.start()]))
            out.append(np.int8(before + 1 - _total(out[-1])).tobytes())
            start = found.end()
        out.append(self._plain_steps(text[start:]))
        return b"".join(out)

    def _plain_steps(self, text: str) -> bytes:
        return b"".join(step for block in self._blocks(text) for step in map(self.known.__getitem__, self.unit.findall(block)))

    def _blocks(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > BLOCK and (gap := self.gap.search(text, start + BLOCK)):
            yield text[start:gap.end()]
            start = gap.end()
        yield text[start:]

    def _unit_steps(self, unit: str) -> bytes:
        """Steps of a word, or of several blanks and the word behind them.

        A prefix that ends in blanks has them in one piece, although the
        last one goes to the next word or stands alone once a word follows.
        """
        blanks = self.blank.match(unit).end()
        if blanks < 2:
            counts = self._word_counts(unit)
        else:
            counts = self._word_counts(unit[:blanks])
            if blanks < len(unit):
                before, last, word = counts[blanks - 1], unit[blanks - 1], unit[blanks:]
                if last == " ":
                    counts += [before + n for n in self._word_counts(last + word)[2:]]
                else:
                    before += self._word_counts(last)[-1]
                    counts += [before + n for n in self._word_counts(word)[1:]]
        return bytes((b - a) & 255 for a, b in zip(counts, counts[1:]))

    def _word_counts(self, word: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... characters of a word."""
        data = word.encode()
        made, count, last = self.made, [0], [b""]
        for end in range(1, len(data) + 1):
            start = end - 1
            while (token := data[start:end]) not in made or start and not self._apart(last[start], token):
                start -= 1
            count.append(count[start] + 1)
            last.append(token)
        if len(data) > len(word):
            count = [n for n, byte in zip(count, data + b"a") if byte & 0xC0 != 0x80]
        if word in ("'re", "'ve", "'ll"):
            count[2] = 2  # without its last letter it is no ending, but two words
        return count

    def _apart(self, a: bytes, b: bytes) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side.

        Undoes the merges on both sides, the latest first. A merge across the
        border would have come before them if it ranks before the one undone.
        """
        limit = len(self.ranks)
        while self.ranks.get((a, b), limit) >= limit:
            (rank_a, _, right), (rank_b, left, _) = self.made[a], self.made[b]
            if rank_a > rank_b:
                limit, a = rank_a, right
            elif rank_b >= 0:
                limit, b = rank_b + 1, left
            else:
                return True
        return False


@lru_cache(2)
def _counter(vocabulary: str, classes: tuple[str, str, str]) -> PrefixCounter:
    model = json.loads(vocabulary)
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return PrefixCounter(pairs, model["special"], classes)


def prefix_counts(text: Column, tokenizer: str) -> Column:
    """Struct of a text's token count and the steps that give the count of each of its prefixes.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the JSON format
    of the tokenizers library. It is read here once and sent along with the
    tasks. ``n_tokens`` is what that library counts for the whole text without
    tokens added around it. ``steps`` holds one signed byte per character, the
    change of the count, for ``tokens_within`` and ``characters_within``. A
    null text counts as empty: no tokens, no steps.
    """
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
    if (spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]
            or model["type"] != "BPE" or model.get("ignore_merges") or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        raise ValueError(f"{tokenizer} is no plain byte-level BPE vocabulary")
    vocabulary = json.dumps({"merges": model["merges"], "special": [t["content"] for t in spec["added_tokens"]]})
    classes = character_classes(Tokenizer.from_file(tokenizer).pre_tokenizer.pre_tokenize_str)

    @F.arrow_udf("struct<n_tokens: long, steps: binary>")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary, classes)
        steps = [counter.steps(text.decode("utf-8", "replace")) for text in as_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array(map(_total, steps), pa.int64()), pa.array(steps, pa.binary())],
                                          ["n_tokens", "steps"])
    return count(text)


def tokens_within(steps: Column, characters: Column) -> Column:
    """Tokens of a text cut after some characters, from its stored steps; null steps or characters give null."""
    @F.arrow_udf("long")
    def count(all_steps: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([None if step is None or end is None else _total(step[:max(0, end)])
                         for step, end in zip(all_steps.to_pylist(), ends.to_pylist())], pa.int64())
    return count(steps, characters)


def characters_within(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens, from a text's stored steps.

    A longer prefix can take fewer tokens than a shorter one, so the last that
    fits is returned. Nulls and negative budgets give null.
    """
    @F.arrow_udf("long")
    def cut(all_steps: pa.Array, budgets: pa.Array) -> pa.Array:
        return pa.array([None if step is None or most is None or most < 0 else
                         int(np.flatnonzero(np.append(0, np.frombuffer(step, np.int8).cumsum(dtype=np.int64)) <= most)[-1])
                         for step, most in zip(all_steps.to_pylist(), budgets.to_pylist())], pa.int64())
    return cut(steps, budget)
