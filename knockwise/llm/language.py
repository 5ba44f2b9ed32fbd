"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its letter sequences, two to four
characters long with word boundaries, hashed to a fixed number of buckets.  A
linear softmax over that average gives the language.  Embeddings and softmax
are trained by stochastic gradient descent on a bounded sample of labelled
documents and short passages of them.

Since averaging and softmax weights are both linear, a model of few languages
folds into one table of scores per bucket and language; one of many keeps the
two apart, so that its size hardly grows with them.  Subwords that training never saw
score zero, so text in an unknown language gets a flat distribution.  A
temperature fitted on documents that training left out turns scores into
probabilities, and a text is rejected if its best one is below one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.llm.common import save

BUCKET_BITS = 17
UNKNOWN = "und"
_LONGEST = 4
_CHARS_AT_ONCE = 1 << 18
_SCORES_AT_ONCE = 1 << 22
_PASSAGE_WORDS = (1, 2, 4, 8)
_letters: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """Code point to itself for letters and marks within words, else 0."""
    global _letters
    if _letters is None:
        codes = np.arange(0x110000, dtype=np.uint32)
        _letters = codes * np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of a text, a stretch at a time."""
    text = (text or "").lower()
    longest = _LONGEST
    for at in range(0, len(text), _CHARS_AT_ONCE):
        # A stretch starts a few characters early; subwords that end there
        # belong to the stretch before.
        early = min(at, longest - 1)
        raw = text[at - early : at + _CHARS_AT_ONCE].encode("utf-32-le", "surrogatepass")
        codes = _letter_codes()[np.frombuffer(raw, np.uint32)]
        codes = np.concatenate([np.zeros(longest - 1 - early, np.uint32), codes])
        if at + _CHARS_AT_ONCE >= len(text):
            codes = np.append(codes, np.uint32(0))
        # All subwords end at or after character ``longest`` - 1; the hash of
        # a longer one goes on from that of the shorter one before it.
        n, found = len(codes) - longest + 1, []
        hashed = codes[longest - 1 :] * np.uint32(0x9E3779B1)
        within = np.ones(n, bool)
        for size in range(2, longest + 1):
            first = codes[longest - size : longest - size + n]
            hashed = (hashed ^ (hashed >> np.uint32(15)) ^ first) * np.uint32(0x9E3779B1)
            if size == 2:
                found.append(hashed[(first | codes[longest - 1 :]) != 0])
            else:
                within &= codes[longest - size + 1 : longest - size + 1 + n] != 0
                found.append(hashed[within])
        yield np.concatenate(found) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, a row of numbers by subword bucket, and the scores that each number gives them."""

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    temperature: float
    least: float = 0.5

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is accepted."""
        total, n = np.zeros(self.table.shape[1]), 0
        if self.languages:
            for ids in subwords(text):
                total += np.ones(len(ids), np.float32) @ self.table.take(ids, axis=0, mode="clip")
                n += len(ids)
        if not n:
            return UNKNOWN, 0.0, False
        chances = _softmax((total / n @ self.weights)[None] * self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Subword counts of each text and of short passages from it."""
    for batch in batches:
        rows = []
        for text, lang, order in zip(batch["text"], batch["lang"], batch["order"]):
            words = text.split()
            passages = [text]
            for i, n in enumerate(_PASSAGE_WORDS):
                start = (order >> (8 * i)) % max(1, len(words) - n + 1)
                passages.append(" ".join(words[start : start + n]))
            for passage in passages:
                ids = [np.unique(x, return_counts=True) for x in subwords(passage)]
                if not ids or not sum(len(x) for x, _ in ids):
                    continue
                merged, at = np.unique(np.concatenate([x for x, _ in ids]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in ids]))
                rows.append((lang, order, merged.astype(np.int32), (counts / counts.sum()).astype(np.float32)))
        yield pd.DataFrame(rows, columns=["lang", "order", "ids", "shares"])


def train(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
    sample_texts: int = 80_000,
    dims: int = 16,
    epochs: int = 6,
    rate: float = 1.0,
) -> LanguageModel:
    """Fit a model on about ``per_language`` different texts of every language.

    If that makes more than ``sample_texts``, each language gets fewer, but at least one.
    The sample is the texts whose hashes are below the share this takes.  Rows without a
    language or letters are ignored; without any others the model knows no
    language and answers ``und``.
    """
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")
    rows = labelled.where(text.rlike(r"\p{L}") & lang.isNotNull()).select(
        text.alias("text"), lang.alias("lang"), F.pmod(F.xxhash64(text), F.lit(1 << 52)).alias("order")
    )
    # Copies of a text count once, as they do in the sample.
    texts = rows.select("lang", "order").distinct()
    sizes = save(texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.min("order").alias("first")))
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())
    if not languages:
        return _knows_nothing()
    share = min(per_language, sample_texts / len(languages)) / F.col("texts")
    last = F.greatest("first", (F.least(share, F.lit(1.0)) * (1 << 52)).cast("long"))
    found = (
        rows.join(F.broadcast(sizes.select("lang", last.alias("last"))), "lang")
        .where("order <= last")
        .select("text", "lang", "order")
        .dropDuplicates(["lang", "order"])
        .mapInPandas(_samples, "lang string, order long, ids array<int>, shares array<float>")
        .toPandas()
        .sort_values(["order", "lang"], kind="stable", ignore_index=True)
    )
    if not len(found):
        return _knows_nothing()
    target = np.searchsorted(languages, found["lang"])
    # The first text of a language is never left out, so each one is learned.
    first = found.groupby("lang")["order"].transform("min")
    held = ((found["order"] % 5 == 0) & (found["order"] != first)).to_numpy()
    table, weights = _descend(found, target, np.flatnonzero(~held), len(languages), dims, epochs, rate)
    check = np.flatnonzero(held) if held.any() else np.arange(len(found))
    hidden = np.array([found["shares"][i] @ table[found["ids"][i]] for i in check])
    return LanguageModel(languages, table, weights, _temperature(hidden, weights, target[check]))


def _knows_nothing() -> LanguageModel:
    return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32), 1.0)


def _descend(found, target, rows, n_languages, dims, epochs, rate) -> tuple[np.ndarray, np.ndarray]:
    known = np.unique(np.concatenate([found["ids"][i] for i in rows]))
    ids = {i: np.searchsorted(known, found["ids"][i]) for i in rows}
    shares = {i: np.asarray(found["shares"][i], np.float32) for i in rows}
    random = np.random.default_rng(0)
    embeddings = random.uniform(-1 / dims, 1 / dims, (len(known), dims)).astype(np.float32)
    weights = np.zeros((dims, n_languages), np.float32)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(rows):
            pace = np.float32(rate * (1 - step / steps))
            step += 1
            share = shares[i]
            hidden = share @ embeddings[ids[i]]
            error = _softmax((hidden @ weights)[None])[0]
            error[target[i]] -= 1
            back = weights @ error
            weights -= pace * np.outer(hidden, error)
            embeddings[ids[i]] -= (pace * share)[:, None] * back
    if n_languages <= dims:
        embeddings, weights = embeddings @ weights, np.eye(n_languages, dtype=np.float32)
    table = np.zeros((1 << BUCKET_BITS, embeddings.shape[1]), np.float32)
    table[known] = embeddings
    return table, weights


def _temperature(hidden: np.ndarray, weights: np.ndarray, target: np.ndarray) -> float:
    """The factor from 0.1 to 10 under which the left-out documents are likeliest."""
    factors = np.geomspace(0.1, 10, 41)
    losses, rows = np.zeros(len(factors)), max(1, _SCORES_AT_ONCE // weights.shape[1])
    for at in range(0, len(hidden), rows):
        raw, right = hidden[at : at + rows] @ weights, target[at : at + rows]
        losses -= [np.log(_softmax(raw * f)[np.arange(len(raw)), right] + 1e-12).sum() for f in factors]
    return float(factors[int(np.argmin(losses))])


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, and a struct ``language``.

    It has ``lang`` (``und`` for a text that is NULL or has no letters),
    ``score`` (0 to 1) and ``accepted``, and takes the place of any column of
    that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "language")]
    return docs.select(*rest, predicted(F.col(f"`{text_col}`")).alias("language"))


def keep_identified(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    packed = docs.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").alias("text"))
    return identify(packed, model).where("language.accepted").select("row.*")
