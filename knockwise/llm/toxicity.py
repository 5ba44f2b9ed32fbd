"""Toxic texts by multiple-instance learning, and the sentences that make them so.

Only whole texts are labelled, but a text is toxic because of a few of its
sentences.  So the model scores sentences, and a text's score is the chance
that at least one of them offends: a noisy-or of the sentence scores and of a
small leak, which stands for labels that no sentence explains.  Training fits
the sentence scores through the labels of whole texts, so it learns which
sentences matter without ever being told.

A sentence is described by its words and their first letters, of which only
those count that are commoner in toxic texts.  A sentence with none of them
scores 0, so a text's length alone never makes it suspicious.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwise.llm.common import save

# Runs between sentence ends; longer ones are cut at white space where there is any.
SENTENCE = re.compile(r"[^.!?\n]{1,400}(?![^\s.!?])|[^.!?\n]{1,400}")
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)
_ROOT = min(STEM_LENGTHS)
# Sentences that score less are not reported.
REPORTED = 0.5
_WORDS_KNOWN = 1 << 18


def word_features(word: str) -> list[str]:
    """A lower-case word and its beginnings."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if n < len(word))]


def text_features(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return {f for word in words for f in word_features(word)}


class _KnownFeatures(dict):
    """For every word met so far those of its features that have a weight."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.roots = {feature[:_ROOT] for feature in weights}

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > _WORDS_KNOWN:
            self.clear()
        # Most words are told apart by their root.
        features = word_features(word) if word[:_ROOT] in self.roots else ()
        found = self[word] = tuple(f for f in features if f in self.weights)
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every feature, what a sentence starts from, and the leak."""

    weights: dict[str, float]
    start: float
    leak: float

    @cached_property
    def _known(self) -> _KnownFeatures:
        return _KnownFeatures(self.weights)

    def suspects(self, text: str | None) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and known features of every sentence that has any."""
        known = self._known.__getitem__
        for match in SENTENCE.finditer(text or ""):
            seen = set(chain.from_iterable(map(known, WORD.findall(match.group().lower()))))
            if seen:
                yield match.start(), match.end(), seen

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's score, and start, end and score of its offending sentences."""
        clean, offending = 1 - self.leak, []
        for start, end, seen in self.suspects(text):
            score = 1 / (1 + math.exp(-self.start - math.fsum(self.weights[f] for f in seen)))
            clean *= 1 - score
            if score >= REPORTED:
                offending.append((start, end, score))
        return 1 - clean, offending


def fit(
    bags: list[list[list[int]]],
    toxic: np.ndarray,
    weight: np.ndarray,
    features: int,
    *,
    steps: int = 400,
    rate: float = 0.1,
    slack: float = 0.1,
) -> tuple[np.ndarray, float, float]:
    """Feature weights, start and leak that best explain the labels of bags of sentences.

    A sentence is a list of feature numbers.  The loss is the log loss of the
    noisy-or plus ``slack`` times the squared weights, minimised by Adam steps
    over all bags at once.
    """
    sentences = [s for bag in bags for s in bag]
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    row = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    column = np.fromiter((f for s in sentences for f in s), np.int64, len(row))
    # The last two parameters are the start and the leak's logit.
    value = np.concatenate([np.zeros(features), [-2.0, -4.0]])
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    share = weight / max(weight.sum(), 1e-12)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-value[-2] - np.bincount(row, value[column], len(sentences))))
        leak = 1 / (1 + np.exp(-value[-1]))
        clean = np.bincount(owner, np.log1p(-np.minimum(score, 1 - 1e-9)), len(bags)) + np.log1p(-leak)
        clean = np.exp(clean)
        pull = share * np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        per_sentence = pull[owner] * score
        slope = np.concatenate(
            [np.bincount(column, per_sentence[row], features), [per_sentence.sum(), (pull * leak).sum()]]
        )
        slope[:features] += slack / max(len(bags), 1) * value[:features]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope * slope
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return value[:features], float(value[-2]), float(1 / (1 + np.exp(-value[-1])))


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = 4_000,
    features: int = 1_024,
) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` that ``labels`` marks 0 or 1 under the same id.

    About ``per_label`` labelled ids of each kind are drawn by a hash and
    weighted so that both kinds count as often as among all labels.  Only the
    ``features`` that set toxic texts apart most reach the driver.  Labels
    that are NULL, lack an id or name no text teach nothing; without a toxic
    text every text scores 0.
    """
    key, label = F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("toxic")
    known = labels.select(key, label).where("id IS NOT NULL AND toxic IN (0, 1)").distinct()
    total = dict(known.groupBy("toxic").count().collect())
    share = {t: min(1.0, per_label / n) for t, n in total.items()}
    if not share.get(1):
        return ToxicityModel({}, 0.0, 0.0)
    part = F.when(F.col("toxic") == 1, F.lit(share[1])).otherwise(F.lit(share.get(0, 1.0)))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(1 << 52)) < part * (1 << 52))
    texts = docs.select(key, F.col(f"`{text_col}`").alias("text"))
    sample = save(texts.join(F.broadcast(drawn), "id").select("text", "toxic", (1 / part).alias("weight")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter[str](), Counter[str]()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(text_features(text))
        for toxic, counts in enumerate(seen):
            if counts:
                yield pd.DataFrame({"feature": list(counts), "toxic": toxic, "texts": list(counts.values())})

    size = {t: sample.where(F.col("toxic") == t).count() for t in (0, 1)}
    counted = sample.select("text", "toxic").coalesce(8).mapInPandas(count, "feature string, toxic int, texts long")
    in_toxic, in_clean = (F.sum(F.when(F.col("toxic") == t, F.col("texts")).otherwise(0)) + 0.5 for t in (1, 0))
    apart = in_toxic * F.log(in_toxic / in_clean * ((size[0] + 1) / (size[1] + 1)))
    best = counted.groupBy("feature").agg(in_toxic.alias("n"), apart.alias("apart")).where("n > 2 AND apart > 0")
    names = [r["feature"] for r in best.orderBy(F.desc("apart"), "feature").limit(features).collect()]
    blank = ToxicityModel(dict.fromkeys(names, 0.0), 0.0, 0.0)
    number = {name: i for i, name in enumerate(names)}

    @F.pandas_udf("array<array<int>>")
    def bagged(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            # A sentence that a text repeats tells no more than once.
            found.append(sorted({tuple(sorted(number[f] for f in seen)) for _, _, seen in blank.suspects(text)}))
        return pd.Series(found)

    rows = sample.select(bagged("text").alias("bag"), "toxic", "weight").groupBy("bag", "toxic").agg(F.sum("weight").alias("weight"))
    table = rows.orderBy("toxic", "bag").toPandas()
    values, start, leak = fit(
        [[list(s) for s in bag] for bag in table["bag"]], table["toxic"].to_numpy(), table["weight"].to_numpy(float), len(names)
    )
    return ToxicityModel(dict(zip(names, values.tolist())), start, leak)


def judge(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` and ``sentences`` of every row.

    ``score`` runs from 0 to 1.  ``sentences`` lists ``start``, ``end`` (in
    characters, end exclusive) and ``score`` of those that probably offend, in
    order.  Texts that are NULL, empty or without letters have none.  Rows
    are judged one by one, so repeated ones and repeated ids all come back;
    other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.judge(text) for text in texts]
        spans = [[dict(zip(("start", "end", "score"), s)) for s in spans] for _, spans in found]
        return pd.DataFrame({"score": [score for score, _ in found], "sentences": spans})

    found = docs.select(F.col(f"`{id_col}`").alias("id"), judged(F.col(f"`{text_col}`")).alias("found"))
    return found.select("id", "found.score", "found.sentences")
