"""Text quality from a generalised additive model with pairwise interactions.

A text is described by a dozen figures over its whole length: sizes, shares
of character classes, repeated words and lines.  Each figure is cut into
bins.  Training boosts very shallow trees in turn, one figure after the
other, and adds each tree to that figure's lookup table; then it does the same with
trees over two figures for the pairs that explain most of what is left.  The
score of a text is the sum of the table entries of its bins, put through a
logistic function, so every contribution can be read off a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "pipe_share",
    "distinct_share",
    "repeat_share",
    "marked_share",
    "repeated_lines",
    "words_per_line",
)
_BYTES_AT_ONCE = 1 << 20
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@\\^_`{|}~!", np.uint8)
_PUNCTUATION = np.frombuffer(b".,;:?'\"()-", np.uint8)


def describe(text: str | None) -> tuple[float, ...]:
    """The figures named in ``FEATURES``; all 0 for a text without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n = len(words)
    counts = np.zeros(256, np.int64)
    for at in range(0, len(raw), _BYTES_AT_ONCE):
        counts += np.bincount(np.frombuffer(raw[at : at + _BYTES_AT_ONCE], np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    solid = max(1, sum(map(len, words)))
    distinct = len(set(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    marks = sum(not w[-2:].isalnum() and w[-2:].isascii() and w[-1] == w[-2] for w in words if len(w) > 2)
    lines = [x for x in raw.split(b"\n") if x]
    return (
        float(np.log1p(n)),
        solid / n,
        float(upper / max(1, upper + lower)),
        float(counts[48:58].sum() / solid),
        float(counts[_SYMBOLS].sum() / solid),
        float(counts[_PUNCTUATION].sum() / solid),
        float(counts[124] / n),
        float(distinct / n * np.log1p(n)),
        repeats / n,
        marks / n,
        1 - len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
    )


@dataclass(frozen=True)
class QualityModel:
    """Bin edges and score table of each figure, and tables of pairs of them."""

    edges: list[np.ndarray]
    start: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, figures: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of figures."""
        bins = [np.searchsorted(e, figures[:, i], side="right") for i, e in enumerate(self.edges)]
        total = np.full(len(figures), self.start)
        for table, b in zip(self.single, bins):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g, h, slack):
    return g * g / (h + slack)


def _shallow_tree(g: np.ndarray, h: np.ndarray, slack: float) -> np.ndarray:
    """Values per bin of a tree with up to three leaves over one figure."""
    leaves = [(0, len(g))]
    for _ in range(2):
        best = (1e-9, None)
        for k, (a, b) in enumerate(leaves):
            if b - a < 2:
                continue
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            gains = _gain(left_g, left_h, slack) + _gain(all_g - left_g, all_h - left_h, slack) - _gain(all_g, all_h, slack)
            cut = int(gains.argmax())
            if gains[cut] > best[0]:
                best = (gains[cut], (k, a + cut + 1))
        if best[1] is None:
            break
        k, cut = best[1]
        a, b = leaves.pop(k)
        leaves += [(a, cut), (cut, b)]
    values = np.zeros(len(g))
    for a, b in leaves:
        values[a:b] = g[a:b].sum() / (h[a:b].sum() + slack)
    return values


def _quarters(g: np.ndarray, h: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two figures once: its gain and its values."""
    def parts(x):
        low = x.cumsum(0).cumsum(1)
        rows, columns, total = low[:, -1:], low[-1:, :], low[-1, -1]
        return low, rows - low, columns - low, total - rows - columns + low
    gs, hs = parts(g), parts(h)
    gains = sum(_gain(a, np.maximum(b, 0), slack) for a, b in zip(gs, hs))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    leaf = [a[i, j] / (max(b[i, j], 0) + slack) for a, b in zip(gs, hs)]
    values = np.empty(g.shape)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :] = leaf[0], leaf[1]
    values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf[2], leaf[3]
    return float(gains[i, j] - _gain(gs[3][-1, -1] + g.sum(), h.sum(), slack)), values


def boost(
    figures: np.ndarray,
    good: np.ndarray,
    weight: np.ndarray | None = None,
    *,
    bins: int = 32,
    rounds: int = 200,
    pairs: int = 6,
    rate: float = 0.1,
    slack: float = 1.0,
) -> QualityModel:
    """Fit the tables to rows of figures and their 0/1 labels; a row counts ``weight`` times."""
    weight = np.ones(len(good)) if weight is None else weight
    width = figures.shape[1]
    edges = [np.unique(np.quantile(figures[:, i], np.linspace(0, 1, bins + 1)[1:-1])) if len(figures) else np.zeros(0) for i in range(width)]
    binned = [np.searchsorted(e, figures[:, i], side="right") for i, e in enumerate(edges)]
    sizes = [len(e) + 1 for e in edges]
    share = ((weight * good).sum() + 1) / (weight.sum() + 2)
    start = float(np.log(share / (1 - share)))
    single = [np.zeros(s) for s in sizes]
    total = np.full(len(good), start)

    def pull():
        chance = 1 / (1 + np.exp(-total))
        return weight * (good - chance), weight * chance * (1 - chance)

    for _ in range(rounds):
        for i in range(width):
            g, h = pull()
            step = rate * _shallow_tree(np.bincount(binned[i], g, sizes[i]), np.bincount(binned[i], h, sizes[i]), slack)
            single[i] += step
            total += step[binned[i]]

    def grids(i, j):
        at, shape = binned[i] * sizes[j] + binned[j], (sizes[i], sizes[j])
        g, h = pull()
        return (np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in (g, h))

    ranked = sorted(combinations(range(width), 2), key=lambda p: -_quarters(*grids(*p), slack)[0])[:pairs]
    tables = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in ranked}
    for _ in range(rounds // 2):
        for i, j in ranked:
            step = rate * _quarters(*grids(i, j), slack)[1]
            tables[i, j] += step
            total += step[binned[i], binned[j]]
    return QualityModel(edges, start, single, tables)


def add_figures(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, and its ``figures``, in place of any column of that name.

    A NULL text has the figures of an empty one.
    """

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t) for t in texts])

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "figures")]
    return docs.select(*rest, described(F.col(f"`{text_col}`")).alias("figures"))


def train(labelled: DataFrame, *, sample_rows: int = 20_000) -> QualityModel:
    """Fit a model on about ``sample_rows`` rows of ``figures`` and ``good`` (0 or 1).

    Equal rows are one row with a weight.  The sample is the rows whose figures hash below the
    share this takes, times their number.  A row with so many copies that it is sure to be drawn
    weighs as many as the share leaves of them, so it counts as much as among all rows.  Without
    any rows the model scores every text 0.5.
    """
    known = labelled.where("figures IS NOT NULL AND good IS NOT NULL")
    share = min(1.0, sample_rows / max(1, known.count()))
    order = F.pmod(F.xxhash64("figures"), F.lit(1 << 52))
    rows = (
        known.groupBy("figures", F.col("good").cast("double").alias("good"))
        .agg((F.count(F.lit(1)) * share).alias("expected"))
        .where(order < F.least("expected", F.lit(1.0)) * (1 << 52))
        .select("figures", "good", F.greatest("expected", F.lit(1.0)).alias("weight"))
        .toPandas()
        .sort_values("figures", key=lambda c: c.map(tuple), kind="stable", ignore_index=True)
    )
    figures = np.array(rows["figures"].tolist(), float).reshape(-1, len(FEATURES))
    return boost(figures, rows["good"].to_numpy(float), rows["weight"].to_numpy(float))


def add_scores(described: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``figures`` by ``quality_score``, from 0 to 1."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(figures: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.array(figures.tolist(), float).reshape(-1, len(FEATURES))))

    return described.withColumn("quality_score", scored("figures")).drop("figures")
