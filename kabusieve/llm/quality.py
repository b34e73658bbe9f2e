"""Text quality from a conditional random field over lines.

Each line is good or bad.  Its features and those of its neighbours speak for
one of the two, and so does the label of the line before.  Forward-backward
passes give every line's probability of being good; a text's quality is their
mean, weighted by the lines' lengths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.sampling import bounded_sample

#: Kinds of bytes that are counted in each line: other symbols 0, lower-case letters and bytes
#: beyond ASCII 1, upper-case letters 2, digits 3, blanks 4, sentence marks 5.  Line ends (6) aren't counted.
KINDS = np.zeros(256, np.uint8)
KINDS[128:] = 1
for _letters, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3),
                        (b" \t\r", 4), (b".,;:'\"()-?", 5), (b"\n", 6)):
    KINDS[list(_letters)] = _kind
OWN = 10
FEATURES = 3 * OWN + 1
TEXT_AT_ONCE = 1 << 21
CHAIN = 64
SAMPLE_ROWS = 3_000


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines of ``texts``, and the number of lines of each text.

    A null or empty text has one empty line.  A line's own features are followed
    by those of the line before and the line after (zeros at either end).
    """
    lines = [(t or "").encode().split(b"\n") for t in texts]
    counts = np.array([len(x) for x in lines])
    flat = [line for part in lines for line in part]
    sizes = np.array([len(line) for line in flat])
    kinds = KINDS[np.frombuffer(b"\n".join([*flat, b""]), np.uint8)]
    starts = np.cumsum(sizes + 1) - sizes - 1
    shares = np.column_stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)]) / np.maximum(sizes, 1)[:, None]
    words = [line.split() for line in flat]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    own = np.column_stack([shares, np.log1p(sizes) / 5, np.minimum(sizes / np.maximum(n_words, 1), 20) / 10,
                           1 - distinct / np.maximum(n_words, 1), n_words < 4])
    first = np.zeros(len(flat), bool)
    first[np.cumsum(counts) - counts] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.column_stack([own, before, after, np.ones(len(flat))]), sizes, counts


def _chains(counts: np.ndarray):
    """Texts by falling number of lines, and for each step the lines that texts with so many have there."""
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    return [starts[:np.searchsorted(-sizes, -step)] + step for step in range(sizes[0] if len(sizes) else 0)]


def marginals(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray):
    """Probability of every line to be good, and the summed probabilities of the four moves between labels.

    ``scores`` are log-odds of the lines for good by themselves, ``moves[a, b]``
    weights of label b after label a (0 bad, 1 good).
    """
    steps = _chains(counts)
    local = np.column_stack([np.zeros(len(scores)), scores])
    ahead, back = local.copy(), np.zeros_like(local)
    for now, then in zip(steps, steps[1:]):
        came = ahead[now[:len(then)]][:, :, None] + moves
        ahead[then] += np.logaddexp(came[:, 0], came[:, 1])
        ahead[then] -= ahead[then].max(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for now, then in zip(steps[-2::-1], steps[:0:-1]):
        now = now[:len(then)]
        onward = moves + (local[then] + back[then])[:, None, :]
        joint = ahead[now][:, :, None] + onward
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back[now] = np.logaddexp(onward[:, :, 0], onward[:, :, 1])
        back[now] -= back[now].max(1, keepdims=True)
    both = ahead + back
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500))), pairs


def _weighted_means(good: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = np.cumsum(counts) - counts
    weights = sizes + 1.0
    return np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts)


@dataclass
class LineQuality:
    """Weights of the line features and of the moves between labels, and the mean that divides good texts from bad."""

    weights: np.ndarray
    moves: np.ndarray
    middle: float = 0.5

    def qualities(self, texts: list[str | None]) -> np.ndarray:
        """Quality of each text, 0 to 1; from 0.5 on it counts as good."""
        features, sizes, counts = line_features(texts)
        good, _ = marginals(features @ self.weights, self.moves, counts)
        mean = _weighted_means(good, sizes, counts)
        return np.where(mean < self.middle, mean / (2 * self.middle), 1 - (1 - mean) / (2 * (1 - self.middle))).clip(0, 1)

    def predict(self, text: Column) -> Column:
        """Quality of a text column; null and empty texts count as one empty line."""

        def compute(texts: pa.Array) -> pa.Array:
            out, part, held = [], [], 0
            for row, text in enumerate(texts, 1):
                part.append(text.as_py())
                held += len(part[-1] or "")
                if held > TEXT_AT_ONCE or row == len(texts):
                    out.append(self.qualities(part))
                    part, held = [], 0
            return pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())

        return F.arrow_udf(compute, "double")(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` that a sample of about ``sample_rows`` rows of ``labels`` marks, with their labels.

    The sample's size doesn't grow with the input, so it is broadcast and the
    texts don't move.
    """
    return docs.join(F.broadcast(bounded_sample(labels, sample_rows).distinct()), key)


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS,
                steps: int = 200) -> LineQuality:
    """Learn from texts marked good (1) or bad (0); every line takes its text's label.

    Fits on about ``sample_rows`` texts at most, equal ones once, with all their lines, and
    weighs both labels alike.  Without texts of both labels, every text scores 0.5.
    """
    rows = bounded_sample(labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
                          .where("label in (0, 1)"), sample_rows).distinct()

    def features(batches):
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                x, sizes, _ = line_features([text.as_py()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label], pa.int32()), pa.array([x.astype(np.float32).tobytes()]), pa.array([sizes.tobytes()])],
                    ["label", "features", "sizes"])

    found = sorted(rows.mapInArrow(features, "label int, features binary, sizes binary").collect())
    labels = np.array([r.label for r in found])
    if len(set(labels)) < 2:
        return LineQuality(np.zeros(FEATURES), np.zeros((2, 2)))
    x = np.concatenate([np.frombuffer(r.features, np.float32) for r in found]).reshape(-1, FEATURES)
    sizes = [np.frombuffer(r.sizes, np.int64) for r in found]
    return _fit(x, np.concatenate(sizes), np.array([len(s) for s in sizes]), labels, steps)


def _fit(x, sizes, counts, labels, steps) -> LineQuality:
    """Raise the likelihood of the labels by Adam steps, each text weighted by its label's rarity.

    For these steps, texts are cut into chains of at most CHAIN lines, which are passed side by side.
    """
    texts, text_labels = counts, labels
    chains = -(-texts // CHAIN)
    labels, counts = np.repeat(labels, chains), np.full(chains.sum(), CHAIN)
    counts[np.cumsum(chains) - 1] = texts - (chains - 1) * CHAIN
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    starts = np.cumsum(counts) - counts
    rows = [np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in g]) for g in groups]
    value, first, second = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, steps + 1):
        slope = 1e-3 * value
        for k, (group, own) in enumerate(zip(groups, rows)):
            good, pairs = marginals(x[own] @ value[:FEATURES], value[FEATURES:].reshape(2, 2), counts[group])
            pairs[k, k] -= (counts[group] - 1).sum()
            share = weight[group[0]] / len(x)
            slope += share * np.concatenate([x[own].T @ (good - k), pairs.ravel()])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        value -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    model = LineQuality(value[:FEATURES], value[FEATURES:].reshape(2, 2))
    good, _ = marginals(x @ model.weights, model.moves, texts)
    means = _weighted_means(good, sizes, texts)
    cuts = np.unique(np.quantile(means, np.linspace(0.001, 0.999, 999)))
    right = [np.mean((means >= c) == text_labels) for c in cuts]
    best = cuts[np.flatnonzero(right == np.max(right))]
    model.middle = float(np.clip(best[np.argmin(abs(best - 0.5))], 0.01, 0.99))
    return model
