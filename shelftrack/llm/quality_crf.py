"""Document quality from a linear-chain conditional random field over lines.

Each line of a document is good or bad.  A line is described by a few shares
(symbols, capitals, repeated words, digits, ...) of its own and of the lines
before and after it; the chain adds how likely neighbouring lines are to agree.
The document's score is the mean probability of "good" over its lines, weighted
by their length.

The field is fitted on the driver from a bounded sample of labelled documents,
whose lines take their document's label; scoring reads every line of every text.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.tables import read_table

SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()/-]+")
DIGITS = re.compile(r"\d+")
OWN_FEATURES = 10
NEIGHBOUR_FEATURES = 6
N_FEATURES = OWN_FEATURES + 2 * NEIGHBOUR_FEATURES
#: Lines of the longest chain times chains that run together, and characters of the texts held for one run.
CHAIN_CELLS, HELD_CHARS = 200_000, 4 << 20


@dataclass(frozen=True)
class LineField:
    """Weights of the field: ``weights`` of the features in favour of "good", and
    ``transitions[a][b]`` of label ``b`` following label ``a`` (0 bad, 1 good).  A text
    without lines scores ``empty_score``."""
    weights: np.ndarray
    transitions: np.ndarray
    empty_score: float = 0.5


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (one row per line with words) and the lines' lengths in characters."""
    rows, lengths = [], []
    for line in text.split("\n"):
        words = line.split()
        n = len(words)
        if not n:
            continue
        size = len(line)
        rows.append((
            len(SYMBOLS.findall(line)) / n,
            sum(map(str.isupper, words)) / n,
            1 - len(set(words)) / n,
            sum(map(operator.eq, words, words[1:])) / n,
            line.count("!") / n,
            sum(map(len, DIGITS.findall(line))) / size,
            1.0,
            min(size / n, 40) / 10,
            math.log1p(size) / 5,
            float(line.rstrip()[-1] in ".!?:\"')"),
        ))
        lengths.append(size)
    own = np.array(rows, dtype=np.float64).reshape(-1, OWN_FEATURES)
    near = np.zeros((len(rows) + 2, NEIGHBOUR_FEATURES))
    near[1:-1] = own[:, :NEIGHBOUR_FEATURES]
    return np.hstack([own, near[:-2], near[2:]]), np.array(lengths, dtype=np.float64)


def chain_marginals(emissions: np.ndarray, counts: np.ndarray, transitions: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``emissions`` holds the log-odds of "good" of all chains' lines one after
    another, ``counts`` the lines of each chain.  Returns the probability of
    "good" per line and the expected number of each transition.
    """
    good = np.zeros(len(emissions))
    expected = np.zeros((2, 2))
    starts = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(int)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    while len(order):
        steps = int(counts[order[0]])
        size = max(1, min(512, CHAIN_CELLS // steps))
        group, order = order[:size], order[size:]  # chains of similar length, longest first
        alive = [int(np.searchsorted(-counts[group], -t, side="left")) for t in range(steps)]
        forward = np.zeros((steps, len(group), 2))
        backward = np.zeros((steps, len(group), 2))
        score = np.zeros((steps, len(group), 2))
        for t in range(steps):
            k = alive[t]
            score[t, :k, 1] = emissions[starts[group[:k]] + t]
            forward[t, :k] = score[t, :k]
            if t:
                forward[t, :k] += np.logaddexp(forward[t - 1, :k, 0, None] + transitions[0],
                                               forward[t - 1, :k, 1, None] + transitions[1])
        last = counts[group].astype(int) - 1
        total = np.logaddexp(*forward[last, np.arange(len(group))].T)
        for t in range(steps - 1, -1, -1):
            k = alive[t + 1] if t + 1 < steps else 0
            if k:
                after = (score[t + 1, :k] + backward[t + 1, :k])[:, None, :] + transitions
                backward[t, :k] = np.logaddexp(after[..., 0], after[..., 1])
                pair = forward[t, :k, :, None] + after - total[:k, None, None]
                expected += np.exp(pair).sum(axis=0)
            k = alive[t]
            good[starts[group[:k]] + t] = np.exp(forward[t, :k, 1] + backward[t, :k, 1] - total[:k])
    return good, expected


def fit_field(features: np.ndarray, counts: np.ndarray, labels: np.ndarray,
              steps: int = 250, rate: float = 0.2, penalty: float = 1e-4) -> LineField:
    """Maximum likelihood by gradient ascent; ``labels`` holds each chain's label."""
    counts = counts.astype(int)
    line_labels = np.repeat(labels, counts).astype(float)
    observed = np.zeros((2, 2))
    for label in (0, 1):
        observed[label, label] = np.maximum(counts[labels == label] - 1, 0).sum()
    theta = np.zeros(N_FEATURES + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    n_lines = max(1, len(features))
    for step in range(1, steps + 1):
        weights, transitions = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
        good, expected = chain_marginals(features @ weights, counts, transitions)
        slope = np.concatenate([features.T @ (line_labels - good), (observed - expected).ravel()])
        slope = slope / n_lines - penalty * theta
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineField(theta[:N_FEATURES].copy(), theta[N_FEATURES:].reshape(2, 2).copy())


def train_quality_field(documents: DataFrame, labels: DataFrame, label: str = "quality",
                        max_documents: int = 2500, max_lines: int = 400) -> LineField:
    """Fit the field on at most ``max_documents`` labelled documents.

    The sample takes the labelled documents with the smallest hash of their id,
    and at most ``max_lines`` lines of each, so what reaches the driver is bounded.
    Rows without id or label take no part.  Texts without any word have no lines to learn from;
    their score is the share of good ones among them, drawn towards the share among all.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = (documents.select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").select("text", "label"))

    def make_mapper():
        def mapper(text, y):
            x, _ = line_features(text or "")
            yield y, x[:max_lines].astype(np.float32).tobytes()
        return mapper

    rows = map_rows(sample, make_mapper, "label int, features binary").collect()
    share = np.mean([r.label for r in rows]) if rows else 0.5
    empty = [r.label for r in rows if not r.features]
    empty_score = float((sum(empty) + share) / (len(empty) + 1))
    rows = [r for r in rows if r.features]
    if not rows:
        return LineField(np.zeros(N_FEATURES), np.zeros((2, 2)), empty_score)
    rows.sort(key=lambda r: (r.label, bytes(r.features)))
    chains = [np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows]
    field = fit_field(np.concatenate(chains).astype(np.float64), np.array([len(x) for x in chains]),
                      np.array([r.label for r in rows]))
    return replace(field, empty_score=empty_score)


def _scored(rows: DataFrame, field: LineField, least: float | None, schema: str) -> DataFrame:
    """Rows of a key and a text with the score in the text's place.  With ``least``, whole
    rows (their text last) that score at least that, unchanged."""
    def make_mapper():
        held: list[tuple] = []
        chars = 0

        def flush():
            if not held:
                return
            features = [line_features(row[-1] or "") for row in held]
            good, _ = chain_marginals(np.concatenate([x for x, _ in features]) @ field.weights,
                                      np.array([len(x) for x, _ in features]), field.transitions)
            at = 0
            for row, (x, lengths) in zip(held, features):
                score = float(good[at:at + len(x)] @ lengths / lengths.sum()) if len(x) else field.empty_score
                at += len(x)
                if least is None:
                    yield *row[:-1], min(1.0, max(0.0, score))
                elif score >= least:
                    yield row
            held.clear()

        def mapper(*row):
            nonlocal chars
            held.append(row)
            chars += len(row[-1] or "")
            if len(held) >= 1024 or chars >= HELD_CHARS:
                yield from flush()
                chars = 0
        mapper.finish = flush
        return mapper

    return map_rows(rows, make_mapper, schema)


def score_quality(documents: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row.

    A null text, or one without any word, scores as such texts were labelled.
    """
    return _scored(documents.select("doc_id", "text"), field, None, "doc_id long, score double")


def keep_documents(documents: DataFrame, field: LineField, least: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score at least ``least``."""
    rows = documents.select(*[c for c in documents.columns if c != "text"], "text")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return _scored(rows, field, least, schema).select(*documents.columns)


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document is kept out of training: the CRC-32 of its id, as text, is
    divisible by ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def run_document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, from a field that never saw the held-out fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scores = score_quality(documents, train_quality_field(documents, labels))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
