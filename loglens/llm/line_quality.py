"""Document quality from a conditional random field over lines.

Each line is good or bad. What a line looks like, and what its neighbours look
like, speaks for one or the other; a linear chain also weighs how labels follow
each other. A document's score is the mean probability of its lines to be good,
by forward-backward, weighted by their length.

Only whole documents carry labels, so every line of a labelled document is
trained with the document's label. The chain then learns that labels hardly
ever change within a text, and one clearly bad stretch speaks for all of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.textarrays import Texts, lines, span_hashes, text_slices, words

TRAINING_DOCUMENTS = 4_000
"""At most about this many labelled documents are used for training, chosen by a hash of their id."""

STEPS = 300

_KINDS = np.zeros(256, np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 1
_KINDS[[32, *range(9, 14)]] = 4
_KINDS[[ord(c) for c in "#*$%&<>=_~^@\\{}[]+"]] = 5
_KINDS[ord("|")] = 6
_KINDS[ord("!")] = 7
_KINDS[[ord(c) for c in ".,;:?'\"()-/"]] = 8
_N_KINDS = 9


def line_looks(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, text, bytes) of each line: shares of byte kinds, repetition, word length and size."""
    found, own = lines(texts), words(texts)
    n = len(found.start)
    length = (found.end - found.start).astype(float)
    kinds = _KINDS[texts.data]
    shares = np.zeros((n, _N_KINDS))
    for kind in range(1, _N_KINDS):
        total = np.append(0, np.cumsum(kinds == kind))
        shares[:, kind] = (total[found.end] - total[found.start]) / np.maximum(length, 1)
    line = np.searchsorted(found.start, own.start, "right") - 1
    count = np.bincount(line, minlength=n)
    hashes = span_hashes(texts.data, own.start, own.end)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))
    # Pairs of words that occur again in the same text show loops longer than one word.
    pair = hashes[1:] * np.uint64(31) + hashes[:-1]
    pair_text = own.text[1:].astype(np.uint64) << np.uint64(47) | pair >> np.uint64(17)
    order = np.argsort(pair_text, kind="stable")
    repeat = np.zeros(len(hashes), bool)
    repeat[1:][order[1:]] = pair_text[order][1:] == pair_text[order][:-1]
    words_in = np.maximum(count, 1)
    features = [
        shares[:, 1:],
        (np.bincount(line, again, n) / words_in)[:, None],
        (np.bincount(line, repeat, n) / words_in)[:, None],
        np.minimum(np.bincount(line, own.end - own.start, n) / words_in / 10, 3)[:, None],
        np.log1p(length)[:, None] / 5,
        (count == 0)[:, None].astype(float),
    ]
    return np.sqrt(np.hstack(features)), found.text, length


def with_neighbours(features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after, zero at a text's ends, and a constant."""
    same = (text[1:] == text[:-1])[:, None]
    none = np.zeros((1, features.shape[1]))
    before = np.vstack([none, features[:-1] * same]) if len(features) else features
    after = np.vstack([features[1:] * same, none]) if len(features) else features
    return np.hstack([features, before, after, np.ones((len(features), 1))])


@dataclass
class LineField:
    """Weights of good against bad for a line's features, and of label changes (from, to).

    ``slope`` and ``shift`` turn the log-odds of a document's mean into those of
    its label, as learned from the training documents.
    """

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability to be good, and the four probabilities of (label before, label)."""
        n = len(text)
        node = np.zeros((n, 2))
        node[:, 1] = features @ self.weights
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if n else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, n))
        forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
        order = np.argsort(-counts, kind="stable")
        starts, counts = starts[order], counts[order]
        forward[starts] = node[starts]
        # All texts go step by step together; those with fewer lines drop out.
        for k in range(1, int(counts[0]) if n else 0):
            live = int(np.searchsorted(-counts, -k))
            at, back = starts[:live] + k, starts[:live] + counts[:live] - k
            forward[at] = node[at] + _through(forward[at - 1], self.change)
            forward[at] -= forward[at].max(1, keepdims=True)
            backward[back - 1] = _through(node[back] + backward[back], self.change.T)
            backward[back - 1] -= backward[back - 1].max(1, keepdims=True)
        good = 1 / (1 + np.exp(np.clip((forward + backward) @ [1, -1], -500, 500)))
        inner = np.flatnonzero(text[1:] == text[:-1]) + 1
        both = forward[inner - 1][:, :, None] + self.change + (node + backward)[inner][:, None, :]
        both = np.exp(both - both.max((1, 2), keepdims=True))
        return good, both / both.sum((1, 2), keepdims=True)


def _through(message: np.ndarray, change: np.ndarray) -> np.ndarray:
    return np.logaddexp(message[:, :1] + change[0], message[:, 1:] + change[1])


def fit_line_field(features: np.ndarray, text: np.ndarray, good: np.ndarray, steps: int = STEPS, penalty: float = 1.0) -> LineField:
    """Maximises the penalised likelihood of the line labels ``good`` (0 or 1) by gradient ascent with momentum."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[inner - 1], good[inner]), 1)
    size = max(1, len(text))
    mean, spread = [np.zeros(features.shape[1] + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        found, pairs = field.marginals(features, text)
        slope = np.append(features.T @ (good - found) - penalty * field.weights, (seen - pairs.sum(0) - penalty * field.change).ravel()) / size
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        field = LineField(field.weights + move[:-4], field.change + move[-4:].reshape(2, 2))
    return field


def _log_odds(good: np.ndarray, text: np.ndarray, length: np.ndarray, texts: int) -> np.ndarray:
    """Log-odds of the length-weighted mean of each text's line probabilities."""
    weight = length + 1e-3
    mean = np.bincount(text, good * weight, texts) / np.bincount(text, weight, texts)
    return np.log(mean + 1e-4) - np.log(1 - mean + 1e-4)


def calibrated(field: LineField, odds: np.ndarray, good: np.ndarray, steps: int = 50) -> LineField:
    """``field`` with the slope and shift that fit document labels best, by Newton's method with a small penalty."""
    x, fit = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(steps):
        found = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (good - found) - 0.1 * (fit - [1, 0])
        fit = fit + np.clip(np.linalg.solve((x * (found * (1 - found))[:, None]).T @ x + 0.1 * np.eye(2), slope), -1, 1)
    return LineField(field.weights, field.change, max(0.1, float(fit[0])), float(fit[1]))


def document_scores(texts: Texts, field: LineField) -> np.ndarray:
    """Each text's probability to be good, from the length-weighted marginals of its lines."""
    looks, text, length = line_looks(texts)
    good, _ = field.marginals(with_neighbours(looks, text), text)
    return 1 / (1 + np.exp(-np.clip(field.slope * _log_odds(good, text, length, len(texts)) + field.shift, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """A field fitted to a sample of at most about ``most`` documents with ``labels`` (doc_id, quality).

    Executors turn texts into line features; only these reach the driver. Rows
    with a null label or text are left out. Without any label the field calls
    every line good and bad alike.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    total = max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / total)))
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(F.broadcast(chosen), "doc_id")

    def run(batches):
        for batch in batches:
            labelled = batch.column(1).to_numpy(zero_copy_only=False)
            for first, texts in text_slices(batch.column(0)):
                looks, text, length = line_looks(texts)
                looks = np.hstack([looks, length[:, None]])
                cuts = np.searchsorted(text, np.arange(len(texts) + 1))
                rows = [looks[i:j].astype(np.float32).tobytes() for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(labelled[first : first + len(texts)])], ["looks", "quality"])

    width = line_looks(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0].shape[1]
    rows = sample.select("text", "quality").mapInArrow(run, "looks binary, quality int").orderBy(F.xxhash64("looks")).collect()
    looks = [np.frombuffer(r["looks"], np.float32).reshape(-1, width + 1).astype(float) for r in rows]
    if not looks:
        return LineField(np.zeros(3 * width + 1), np.zeros((2, 2)))
    text = np.repeat(np.arange(len(rows)), [len(x) for x in looks])
    good, length = np.array([r["quality"] for r in rows]), np.vstack(looks)[:, -1]
    features = with_neighbours(np.vstack(looks)[:, :-1], text)
    field = fit_line_field(features, text, good[text])
    return calibrated(field, _log_odds(field.marginals(features, text)[0], text, length, len(rows)), good)


def score_documents(docs: DataFrame, field: LineField, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for better texts. A null text counts as empty.

    The score is in ``column``; a column of that name in ``docs`` is replaced.
    """
    docs = docs.drop(column)
    names = docs.columns

    def run(batches):
        for batch in batches:
            parts = [document_scores(texts, field) for _, texts in text_slices(batch.column(len(names)))]
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(parts))], [*names, column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.select("*", F.col("text").cast("string").alias("__text")).mapInArrow(run, f"{schema}, `{column}` double")


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four of five folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_documents(docs, train_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
