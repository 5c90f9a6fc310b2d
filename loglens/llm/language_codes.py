"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and any two codewords differ in about
half of them. One linear classifier a bit, over the text's byte n-grams,
predicts that bit. A text gets the language whose codeword costs least, where a
bit that a classifier is sure of costs more when it is wrong. When the runner-up
costs hardly more, the text is marked ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.textarrays import TO_LOWER, Texts, mix, text_slices

TRAINING_DOCUMENTS = 2_000
"""At most about this many documents are used for training, chosen by a hash of their id."""

FEATURE_BITS = 12
SIZES = (1, 2, 3)
UNKNOWN = "und"
AMBIGUOUS = 0.6
"""A text whose best language has a lower share of the belief than this is ambiguous."""

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language: rows of a Hadamard matrix without its constant column."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < max(2, languages) or len(matrix) < 8:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:languages, 1:] if languages <= len(matrix) else matrix[:, 1:]


def _grams(texts: Texts):
    """(feature, text) of all n-grams of bytes, A-Z lower-cased, non-letters as one space."""
    data = TO_LOWER[texts.data].copy()
    data[~_LETTER[data]] = 32
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    gram = np.zeros(len(data), np.uint64)
    for size in range(1, max(SIZES) + 1):
        gram = (gram[: len(data) - size + 1] << np.uint64(8)) | data[size - 1 :]
        if size in SIZES and len(gram):
            inside = owner[: len(gram)] == owner[size - 1 :]
            # A run of non-letters says nothing about the language.
            inside &= ((gram & np.uint64(0xFFFF)) != 0x2020) if size > 1 else (gram != 32)
            feature = mix(gram + np.uint64(size << 40)) >> np.uint64(64 - FEATURE_BITS)
            yield feature[inside].astype(np.int64), owner[: len(gram)][inside]


def gram_shares(texts: Texts) -> np.ndarray:
    """Square roots of the share of each feature among a text's n-grams."""
    width = 1 << FEATURE_BITS
    out = np.zeros(len(texts) * width, np.float32)
    for feature, owner in _grams(texts):
        out += np.bincount(owner * width + feature, minlength=len(out)).astype(np.float32)
    out = out.reshape(-1, width)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    plain = np.zeros(256, bool)
    plain[65:91] = plain[97:123] = True
    counts = np.append(0, np.cumsum(plain[texts.data]))
    found = counts[texts.offsets[1:]] > counts[texts.offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "ignore")))
    return found


@dataclass
class LanguageCodes:
    """``weights``: a column for each codeword bit; the last row is added to every text."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: float = 4.0

    def decide(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(language number, belief in it) for each row of ``shares``."""
        margins = shares @ self.weights[:-1] + self.weights[-1]
        # A bit's loss is log(1 + exp(-margin)) where the codeword's sign is the prediction's.
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).mean(2)
        belief = np.exp(-self.scale * (losses - losses.min(1, keepdims=True)))
        belief /= belief.sum(1, keepdims=True)
        return losses.argmin(1), belief.max(1)


def fit_codes(shares: np.ndarray, languages: list[str], label: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> LanguageCodes:
    """One logistic classifier for each codeword bit; every language weighs the same."""
    codes = codewords(len(languages))
    x = np.hstack([shares, np.ones((len(shares), 1), shares.dtype)])
    target = codes[label].astype(np.float32)
    weight = (len(label) / np.bincount(label, minlength=len(languages)).clip(1) / len(languages))[label][:, None] / max(1, len(label))
    weight = weight.astype(np.float32)
    weights, speed = np.zeros((x.shape[1], codes.shape[1]), np.float32), np.float32(0)
    for _ in range(steps):
        ahead = weights + np.float32(0.9) * speed
        wrong = target / (1 + np.exp(np.clip(target * (x @ ahead), -50, 50)))
        speed = np.float32(0.9) * speed + np.float32(2) * (x.T @ (weight * wrong) - np.float32(penalty) * ahead)
        weights = weights + speed
    return LanguageCodes(languages, codes, weights)


def train_languages(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageCodes | None:
    """Classifiers for the languages in ``docs`` (doc_id, text, lang); None where no row has a language and a text.

    Of each language at most about ``most`` documents divided by the number of
    languages are used.
    """
    known = docs.where("lang is not null and text is not null").select(F.xxhash64("doc_id").alias("h"), F.col("text").cast("string"), F.col("lang").cast("string"))
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return None
    languages = sorted(totals)
    share = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, min(1.0, most / len(totals) / n))))
    sample = known.where(F.pmod("h", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(0), 200_000):
                rows = [row.astype(np.float16).tobytes() for row in gram_shares(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(1).slice(first, len(texts))], ["shares", "lang"])

    rows = sample.select("text", "lang").mapInArrow(run, "shares binary, lang string").orderBy("lang", F.xxhash64("shares")).collect()
    if not rows:
        return None
    shares = np.vstack([np.frombuffer(r["shares"], np.float16) for r in rows]).astype(np.float32)
    return fit_codes(shares, languages, np.array([languages.index(r["lang"]) for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageCodes | None) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, and everywhere without a model.
    """
    names = ["doc_id", "lang_pred", "score", "ambiguous"]

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1), 400_000):
                for start in range(0, len(texts), 200):
                    ends = texts.offsets[start : start + 201]
                    part = Texts(texts.data[ends[0] : ends[-1]], ends - ends[0])
                    known = has_letter(part) & (model is not None)
                    language, belief = model.decide(gram_shares(part)) if model else (np.zeros(len(part), int), np.zeros(len(part)))
                    named = [model.languages[i] if k else UNKNOWN for i, k in zip(language, known)]
                    belief = np.where(known, belief, 0.0)
                    columns = [batch.column(0).slice(first + start, len(part)), pa.array(named, pa.string()), pa.array(belief), pa.array(belief < AMBIGUOUS)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
