"""Finding personal data by weak supervision.

Fixed patterns give the certain spans. Looser patterns give candidates, like a
telephone number without a country code. No labels say which candidates are
personal data, so several labelers vote on each: its format, the words around
it and lists of known names and numbers. Expectation-maximisation over all
candidates of a corpus estimates how reliable each labeler is, and the resulting
probabilities train a span classifier that decides on the candidates. Certain
spans always stay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import written

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Looser forms, each with the kind that it may be.
_LOOSE = (
    ("email", re.compile(r"[A-Za-z0-9._%+-]+(?: ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[A-Za-z0-9-]+)+| at [A-Za-z0-9-]+(?: dot [A-Za-z0-9-]+)+)")),
    ("phone", re.compile(r"(?<![0-9A-Za-z+.=])(?:00[1-9]|\(0?[0-9]{2,4}\)|0[0-9]{1,4})[ ./()-]*[0-9][0-9 ./()-]{4,}[0-9](?![0-9A-Za-z])")),
)

# Words that announce personal data, by kind, and words that announce other numbers.
CUES = {
    "email": ("mail", "email", "e-mail", "contact", "kontakt", "correo", "courriel", "write"),
    "phone": ("phone", "tel", "telephone", "telefon", "téléphone", "teléfono", "call", "mobile", "fax", "mobil", "handy"),
}
OTHER_CUES = ("version", "license", "order", "invoice", "isbn", "page", "section", "article", "no", "nr", "id", "date", "price", "total")

# Mail domains and dialling prefixes that are widely used.
DOMAINS = ("gmail", "yahoo", "hotmail", "outlook", "icloud", "gmx", "web", "proton", "aol", "example")
PREFIXES = ("001", "0033", "0034", "0044", "0049", "01", "02", "03", "04", "05", "06", "07", "08", "09")

LABELERS = ("format", "cue", "other cue", "known name", "length", "spacing")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the spans that the fixed patterns find, by kind and start.

    Matches of a kind are leftmost and do not overlap; a match that fails its
    check is dropped, and the search goes on behind it.
    """
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if domain and start < at:
            spans.append((0, start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    if not _DIGIT.search(text):
        return spans
    if "." in text:
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return spans


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, tuple[int, ...]]]:
    """(kind, start, end, votes) of looser spans outside the certain ones; a vote is 1 for, -1 against, 0 none."""
    found = []
    for name, pattern in _LOOSE:
        if not (_DIGIT.search(text) if name == "phone" else ("at)" in text or "at]" in text or "dot" in text)):
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            if all(end <= i or j <= start for _, i, j in taken):
                found.append((KINDS.index(name), start, end, _votes(name, text, start, end)))
    return found


def _votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    span = text[start:end]
    digits = sum("0" <= c <= "9" for c in span)
    before = re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)?", text[max(0, start - 40) : start].lower())[-4:]
    if kind == "phone":
        clean = span.lstrip("(")
        looks = 1 if 9 <= digits <= 13 else -1
        known = 1 if clean.startswith(PREFIXES) else -1
        length = 1 if 9 <= digits <= 15 else -1
    else:
        looks = 1 if "(at)" in span or "[at]" in span or " dot " in span else -1
        known = 1 if any(d in span.lower() for d in DOMAINS) else 0
        length = 1 if len(span) <= 60 else -1
    return (
        looks,
        1 if any(word in CUES[kind] for word in before) else 0,
        -1 if any(word in OTHER_CUES for word in before) else 0,
        known,
        length,
        1 if (start == 0 or text[start - 1].isspace()) and (end == len(text) or not text[end].isalnum()) else -1,
    )


@dataclass
class SpanClassifier:
    """A logistic classifier of votes; ``reliability`` has each labeler's estimated chance to vote right."""

    weights: np.ndarray
    reliability: np.ndarray

    def accepts(self, votes: tuple[int, ...]) -> bool:
        """Whether a candidate with these votes is personal data."""
        return bool((_features(np.array([votes])) @ self.weights)[0] > 0)


def _features(votes: np.ndarray) -> np.ndarray:
    return np.hstack([votes == 1, votes == -1, np.ones((len(votes), 1))]).astype(float)


def fit_votes(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> SpanClassifier:
    """Expectation-maximisation over patterns of votes, then a classifier of the probabilities found.

    Starts from labelers that are right four times in five and a prior of one
    half. Each reliability keeps ten imagined votes of that start, so that few
    candidates cannot turn a labeler round.
    """
    voted, right = votes != 0, np.full(votes.shape[1], 0.8)
    prior = 0.5
    for _ in range(steps):
        odds = np.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right))
        belief = 1 / (1 + np.exp(-odds))
        agree = np.where(votes == 1, belief[:, None], 1 - belief[:, None]) * voted
        right = np.clip((counts @ agree + 8) / (counts @ voted + 10), 0.55, 0.99)
        prior = np.clip((counts @ belief + 5) / (counts.sum() + 10), 0.05, 0.95)
    x, weights = _features(votes), np.zeros(2 * votes.shape[1] + 1)
    share = counts / max(1, counts.sum())
    for _ in range(2000):
        weights += x.T @ (share * (belief - 1 / (1 + np.exp(-x @ weights)))) - 1e-4 * weights
    return SpanClassifier(weights, right)


def _searched(batches):
    names = ["doc_id", "spans", "loose"]
    for batch in batches:
        spans, loose = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            found = certain_spans(text)
            spans.append([{"kind": k, "start": i, "end": j} for k, i, j in found])
            loose.append([{"kind": k, "start": i, "end": j, "votes": list(v)} for k, i, j, v in candidates(text, found)])
        span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
        kinds = pa.list_(pa.struct(span)), pa.list_(pa.struct([*span, ("votes", pa.list_(pa.int32()))]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kinds[0]), pa.array(loose, kinds[1])], names)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs`` (doc_id, text).

    ``base`` has the certain spans and ``spans`` also the accepted candidates, as
    arrays of (kind, start, end), in order. ``kind`` is a position in ``KINDS``,
    and places count code points. A null text counts as empty.
    """
    schema = "doc_id long, spans array<struct<kind:int,start:long,end:long>>, loose array<struct<kind:int,start:long,end:long,votes:array<int>>>"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = written(docs.mapInArrow(_searched, schema), "personal-data")
    patterns = found.select(F.explode("loose.votes").alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([r["votes"] for r in patterns]).reshape(-1, len(LABELERS))
    model = fit_votes(votes, np.array([r["count"] for r in patterns], float))
    good = [F.array(*(F.lit(int(v)) for v in row)) for row in votes if model.accepts(tuple(row))]
    accepted = F.filter("loose", lambda c: F.array_contains(F.array(*good), c["votes"])) if good else F.slice("loose", 1, 0)
    plain = F.transform(accepted, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("doc_id", F.array_sort("spans").alias("base"), F.array_sort(F.concat("spans", plain)).alias("spans"))


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
