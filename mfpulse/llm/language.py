"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm.tables import keep
from mfpulse.llm.words import LOWER, PUNCTUATION, text_slices

UNDETERMINED = "und"
SUBWORD_BYTES = (3, 4)
BUCKET_BITS = 16
DIMENSION = 16
EPOCHS = 8
LEARNING_RATE = 0.5
SAMPLE_PER_LANGUAGE = 800
#: Share of rightly identified texts that calibration may reject.
REJECTED_SHARE = 0.001

RESULT = "lang_pred string, score double, accepted boolean"


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the subwords of every text, and where each text's begin.

    A subword is three or four bytes of a word, the space before and after it
    included.  Punctuation counts as space, and A-Z are lower-cased.
    """
    rows = len(bounds) - 1
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    spaced = np.full(len(data) + 2 * rows + 4, 32, np.uint32)
    spaced[np.arange(len(data)) + 2 * owner + 1] = np.where(PUNCTUATION, 32, LOWER)[data]
    letter = spaced != 32
    edges = bounds + 2 * np.arange(rows + 1)
    found, places = [], []
    for n in SUBWORD_BYTES:
        size = len(spaced) - 4
        within, value = np.ones(size, bool), np.full(size, n, np.uint32)
        for k in range(n):
            value = value * np.uint32(0x01000193) + spaced[k:k + size]
            if 0 < k < n - 1:
                within &= letter[k:k + size]
        at = np.flatnonzero(within)
        found.append(((value[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
        places.append(at)
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(found)[order], np.searchsorted(np.concatenate(places)[order], edges)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``table`` has each subword's contribution to the score of each language, embeddings and weights multiplied out."""

    languages: list[str]
    table: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        found, first = subwords(data, bounds)
        sums = np.zeros((len(bounds) - 1, len(self.languages)))
        some = np.diff(first) > 0
        if some.any():
            sums[some] = np.add.reduceat(self.table[found], first[:-1][some], axis=0, dtype=np.float64)
        scores = self.sharpness * sums / np.maximum(1, np.diff(first))[:, None]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        languages, scores, accepted = [], [], []
        for rows, data, bounds in text_slices(texts):
            odds = self.probabilities(data, bounds) if self.languages else np.zeros((len(bounds) - 1, 1))
            best, top = odds.argmax(axis=1), odds.max(axis=1)
            ascii_letter = np.concatenate(([0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))))
            known = ascii_letter[bounds[1:]] > ascii_letter[bounds[:-1]]
            for i in np.flatnonzero(~known):
                known[i] = has_letter(texts[rows.start + int(i)].as_py())
            known &= bool(self.languages)
            languages += [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores.append(np.where(known, top, 0.0))
            accepted.append(known & (top >= self.threshold))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(np.concatenate([*scores, np.empty(0)])),
             pa.array(np.concatenate([*accepted, np.empty(0, bool)]))], names=["lang_pred", "score", "accepted"])


def _descend(bags: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, languages: int) -> np.ndarray:
    """Train embeddings and softmax weights by stochastic gradient descent; returns their product."""
    rng = np.random.default_rng(7)
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSION)) / DIMENSION
    weights = rng.uniform(-1, 1, (DIMENSION, languages)) / DIMENSION
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for row in rng.permutation(len(bags)):
            buckets, shares = bags[row]
            hidden = shares @ embeddings[buckets]
            scores = hidden @ weights
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[wanted[row]] -= 1
            step = weights @ error
            weights -= rate * np.outer(hidden, error)
            embeddings[buckets] -= rate * 10 * np.outer(shares, step)
    return embeddings @ weights


def _bags(texts: pa.Array) -> pa.Array:
    """Distinct subword buckets of each text with their counts: at most one entry a bucket, however long the text."""
    bags = []
    for _, data, bounds in text_slices(texts):
        found, first = subwords(data, bounds)
        for a, b in zip(first, first[1:]):
            buckets, counts = np.unique(found[a:b], return_counts=True)
            bags.append({"buckets": buckets, "counts": counts})
    return pa.array(bags, pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


def _sampled_bags(docs: DataFrame, text_column: str, lang_column: str, sample_per_language: int) -> DataFrame:
    """``lang, source, buckets, counts`` of the sampled texts and their excerpts.

    Declared non-deterministic, the function that counts subwords runs once for
    both the filter on its result and the result.  Otherwise each task would
    run it twice, in two Python processes that stay in memory afterwards.
    """
    rows = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        "text is not null and lang is not null")
    picked = F.rand(seed=11) < sample_per_language / F.col("rows")
    # a table of known size: Spark broadcasts it if it is small, which spares shuffling the texts
    languages = keep(rows.groupBy("lang").agg(F.count("*").alias("rows")), "languages")
    sample = rows.join(languages, "lang").where(picked)
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    excerpt = lambda part, length: F.array_join(
        F.slice(words, 1 + F.floor(F.size(words) * part).cast("int"), F.lit(length)), " ")
    pieces = F.explode(F.array("text", excerpt(1 / 3, 2), excerpt(2 / 3, 6)))
    bag = F.arrow_udf(_bags, "buckets array<int>, counts array<int>").asNondeterministic()
    return (sample.select("lang", F.xxhash64("text").alias("source"), pieces.alias("piece"))
            .select("lang", "source", bag("piece").alias("bag")).select("lang", "source", "bag.*")
            .where(F.size("buckets") > 0))


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages named in ``docs`` from about ``sample_per_language`` rows of each, picked at random.

    Every sampled text is learned from whole and through two short excerpts,
    so that short texts are known too.  A fifth of the sample is set aside to
    calibrate the probabilities and the threshold for rejection.  Rows without
    a text or language are left out; without any row the model knows nothing.
    """
    bags = _sampled_bags(docs, text_column, lang_column, sample_per_language)
    table = bags.toArrow().combine_chunks().sort_by([("source", "ascending"), ("lang", "ascending")])
    if not table.num_rows:
        return LanguageModel([], np.zeros((1, 1)))
    languages, wanted = np.unique(table["lang"].to_numpy().astype(str), return_inverse=True)
    languages = languages.tolist()
    lists = [table[n].combine_chunks() for n in ("buckets", "counts")]
    cuts = np.cumsum(lists[0].value_lengths().to_numpy())[:-1]
    buckets, counts = (np.split(column.flatten().to_numpy(), cuts) for column in lists)
    bags = [(b, c / c.sum()) for b, c in zip(buckets, counts)]
    aside = table["source"].to_numpy() % 5 == 0
    learned = np.flatnonzero(~aside) if not aside.all() else np.arange(len(bags))
    model = LanguageModel(languages, _descend([bags[i] for i in learned], wanted[learned], len(languages)))
    if aside.any():
        _calibrate(model, [bags[i] for i in np.flatnonzero(aside)], wanted[aside])
    model.table = model.table.astype(np.float32)
    return model


def _calibrate(model: LanguageModel, bags: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray) -> None:
    """Choose the sharpness under which the set-aside texts are likeliest, then the threshold."""
    raw = np.array([shares @ model.table[buckets] for buckets, shares in bags])

    def odds(sharpness: float) -> np.ndarray:
        scores = np.exp(sharpness * (raw - raw.max(axis=1, keepdims=True)))
        return scores / scores.sum(axis=1, keepdims=True)

    rows = np.arange(len(wanted))
    model.sharpness = min(np.geomspace(0.1, 10, 41), key=lambda s: -np.log(odds(s)[rows, wanted] + 1e-12).mean())
    final = odds(model.sharpness)
    right = final.max(axis=1)[final.argmax(axis=1) == wanted]
    model.threshold = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0


def language_of(text: Column, model: LanguageModel) -> Column:
    """The predicted language of each whole text, its probability, and whether it is likely enough to accept.

    A null text, or one without any letter, is ``und`` with score 0 and not accepted.
    """
    return F.arrow_udf(model.predict, RESULT).asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen a held-out quarter of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
