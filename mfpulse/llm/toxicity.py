"""Toxicity categories of documents by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm.words import LOWER, PUNCTUATION, span_hashes, text_slices, word_spans

SAMPLE_PER_CLASS = 4000
FOLDS = 4
STEPS = 120
RIDGE = 1e-3
#: A word is a feature if its log-likelihood ratio between the classes reaches this (chance: about 1 in 10^6).
LEAST_EVIDENCE = 24.0
#: Rejected documents must be right this often among out-of-fold predictions.
PRECISION = 0.95

RESULT = "probabilities array<double>, rejected boolean"


def word_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word hash and count of every distinct lower-cased word of each text."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, PUNCTUATION)
    words = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    order = np.lexsort((words, owner))
    owner, words = owner[order], words[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], words[at], np.diff(np.append(at, len(words)))


@dataclass
class Texts:
    """Sparse rows: entry i says that text ``row[i]`` has word ``word[i]`` with strength ``value[i]``."""

    size: int
    row: np.ndarray
    word: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, size: int, row: np.ndarray, word: np.ndarray, count: np.ndarray) -> Texts:
        """The strength of a word is the root of its share of the text, so every text has length one."""
        total = np.bincount(row, count, size)
        return cls(size, row, word, np.sqrt(count / total[row]))

    def score(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if not len(words):
            return np.zeros(self.size)
        at = np.minimum(np.searchsorted(words, self.word), len(words) - 1)
        hit = words[at] == self.word
        return np.bincount(self.row[hit], self.value[hit] * weights[at[hit]], self.size)


@dataclass
class Link:
    """One classifier of the chain: weights of words and of the earlier categories' probabilities."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, texts: Texts, before: np.ndarray) -> np.ndarray:
        score = texts.score(self.words, self.weights) + before @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _evident_words(texts: Texts, wanted: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Words whose presence differs between the classes far beyond chance, sorted."""
    kept = use[texts.row]
    words, number = np.unique(texts.word[kept], return_inverse=True)
    positive = wanted[texts.row[kept]] > 0
    both = np.bincount(number, minlength=len(words)).astype(float)
    seen = np.bincount(number, positive, minlength=len(words))
    ones, rows = float(wanted[use].sum()), float(use.sum())
    evidence = np.zeros(len(words))
    for count, of, share in ((seen, ones, both / rows), (both - seen, rows - ones, both / rows)):
        for n, expected in ((count, of * share), (of - count, of * (1 - share))):
            evidence += 2 * np.where(n > 0, n * np.log(np.maximum(n, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return words[evidence >= LEAST_EVIDENCE]


def _fit(texts: Texts, before: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> Link:
    """Logistic regression by accelerated gradient descent over the rows of positive weight."""
    use = weight > 0
    words = _evident_words(texts, np.where(use, wanted, 0), use)
    at = np.minimum(np.searchsorted(words, texts.word), max(0, len(words) - 1))
    hit = (words[at] == texts.word if len(words) else np.zeros(len(texts.word), bool)) & use[texts.row]
    row, column, value = texts.row[hit], at[hit], texts.value[hit] * 10
    dense = np.column_stack([before, np.ones(texts.size)])
    beta = np.zeros(len(words) + dense.shape[1])
    ahead, share = beta.copy(), weight / max(weight.sum(), 1e-9)
    rate = 4 / (100 + dense.shape[1])
    for step in range(STEPS):
        score = np.bincount(row, value * ahead[column], texts.size) + dense @ ahead[len(words):]
        error = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - wanted)
        slope = np.concatenate([np.bincount(column, value * error[row], len(words)), error @ dense])
        slope[:-1] += RIDGE * ahead[:-1]
        new = ahead - rate * 10 * slope
        ahead = new + step / (step + 3) * (new - beta)
        beta = new
    return Link(words, 10 * beta[:len(words)], beta[len(words):-1], float(beta[-1]))


@dataclass
class ToxicityChain:
    """Classifiers in their order, and the probability of the last category from which a text is rejected."""

    categories: list[str]
    links: list[Link] = field(default_factory=list)
    threshold: float = 1.0

    def probabilities(self, texts: Texts) -> np.ndarray:
        found = np.zeros((texts.size, 0))
        for link in self.links:
            found = np.column_stack([found, link.probability(texts, found)])
        return found

    def predict(self, column: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(self.links)))]
        for _, data, bounds in text_slices(column):
            found.append(self.probabilities(Texts.of(len(bounds) - 1, *word_counts(data, bounds))))
        found = np.concatenate(found)
        rejected = found[:, -1] >= self.threshold if self.links else np.zeros(len(column), bool)
        lists = pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * len(self.links), found.ravel())
        return pa.StructArray.from_arrays([lists, pa.array(rejected)], names=["probabilities", "rejected"])


def fit_chain(texts: Texts, wanted: np.ndarray, weight: np.ndarray, categories: Sequence[str]) -> ToxicityChain:
    """Train one classifier per column of ``wanted`` (null labels are NaN), each on the words and the earlier probabilities.

    The earlier probabilities come from models that have not seen the text:
    each fold is predicted by a model of the other folds.  Used as trained on,
    they would look better than they are on new texts.
    """
    chain, before = ToxicityChain(list(categories)), np.zeros((texts.size, 0))
    fold = np.arange(texts.size) % FOLDS
    for k in range(wanted.shape[1]):
        labelled, target = weight * ~np.isnan(wanted[:, k]), np.nan_to_num(wanted[:, k])
        unseen = np.zeros(texts.size)
        for f in range(FOLDS):
            link = _fit(texts, before, target, labelled * (fold != f))
            unseen[fold == f] = link.probability(texts, before)[fold == f]
        chain.links.append(_fit(texts, before, target, labelled))
        before = np.column_stack([before, unseen])
    order = np.argsort(-before[:, -1], kind="stable")
    hits, rows = np.cumsum((labelled * target)[order]), np.cumsum(labelled[order])
    good = np.flatnonzero((hits >= PRECISION * rows) & (hits > 0))
    chain.threshold = float(before[order[good[-1]], -1]) if len(good) else 1.0
    return chain


def _entries(column: pa.Array) -> pa.Array:
    parts = [(b - a, *word_counts(data, bounds)) for rows, data, bounds in text_slices(column)
             for a, b in [(rows.start, rows.stop)]]
    if not parts:
        return pa.array([], pa.struct([("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]))
    ends = np.cumsum(np.concatenate([np.bincount(row, minlength=size) for size, row, _, _ in parts]))
    bounds = np.concatenate(([0], ends)).astype(np.int32)
    words = np.concatenate([word for _, _, word, _ in parts]).view(np.int64)
    counts = np.concatenate([count for *_, count in parts]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(bounds, words), pa.ListArray.from_arrays(bounds, counts)], names=["words", "counts"])


def _sample(table: pa.Table) -> Texts:
    """The texts in the order of their ids, without the words that fewer than three of them have."""
    rank = np.empty(table.num_rows, np.int32)
    rank[np.argsort(table["doc_id"].to_numpy(), kind="stable")] = np.arange(table.num_rows)
    sizes = np.concatenate([c.value_lengths().to_numpy() for c in table["words"].chunks])
    row = np.repeat(rank, sizes)
    word, count = (np.concatenate([c.flatten().to_numpy() for c in table[n].chunks]) for n in ("words", "counts"))
    word = word.view(np.uint64)
    length = np.bincount(row, count, table.num_rows)
    ordered = np.sort(word)
    common = ordered[:-2][ordered[2:] == ordered[:-2]]
    common = common[np.append(True, common[1:] != common[:-1])[:len(common)]]
    at = np.minimum(np.searchsorted(common, word), max(0, len(common) - 1))
    kept = common[at] == word if len(common) else np.zeros(len(word), bool)
    row, word, count = row[kept], word[kept], count[kept]
    return Texts(table.num_rows, row, word, np.sqrt(count / length[row]))


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id",
          text_column: str = "text", sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityChain:
    """Learn the 0/1 columns ``categories`` of ``labels`` in their order; the last one decides rejection.

    At most ``sample_per_class`` labelled documents of either value of the last
    category are learned from, weighted back to their true shares.  Documents
    without that label or without text are left out; with no documents left,
    nothing is ever rejected.
    """
    last = F.col(categories[-1])
    labels = labels.select(F.col(id_column).alias("doc_id"), *categories).where(last.isin(0, 1))
    shares = {r[0]: r[1] for r in labels.groupBy(last).agg(F.count("*")).collect()}
    picked = [labels.where(last == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
              for value in (0, 1)]
    entries = F.arrow_udf(_entries, "words array<bigint>, counts array<int>")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("text is not null")
    table = (texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
             .withColumn("entries", entries("text")).select("doc_id", *categories, "entries.*").toArrow())
    if not table.num_rows:
        return ToxicityChain(list(categories))
    sample = _sample(table)
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    wanted = np.column_stack([table[c].cast(pa.float64()).to_numpy() for c in categories])[order]
    del table
    taken = {value: max(1, int((wanted[:, -1] == value).sum())) for value in (0, 1)}
    weight = np.array([shares.get(int(v), 0) / taken[int(v)] for v in wanted[:, -1]])
    return fit_chain(sample, wanted, weight, categories)


def toxicity_of(text: Column, chain: ToxicityChain) -> Column:
    """Probabilities of the chain's categories for each whole text, and whether it is rejected.

    A null or empty text has no words and gets what the classifiers give without any.
    """
    return F.arrow_udf(chain.predict, RESULT).asNondeterministic()(text)


#: Whether a text is well written is predicted first and helps to tell insults from noise.
CATEGORIES = ("quality", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each labelled category for every document, and whether it is rejected as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chain = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), CATEGORIES)
    found = docs.select("doc_id", toxicity_of(F.col("text"), chain).alias("found"))
    return found.select("doc_id", *[F.get("found.probabilities", F.lit(k)).alias(f"{c}_probability")
                                    for k, c in enumerate(CATEGORIES)], "found.rejected")
