"""Score texts with an n-gram model kept in Elias-Fano tries.

The model is a smoothed bigram model of whole texts, learned and queried in
shards, so that neither the counts nor the model have to fit one machine:

1. Documents are turned into blocks of word numbers, each with the hashes of
   its distinct words.
2. Every block sends its distinct word pairs, with how often they occur in
   training texts, to the shards of their first words.
3. A shard adds up the counts, builds its part of the trie and answers every
   block in the order of its questions.
4. Every block puts the answers together and adds up its texts.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm.tables import keep
from mfpulse.llm.words import LOWER, mix, span_hashes, text_slices, word_spans

#: Tokens of one block and, on average, of one shard.
BLOCK_TOKENS = 1 << 20
#: Blocks that a task holds in memory at once when it writes or reads them.
BLOCKS_PER_FILE = 2
#: Weight of the word's own frequency in the smoothing, in tokens.
PRIOR_TOKENS = 200.0
#: Steps of the quantised probabilities in a unit of log10; 16 bits then reach below one in any 64-bit count.
STEPS = 1700
#: A word with a larger share of all tokens is spread over several shards; there are fewer than this many.
FREQUENT = 4096
BEFORE, END = np.uint64(0x5EED), np.uint64(0xE0D)

BLOCKS = ("block long, doc_id array<long>, learn array<boolean>, length array<int>, words array<long>, "
          "tokens array<int>, frequent array<long>, times array<long>, all_tokens long, tokens_learned long, docs_learned long")
QUESTIONS = "shard long, block long, contexts array<long>, seen array<int>, followers array<int>, next array<int>, times array<int>"
ANSWERS = "block long, shard long, known_words long, seen array<long>, codes array<short>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class EliasFano:
    """A rising sequence of integers in about two bits each plus their low bits, searched in place.

    The low bits lie in byte planes.  The high part of element i sets the bit
    at that part plus i, so the elements of one high part stand between two
    zeros.  Everything lies in one memory map.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) + 1 if self.size else 1
        self.shift = np.uint64(max(0, (top // max(1, self.size)).bit_length() - 1))
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros(self.size + (top >> int(self.shift)) + 2, bool)
        bits[high + np.arange(self.size)] = True
        self.planes = -(-int(self.shift) // 8)
        parts = [np.packbits(bits)] + [(values >> np.uint64(8 * k)).astype(np.uint8) for k in range(self.planes)]
        self.bits, self.upper = len(bits), len(parts[0])
        self.map = mmap.mmap(-1, max(1, sum(map(len, parts))))
        for part in parts:
            self.map.write(part.tobytes())

    def _low(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros(len(at), np.uint64)
        for k in range(self.planes):
            plane = np.frombuffer(self.map, np.uint8, self.size, self.upper + k * self.size)
            value |= plane[at].astype(np.uint64) << np.uint64(8 * k)
        return value & ((np.uint64(1) << self.shift) - np.uint64(1))

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first element of the same high part that is not below each value, and whether it equals it."""
        wanted = wanted.astype(np.uint64)
        zeros = np.flatnonzero(np.unpackbits(np.frombuffer(self.map, np.uint8, self.upper), count=self.bits) == 0)
        high = np.minimum(wanted >> self.shift, np.uint64(len(zeros) - 1)).astype(np.int64)
        begin = np.where(high > 0, zeros[high - 1] - high + 1, 0)
        stop = zeros[high] - high
        low = wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        end, open_ = stop.copy(), np.flatnonzero(begin < stop)
        while len(open_):
            middle = (begin[open_] + end[open_]) // 2
            below = self._low(middle) < low[open_]
            begin[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[begin[open_] < end[open_]]
        equal = begin < stop
        equal[equal] = self._low(begin[equal]) == low[equal]
        return begin, equal & (wanted >> self.shift == high.astype(np.uint64))


class Trie:
    """Words, and under each the words seen after it with their quantised smoothed probabilities.

    A follower is kept as a 32-bit number that holds only under its word, after
    the number of that word, so the level rises throughout and a follower is
    found by a successor search in its word's part.
    """

    def __init__(self, contexts: np.ndarray, seen: np.ndarray, pairs: np.ndarray, times: np.ndarray, prior: float):
        self.contexts, self.followers = EliasFano(contexts), EliasFano(pairs)
        share = times / (seen[(pairs >> np.uint64(32)).astype(np.int64)] + prior)
        codes = np.clip(np.rint(-np.log10(share) * STEPS), 0, 32_766) + 1
        self.codes = mmap.mmap(-1, max(1, 2 * len(codes)))
        self.codes.write(codes.astype(np.int16).tobytes())

    def context(self, words: np.ndarray) -> np.ndarray:
        return self.contexts.successor(words)[0]

    def code(self, pairs: np.ndarray) -> np.ndarray:
        """The quantised probability of each pair; 0 if it was not seen."""
        if not self.followers.size:
            return np.zeros(len(pairs), np.int16)
        at, found = self.followers.successor(pairs)
        codes = np.frombuffer(self.codes, np.int16)
        return np.where(found, codes[np.minimum(at, len(codes) - 1)], 0).astype(np.int16)


def _lists(values: np.ndarray, sizes: list[int], kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), pa.array(values, kind))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of the texts; the end of each text counts as a token, with the last number."""
    first, held, ids, learn, hashes, sizes = TaskContext.get().partitionId() << 32, 0, [], [], [], []

    def block() -> pa.RecordBatch:
        flat, length = np.concatenate(hashes), np.concatenate(sizes)
        words, tokens, count = np.unique(flat, return_inverse=True, return_counts=True)
        usual = count * FREQUENT >= len(flat)
        learned = np.array(learn, bool)
        numbers = [first, len(flat), int(length[learned].sum()), int(learned.sum())]
        columns = [[numbers[0]], pa.array([ids], pa.list_(pa.int64())), [learned.tolist()],
                   _lists(length, [len(length)], pa.int32()), _lists(words.view(np.int64), [len(words)], pa.int64()),
                   _lists(tokens, [len(tokens)], pa.int32()),
                   _lists(words[usual].view(np.int64), [int(usual.sum())], pa.int64()),
                   _lists(count[usual], [int(usual.sum())], pa.int64()), *[[n] for n in numbers[1:]]]
        return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                               names=[c.split()[0] for c in BLOCKS.split(", ")])

    for batch in batches:
        for rows, data, bounds in text_slices(batch.column(1)):
            data = LOWER[data]
            starts, ends, begin = word_spans(data, bounds)
            hashes.append(np.insert(span_hashes(data, starts, ends), begin[1:], END))
            sizes.append(np.diff(begin) + 1)
            ids += batch.column(0)[rows].to_pylist()
            learn += batch.column(2)[rows].to_pylist()
            held += len(hashes[-1])
            if held >= BLOCK_TOKENS:
                yield block()
                first, held, ids, learn, hashes, sizes = first + 1, 0, [], [], [], []
    if ids:
        yield block()


@dataclass
class Questions:
    """The distinct word pairs of a block in the order of their shards, first words and followers."""

    words: np.ndarray
    tokens: np.ndarray
    learned: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Questions:
        words = np.append(np.asarray(row["words"]).view(np.uint64), BEFORE)
        length = np.asarray(row["length"])
        opens = np.cumsum(length) - length
        return cls(words, np.asarray(row["tokens"]).astype(np.int64), np.repeat(np.asarray(row["learn"]), length), opens)

    def ask(self, shards: int, spread: dict[int, int]) -> None:
        """``spread``: over how many shards the followers of frequent words go."""
        before = np.concatenate(([0], self.tokens[:-1]))
        before[self.opens] = len(self.words) - 1
        pairs, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.before, after = pairs // len(self.words), pairs % len(self.words)
        parts = np.array([spread.get(w, 1) for w in self.words.tolist()]) if spread else np.ones(len(self.words), int)
        relative = mix(self.words[self.before] * np.uint64(3) ^ mix(self.words[after]))
        slot = (relative & np.uint64(0xFFFF)).astype(np.int64) % parts[self.before]
        self.shard = ((mix(self.words)[self.before] >> np.uint64(8)).astype(np.int64) + slot) % shards
        self.next = relative >> np.uint64(32)
        self.order = np.lexsort((self.next, self.words[self.before], self.shard))
        times = np.bincount(self.pair_of, self.learned, len(pairs)).astype(np.int64)[self.order]
        self.times, self.next = times, self.next[self.order]
        shard, context = self.shard[self.order], self.before[self.order]
        new = np.ones(len(pairs), bool)
        new[1:] = (shard[1:] != shard[:-1]) | (context[1:] != context[:-1])
        self.first = np.flatnonzero(new)
        self.context, self.context_shard, self.pair_shard = context[self.first], shard[self.first], shard
        self.followers = np.diff(np.append(self.first, len(pairs)))
        own = np.bincount(before, self.learned, len(self.words)).astype(np.int64)
        self.seen = own[self.context]


def _count_learned(spread: dict[int, int]):
    """How often each of the spread words occurs in the training texts of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.array(list(spread), np.uint64)
        for batch in batches:
            for row in range(batch.num_rows):
                words, tokens, length, learn = (batch.column(n)[row].values.to_numpy(zero_copy_only=False)
                                                for n in ("words", "tokens", "length", "learn"))
                times = np.bincount(tokens, np.repeat(learn, length), len(words)).astype(np.int64)
                found = np.isin(words.view(np.uint64), wanted) & (times > 0)
                yield pa.record_batch([pa.array(words[found]), pa.array(times[found])], names=["word", "times"])

    return run


def _ask(shards: int, spread: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked = Questions.of({n: batch.column(n)[row].values.to_numpy(zero_copy_only=False)
                                      for n in ("words", "tokens", "length", "learn")})
                asked.ask(shards, spread)
                to, contexts = np.unique(asked.context_shard, return_counts=True)
                pairs = np.unique(asked.pair_shard, return_counts=True)[1]
                yield pa.record_batch([
                    pa.array(to), pa.array(np.full(len(to), batch.column("block")[row].as_py())),
                    _lists(asked.words[asked.context].view(np.int64), contexts, pa.int64()),
                    _lists(asked.seen, contexts, pa.int32()), _lists(asked.followers, contexts, pa.int32()),
                    _lists(asked.next.astype(np.uint32).view(np.int32), pairs, pa.int32()),
                    _lists(asked.times, pairs, pa.int32())], names=[c.split()[0] for c in QUESTIONS.split(", ")])

    return run


def _answer(totals: dict[int, int], prior: float):
    """Build the trie of a shard from the counts of all blocks, then look up the pairs of every block.

    ``totals``: how often the words occur whose followers are spread over
    shards.  A shard hears of them only from blocks with a follower for it.
    """
    def run(key: tuple, asked: pa.Table) -> pa.Table:
        asked = asked.combine_chunks()
        column = {n: asked[n].combine_chunks() for n in ("contexts", "seen", "followers", "next", "times")}
        flat = {n: c.flatten().to_numpy(zero_copy_only=False) for n, c in column.items()}
        words = flat["contexts"].view(np.uint64)
        contexts, number = np.unique(words, return_inverse=True)
        seen = np.bincount(number, flat["seen"], len(contexts)).astype(np.int64)
        frequent = np.isin(contexts, np.array(list(totals), np.uint64))
        seen[frequent] = [totals[word] for word in contexts[frequent].tolist()]
        follower = flat["next"].view(np.uint32).astype(np.uint64)
        learned = flat["times"] > 0
        pair = (np.repeat(number, flat["followers"]).astype(np.uint64) << np.uint64(32)) | follower
        pairs, place = np.unique(pair[learned], return_inverse=True)
        trie = Trie(contexts, seen, pairs, np.bincount(place, flat["times"][learned], len(pairs)), prior)
        at = trie.context(words)
        codes = trie.code((np.repeat(at, flat["followers"]).astype(np.uint64) << np.uint64(32)) | follower)
        sizes = [column[n].value_lengths().to_numpy() for n in ("contexts", "next")]
        counted = np.zeros(asked.num_rows, np.int64)
        counted[0] = int((seen[~frequent] > 0).sum())
        return pa.table([asked["block"], asked["shard"], pa.array(counted), _lists(seen[at], sizes[0], pa.int64()),
                         _lists(codes, sizes[1], pa.int16())], names=[c.split()[0] for c in ANSWERS.split(", ")])

    return run


def _add_up(shards: int, spread: dict[int, int], tokens: int, docs: int, words: int, prior: float):
    def run(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard").combine_chunks()
        ids, held, asked = [], [], []
        row = block.slice(0, 1).combine_chunks()
        asked = Questions.of({n: row[n].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                              for n in ("words", "tokens", "length", "learn")})
        ids, held = row["doc_id"].combine_chunks().flatten(), ~row["learn"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        asked.ask(shards, spread)
        seen = np.zeros(len(asked.words), np.int64)
        seen[asked.context] = answers["seen"].combine_chunks().flatten().to_numpy()
        codes = np.zeros(len(asked.order), np.int64)
        codes[asked.order] = answers["codes"].combine_chunks().flatten().to_numpy()
        count = seen.copy()
        count[np.flatnonzero(asked.words[:-1] == END)] = docs
        alone = (count + 1) / (tokens + words + 1)
        before, token = asked.before[asked.pair_of], asked.tokens
        share = np.where(codes > 0, 10.0 ** (-(codes - 1) / STEPS), 0.0)
        smooth = np.log10(share[asked.pair_of] + prior / (seen[before] + prior) * alone[token])
        add = lambda values: np.add.reduceat(values, asked.opens)
        return pa.table({"doc_id": ids, "held_out": held, "n_tokens": add(np.ones(len(token), np.int64)),
                         "n_known": add((count[token] > 0).astype(np.int64)), "base_score": add(np.log10(alone)[token]),
                         "score": add(smooth)})

    return run


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
                prior: float = PRIOR_TOKENS) -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` is true.

    One row per row of ``docs``: ``doc_id``, ``held_out`` (not learned from),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``, the log10 probabilities by single words and by
    the model.  A-Z are lower-cased, words are split at white space, and the
    end of a text is a token.  A null or empty text has that token only.

    The probability of a word after another is its share among the followers
    in training, mixed with its own smoothed frequency; the rarer the first
    word, the more the latter counts.  Where nothing is learned, every score
    comes from an empty count.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = keep(rows.mapInArrow(_to_blocks, BLOCKS), "ngram-blocks", BLOCKS_PER_FILE)
    everything, tokens, documents = (n or 0 for n in blocks.agg(
        F.sum("all_tokens"), F.sum("tokens_learned"), F.sum("docs_learned")).first())
    shards = max(1, -(-everything // BLOCK_TOKENS))
    often = blocks.select(F.explode(F.arrays_zip("frequent", "times")).alias("word")).groupBy("word.frequent").agg(
        F.sum("word.times").alias("times")).where(F.col("times") * FREQUENT >= everything)
    spread = {np.int64(r[0]).view(np.uint64).item(): min(shards, -(-2 * shards * r[1] // everything)) for r in often.collect()}
    spread[int(BEFORE)] = min(shards, 8)
    learned = blocks.select("words", "tokens", "length", "learn").mapInArrow(_count_learned(spread), "word long, times long")
    totals = dict.fromkeys(spread, 0) | {np.int64(r[0]).view(np.uint64).item(): r[1] for r in learned.groupBy("word").agg(
        F.sum("times")).collect()} | {int(BEFORE): documents}
    known = sum(times > 0 for word, times in totals.items() if word not in (int(BEFORE), int(END)))
    questions = blocks.select("block", "words", "tokens", "length", "learn").mapInArrow(_ask(shards, spread), QUESTIONS)
    answers = keep(questions.groupBy("shard").applyInArrow(_answer(totals, prior), ANSWERS), "ngram-answers")
    words = (answers.agg(F.sum("known_words")).first()[0] or 0) + known + min(1, documents)
    scores = (blocks.select("block", "doc_id", "learn", "length", "words", "tokens").groupBy("block")
              .cogroup(answers.groupBy("block"))
              .applyInArrow(_add_up(shards, spread, tokens, documents, words, prior), SCORES))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model that a seventh of them is held out of."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
