"""Align the tokens of two tokenizers and count which ids stand for the same text.

Most tokens have the same bytes in both vocabularies and stand alone against
each other.  A map from ids of the first tokenizer to ids of the second
recognises these links, and a vector as long as the vocabulary counts them.
Only the other links are shuffled to be counted.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mfpulse.llm.packing import byte_alphabet
from mfpulse.llm.tables import keep
from mfpulse.llm.words import text_slices

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 4 << 20

COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ALIGNED = f"block long, {COUNTS}, pairs binary, times binary"
PAIRS = "block long, pair long, docs long"
SCORED = f"{COUNTS}, n_best long, count_sum long"

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder overflows its stack on long runs of white space.
LONG_SPACE = re.compile(r"\s{2000}")


@dataclass
class Alignment:
    """Per text: numbers of ids, groups and links, and a hash of the groups; and its distinct links with their numbers."""

    counts: list[tuple[int, int, int, int, str]]
    links: list[tuple[np.ndarray, np.ndarray]]


def _ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The bytes of every ordinary id of a byte-level tokenizer, whose ids are in the order of their merges."""
    byte_of = {character: byte for byte, character in byte_alphabet().items()}
    special = tokenizer.get_added_tokens_decoder()
    return {bytes(map(byte_of.get, token)): number for token, number in tokenizer.get_vocab().items() if number not in special}


class Aligner:
    """Aligns the ids of two tokenizers; each text is read with a space before it.

    A link between two ids is numbered ``id_a * size_b + id_b``.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.tokenizer = Tokenizer.from_file(byte_path)
        self.tokenizer.encode_special_tokens = True
        ranks = _ranks(self.tokenizer)
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.size_a, self.size_b = self.tokenizer.get_vocab_size(), self.pieces.vocab_size()
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(self.pieces.id_to_piece(list(range(self.size_b))))]
        plain = {name: i for i, name in enumerate(self.bytes_b) if not self.pieces.is_byte(i) and not self.pieces.is_control(i)}
        #: The id of the second tokenizer with the same bytes, or -1.
        self.same = np.full(self.size_a, -1)
        self.lengths_a = np.zeros(self.size_a, np.int64)
        for name, number in ranks.items():
            self.same[number] = plain.get(name, -1)
            self.lengths_a[number] = len(name)
        self.lengths_b = np.array(list(map(len, self.bytes_b)))
        #: Every id as it is written within a group, and at the end of its side of a group.
        self.written = [f"{i}{mark}".encode() for size, end in ((self.size_a, "|"), (self.size_b, ";"))
                        for i in range(size) for mark in (",", end)]

    def _encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)
        return np.array(self.encoder.encode_ordinary(text), np.int64)

    def align(self, texts: list[str | None]) -> Alignment:
        result = Alignment([(0, 0, 0, 0, "")] * len(texts), [(np.empty(0, np.int64),) * 2] * len(texts))
        rows, a, b = [], [], []
        some = [row for row, text in enumerate(texts) if text]
        for row, ids in zip(some, self.pieces.encode([texts[row] for row in some], num_threads=1) if some else []):
            spelled = " " + texts[row]
            if b"".join(map(self.bytes_b.__getitem__, ids)) == spelled.encode():
                rows.append(row)
                a.append(self._encode(spelled))
                b.append(np.array(ids, np.int64))
        if rows:
            self._link(rows, a, b, result)
        return result

    def _link(self, rows: list[int], a: list[np.ndarray], b: list[np.ndarray], result: Alignment) -> None:
        """Align all texts as if they were one: each ends at the same byte in both."""
        n_a, n_b = (np.array(list(map(len, side))) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        reached = np.zeros((2, ends_a[-1] + 1), bool)
        reached[0, ends_a] = reached[1, ends_b] = True
        last_a, last_b = reached[1, ends_a], reached[0, ends_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        text = np.repeat(np.arange(len(rows)), n_a)[first_a]

        alone = (in_a == 1) & (in_b == 1)
        single = text[alone], a[first_a[alone]], b[first_b[alone]], np.ones(alone.sum(), np.int64)
        several = self._products(text, ~alone, (group_a, a), (group_b, b))
        texts, one, other, times = (np.concatenate(part) for part in zip(single, several))
        size = self.size_a * self.size_b
        links, place = np.unique(texts * size + one * self.size_b + other, return_inverse=True)
        times = np.bincount(place, times).astype(np.int64)
        cuts = np.searchsorted(links, np.arange(1, len(rows)) * size)

        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + first_b[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + (first_a + in_a)[group_b]] = 2 * (self.size_a + b) + last_b
        groups = np.bincount(text, minlength=len(rows)).tolist()
        linked = np.add.reduceat(in_a * in_b, np.searchsorted(text, np.arange(len(rows)))).tolist()
        written = np.split(order, np.cumsum(n_a + n_b)[:-1])
        for at, (row, found, number) in enumerate(zip(rows, np.split(links % size, cuts), np.split(times, cuts))):
            digest = hashlib.sha256(b"".join(map(self.written.__getitem__, written[at].tolist()))[:-1]).hexdigest()
            result.counts[row] = int(n_a[at]), int(n_b[at]), groups[at], linked[at], digest
            result.links[row] = found, number

    @staticmethod
    def _products(text: np.ndarray, wanted: np.ndarray, *sides: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Links of the wanted groups: text, both ids, and how often they meet.

        Repeated ids of a group are counted first, so long runs of the same
        few tokens stay small.
        """
        groups, ids, times, counts = [], [], [], []
        for group, side in sides:
            here = wanted[group]
            size = int(side.max()) + 1
            distinct, number = np.unique(group[here] * size + side[here], return_counts=True)
            groups.append(distinct // size)
            ids.append(distinct % size)
            times.append(number)
            counts.append(np.bincount(groups[-1], minlength=len(text)))
        firsts = [np.cumsum(count) - count for count in counts]
        partners = counts[1][groups[0]]
        one = np.repeat(np.arange(len(ids[0])), partners)
        group = groups[0][one]
        other = firsts[1][group] + np.arange(len(one)) - np.repeat(np.cumsum(partners) - partners, partners)
        return text[group], ids[0][one], ids[1][other], times[0][one] * times[1][other]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One per Python worker, as loading takes longer than a small task."""
    return Aligner(byte_path, piece_path)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    return pa.record_batch([pa.array(column, types[kind]) for column, kind in zip(zip(*rows), kinds)], names=names)


def _numbers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed 64-bit numbers, and how many are in each row."""
    blobs = [b or b"" for b in column.to_pylist()]
    return np.frombuffer(b"".join(blobs), np.int64), np.fromiter((len(b) // 8 for b in blobs), np.int64, len(blobs))


def _score(docs: pa.Table, counts: pa.Table, same: np.ndarray, same_docs: np.ndarray, best: np.ndarray,
           size_b: int) -> pa.Table:
    """Compare every link of a block's documents with the corpus-wide counts of its ids."""
    pairs, sizes = _numbers(docs["pairs"])
    times, _ = _numbers(docs["times"])
    a, b = pairs // size_b, pairs % size_b
    counts = counts.sort_by("pair")
    known, found = counts["pair"].to_numpy(), np.zeros(len(pairs), np.int64)
    alike = same[a] == b
    found[alike] = same_docs[a[alike]]
    if len(known):
        found[~alike] = counts["docs"].to_numpy()[np.searchsorted(known, pairs[~alike])]
    ends = np.cumsum(sizes)

    def sums(values: np.ndarray) -> pa.Array:
        running = np.concatenate(([0], np.cumsum(values)))
        return pa.array(running[ends] - running[ends - sizes])

    columns = [docs[c.split()[0]] for c in COUNTS.split(", ")]
    return pa.table([*columns, sums(times * (found == best[a])), sums(times * found)],
                    names=[c.split()[0] for c in SCORED.split(", ")])


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id",
                     text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align two tokenizations of every text and rate each link by how many documents hold it.

    The first tokenizer is a byte-level one, the second a SentencePiece model.
    Tokens are grouped where both end at the same byte; every two tokens of a
    group are linked.  Returns per row of ``docs`` the numbers of ids, groups
    and links, a hash of the groups, ``n_best`` (links that no other partner of
    the first id exceeds in documents) and ``count_sum`` (documents holding the
    link, summed over links).  Null and empty texts, and texts that a tokenizer
    alters, have zeros.  Repeated rows count each for itself; other columns are
    ignored.

    The aligned texts are kept in blocks, and each block asks once for the
    counts of its links, however many documents hold them.
    """
    tools = aligner(byte_path, piece_path)
    same, size_b = tools.same, tools.size_b

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, block, held = aligner(byte_path, piece_path).align, TaskContext.get().partitionId() << 32, 0
        rows = []
        for batch in batches:
            for part, *_ in text_slices(batch.column(1)):
                found = align(batch.column(1)[part].to_pylist())
                for doc, counts, (pairs, times) in zip(batch.column(0)[part].to_pylist(), found.counts, found.links):
                    rows.append((block, doc, *counts, pairs.tobytes(), times.tobytes()))
                    held += 16 * len(pairs) + 200
                    if held >= block_bytes:
                        yield _batch(rows, ALIGNED)
                        rows, held, block = [], 0, block + 1
        if rows:
            yield _batch(rows, ALIGNED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.zeros(len(same), np.int64)
        for batch in batches:
            pairs, sizes = _numbers(batch.column("pairs"))
            alike = same[pairs // size_b] == pairs % size_b
            exact += np.bincount(pairs[alike] // size_b, minlength=len(same))
            blocks = np.repeat(batch.column("block").to_numpy(), sizes)[~alike]
            order = np.lexsort((pairs[~alike], blocks))
            block, pair = blocks[order], pairs[~alike][order]
            first = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (block[1:] != block[:-1]))))[:len(pair)]
            yield pa.record_batch([pa.array(block[first]), pa.array(pair[first]),
                                   pa.array(np.diff(np.append(first, len(pair))))], names=["block", "pair", "docs"])
        some = np.flatnonzero(exact)
        yield pa.record_batch([pa.nulls(len(some), pa.int64()), pa.array(some * size_b + same[some]),
                               pa.array(exact[some])], names=["block", "pair", "docs"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    aligned = keep(rows.mapInArrow(encode, ALIGNED), "aligned-texts")
    counted = keep(aligned.select("block", "pairs").mapInArrow(count, PAIRS), "aligned-pairs")
    totals = keep(counted.groupBy("pair", F.col("block").isNull().alias("exact"))
                  .agg(F.sum("docs").alias("docs")), "aligned-totals")
    id_a = F.floor(F.col("pair") / size_b).cast("int").alias("a")
    highest = totals.groupBy(id_a).agg(F.max("docs").alias("best"), F.max(F.when(F.col("exact"), F.col("docs"))).alias("same")
                                       ).toArrow()
    best, same_docs = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    best[highest["a"].to_numpy()] = highest["best"].to_numpy()
    same_docs[highest["a"].to_numpy()] = pc.fill_null(highest["same"], 0).to_numpy()
    asked = counted.where("block is not null").select("block", "pair").distinct().join(totals.where("not exact"), "pair")

    def score(docs: pa.Table, counts: pa.Table) -> pa.Table:
        return _score(docs, counts, same, same_docs, best, size_b)

    return aligned.groupBy("block").cogroup(asked.select("block", "pair", "docs").groupBy("block")).applyInArrow(score, SCORED)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, BYTE_FILE),
                            os.path.join(folder, PIECE_FILE))
