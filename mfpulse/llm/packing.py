"""Pack tokenised documents into training sequences of even attention cost."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CAPACITY = 2048
#: Quadratic cost of a token pair over the linear cost of a token, for layers 2048 wide:
#: attention costs about 2 n^2 d and everything else 24 n d^2 operations.
PAIR_COST = 1 / (12 * 2048)
BLOCK_TOKENS = 1 << 20
#: What the encoder remembers before it starts afresh.
CACHED_WORDS = 200_000
CACHED_BYTES = 8_000_000

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_alphabet() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds:
    """Token ids of texts, as little-endian 32-bit bytes, remembered word by word.

    For lower-casing tokenizers that drop white space, where a text's ids are
    those of its words one after another.  Plain letters, with or without
    closing punctuation, go straight to the merge model; any other word goes
    through the whole tokenizer.
    """

    CLOSING = b".,;:!?"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.alphabet = byte_alphabet()
        self.packed = [n.to_bytes(4, "little") for n in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}
        self.letters: dict[bytes, bytes | None] = {}
        self.known_bytes = 0

    def _letters(self, word: bytes) -> bytes | None:
        if word.isalpha():
            spelled = word.lower().decode()
        else:
            text = word.decode("utf-8", "replace")
            if not text.isalpha() or not unicodedata.is_normalized("NFC", text):
                return None
            lowered = "".join(map(str.lower, text))
            if not lowered.isalpha():
                return None
            spelled = lowered.encode().decode("latin-1").translate(self.alphabet)
        return b"".join([self.packed[t.id] for t in self.tokenizer.model.tokenize(spelled)])

    def _whole(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        core = word.rstrip(self.CLOSING)
        if len(core) < len(word):
            if core and core not in self.letters:
                self.letters[core] = self._letters(core)
            ids = self.letters[core] if core else None
            if ids is not None:
                tail = word[len(core):]
                if tail not in self.known:
                    self.known[tail] = self._whole(tail)
                return ids + self.known[tail]
        ids = self.letters[word] if word in self.letters else self._letters(word)
        return self._whole(word) if ids is None else ids

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        if len(self.known) > CACHED_WORDS or self.known_bytes > CACHED_BYTES:
            self.known.clear()
            self.letters.clear()
            self.known_bytes = 0
        for word in set(words).difference(self.known):
            self.known[word] = self._word(word)
            self.known_bytes += len(word)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One per Python worker, so that its tasks share the words already seen."""
    return WordIds(path)


def assign(lengths: np.ndarray, capacity: int, pair_cost: float) -> list[tuple[int, int, int, int]]:
    """Place documents of the given token counts; returns (document, start, length, sequence) pieces.

    Full sequences are cut from long documents first.  The rests, longest
    first, go whole to the sequence of lowest cost with room for them.  If
    none has, the cheapest one with any room takes what fits and the rest is
    placed next.  There are just enough sequences for all tokens, so all of
    them together are padded by less than one sequence.
    """
    full, rests = np.divmod(lengths, capacity)
    pieces, sequence = [], 0
    for doc in np.flatnonzero(full).tolist():
        for k in range(int(full[doc])):
            pieces.append((doc, k * capacity, capacity, sequence))
            sequence += 1
    count = -(-int(rests.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for doc in np.argsort(-rests, kind="stable").tolist():
        start, left = int(full[doc]) * capacity, int(rests[doc])
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            at = int(np.argmin(np.where(fits, cost, np.inf)))
            length = min(left, int(room[at]))
            pieces.append((doc, start, length, sequence + at))
            room[at] -= length
            cost[at] += length + pair_cost * length * length
            start, left = start + length, left - length
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, pair_cost: float = PAIR_COST) -> DataFrame:
    """Cut every document's token ids into pieces and give each a place in a sequence.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Every document ends with the id 1, so a
    null or empty text is that one id.  Other columns are ignored; repeated
    rows are packed each for itself.

    Documents are packed where they are read, in blocks of about a million
    tokens, each padded by less than one sequence.  Nothing is shuffled, and a
    block that is lost is packed again in the same way.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = word_ids(tokenizer_path), TaskContext.get().partitionId() << 40

        def packed(ids: list[int], tokens: list[bytes], first: int) -> tuple[int, pa.RecordBatch]:
            lengths = np.array([len(t) // 4 for t in tokens], np.int64)
            pieces = np.array(assign(lengths, capacity, pair_cost), np.int64)
            pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0], pieces[:, 3]))]
            doc, start, length, sequence = pieces.T
            before = np.cumsum(length) - length
            opens = np.searchsorted(sequence, sequence)
            cuts = [tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            columns = [pa.array(ids, pa.int64()).take(pa.array(doc)), start, length, pa.array(cuts, pa.binary()),
                       lengths[doc], sequence + first, before - before[opens]]
            return first + int(sequence[-1]) + 1, pa.record_batch(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                names=[c.split()[0] for c in PACKED.split(", ")])

        ids, tokens, held = [], [], 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                ids.append(doc)
                tokens.append(encoder.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end)
                held += len(tokens[-1]) // 4
                if held >= BLOCK_TOKENS:
                    first, block = packed(ids, tokens, first)
                    yield block
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, first)[1]

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, PACKED)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
