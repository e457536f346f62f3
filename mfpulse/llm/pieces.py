"""SentencePiece encoding by suffix-array matching, and decoding."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: What a model remembers before it starts afresh.
CACHED_SEGMENTS = 400_000
CACHED_CHARACTERS = 8_000_000
#: New segments that are indexed together.
BATCH_CHARACTERS = 1 << 20
#: Stretches of overlapping pieces that are longer are relaxed on their own.
LONG_STRETCH = 512

ENCODED = "ids array<int>, restored boolean"
SEGMENT = re.compile(r" *[^ ]+| +")


class PieceModel:
    """The pieces of a byte-fallback merge vocabulary, each with the merge that completes it.

    The encoding of a text is the only chain of pieces in which every two
    neighbours keep apart: written together, they are merged into just these
    two.  So relaxing the matches of all pieces from left to right, with
    "keeps apart from the piece before it" as the test, gives the encoding.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.size = size
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.bytes, *(i for i in range(size) if model.is_control(i) or model.is_unknown(i))}
        self.text = [model.id_to_piece(i) for i in range(size)]
        ids = {t: i for i, t in enumerate(self.text) if i not in special}
        score = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.argsort(np.argsort(-score, kind="stable"), kind="stable")
        merges = {(ids[t[:k]], ids[t[k:]]): i for t, i in ids.items() for k in range(1, len(t))
                  if t[:k] in ids and t[k:] in ids}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        whole = [i for t, i in ids.items() if self._complete(i, t, ids, merges)]
        pairs = np.array([[a * size + b, i] for (a, b), i in merges.items()], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.merge_keys, self.merge_ids = pairs[:, 0], pairs[:, 1]
        self.pieces = sorted(whole, key=lambda i: self.text[i])
        self.longest = max(len(self.text[i]) for i in self.pieces)
        self.decoded = [b"" if i in special else t.replace(SPACE, " ").encode() for i, t in enumerate(self.text)]
        for b, i in enumerate(self.bytes):
            self.decoded[i] = bytes([b])
        self.apart_keys, self.apart = np.full(1, -1), np.zeros(1, bool)
        self.known: dict[str, bytes] = {}
        self.known_characters = 0

    def _complete(self, piece: int, text: str, ids: dict[str, int], merges: dict[tuple[int, int], int]) -> bool:
        """Merge a piece's characters, best pair first; remember its last merge, and say if the piece comes out."""
        parts = [ids.get(c, -1) for c in text]
        while len(parts) > 1:
            ready = [(self.rank[merges[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in merges]
            if not ready:
                return False
            k = min(ready)[1]
            if len(parts) == 2:
                self.left[piece], self.right[piece] = parts
            parts[k:k + 2] = [merges[parts[k], parts[k + 1]]]
        return parts == [piece]

    def _merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the piece that joins a and b; infinity where there is none."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == key, self.rank[self.merge_ids[at]], np.inf)

    def _keep_apart(self, keys: np.ndarray) -> np.ndarray:
        """Whether two pieces stay as they are when written together.

        While both are built, what stands at their border is first a
        character, then ever larger parts.  The border is merged over if two
        such parts can join before either joins its own side; of equal merges,
        the left one comes first.
        """
        a, b = keys // self.size, keys % self.size
        apart = np.ones(len(keys), bool)
        x, x_until = a.copy(), np.full(len(keys), np.inf)
        outer = np.arange(len(keys))
        while len(outer):
            inner, y, y_until = outer, b[outer].copy(), np.full(len(outer), np.inf)
            while len(inner):
                rank = self._merged(x[inner], y)
                apart[inner[(rank < x_until[inner]) & (rank <= y_until) & np.isfinite(rank)]] = False
                deeper = (self.left[y] >= 0) & apart[inner]
                y_until = self.rank[y[deeper]].astype(float)
                inner, y = inner[deeper], self.left[y[deeper]]
            outer = outer[(self.right[x[outer]] >= 0) & apart[outer]]
            x_until[outer] = self.rank[x[outer]]
            x[outer] = self.right[x[outer]]
        return apart

    def keep_apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """:meth:`_keep_apart`, remembered by pair; nothing merges with an unknown character or across an edge (-1)."""
        keys, wanted = np.where(before < 0, -1, before * self.size + piece), np.ones(len(piece), bool)
        real = before >= 0
        at = np.minimum(np.searchsorted(self.apart_keys, keys[real]), len(self.apart_keys) - 1)
        new = np.unique(keys[real][self.apart_keys[at] != keys[real]])
        if len(new):
            if len(self.apart_keys) > 4_000_000:
                self.apart_keys, self.apart = self.apart_keys[:1], self.apart[:1]
                new = np.unique(keys[real])
            all_keys = np.concatenate([self.apart_keys, new])
            order = np.argsort(all_keys, kind="stable")
            self.apart_keys = all_keys[order]
            self.apart = np.concatenate([self.apart, self._keep_apart(new)])[order]
            at = np.searchsorted(self.apart_keys, keys[real])
        wanted[real] = self.apart[at]
        return wanted

    def _matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece begins in the text, from a suffix array as deep as the longest piece."""
        alphabet = np.unique(codes)
        # Symbols take as few bytes as the text allows, and eight bytes are sorted at a time.
        symbol = np.dtype(next(t for t in (">u1", ">u2", ">u4") if len(alphabet) < np.iinfo(t).max))
        depth = -(-self.longest // 8) * 8
        kind = f"S{symbol.itemsize * depth}"
        dense = np.concatenate([np.searchsorted(alphabet, codes) + 1, np.zeros(depth, np.int64)]).astype(symbol)
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(dense, depth)[:len(codes)])
        order = np.lexsort(suffixes.view(">u8").astype(np.uint64).T[::-1])
        suffixes = suffixes.view(kind).ravel()[order]
        pieces = np.array(self.pieces)
        low = np.zeros((len(pieces), depth), symbol)
        high = np.full((len(pieces), depth), np.iinfo(symbol).max, symbol)
        lengths = np.array([len(self.text[i]) for i in pieces])
        inside = np.arange(depth) < lengths[:, None]
        spelled = np.frombuffer("".join(self.text[i] for i in pieces).encode("utf-32-le"), np.uint32)
        place = np.searchsorted(alphabet, spelled)
        missing = alphabet[np.minimum(place, len(alphabet) - 1)] != spelled
        low[inside] = high[inside] = np.where(missing, 0, place + 1)
        absent = np.zeros(low.shape, bool)
        absent[inside] = missing
        first = np.searchsorted(suffixes, low.view(kind).ravel())
        last = np.searchsorted(suffixes, high.view(kind).ravel(), "right")
        count = np.where(absent.any(axis=1), 0, last - first)
        at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return order[at], np.repeat(pieces, count)

    def _relax_in_order(self, start: np.ndarray, piece: np.ndarray, end: np.ndarray, final: np.ndarray,
                        back: np.ndarray) -> None:
        """Fill ``final`` and ``back`` one match at a time, by end and the longest first.

        Pieces overlap for long in texts of few different pieces only, so few pairs are compared.
        """
        ended = dict.fromkeys(start.tolist(), -1)
        apart: dict[int, bool] = {}
        solved = -1
        for begin, new, stop in zip(start.tolist(), piece.tolist(), end.tolist()):
            if stop == solved:
                continue
            before = ended[begin]
            if before >= 0 and new >= 0:
                pair = before * self.size + new
                if pair not in apart:
                    apart[pair] = bool(self._keep_apart(np.array([pair]))[0])
                if not apart[pair]:
                    continue
            ended[stop], solved = new, stop
            final[stop], back[stop] = new, begin

    def _encode_new(self, segments: list[str]) -> None:
        """Encode segments together and remember their ids."""
        joined = "\0".join(segments).replace(" ", SPACE) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        lengths = np.array([len(s) for s in segments])
        ends = np.cumsum(lengths + 1) - 1
        begins = ends - lengths
        start, piece = self._matches(codes)
        spelled = np.array([len(t) for t in self.text])
        unmatched = np.ones(len(codes), bool)
        unmatched[start[spelled[piece] == 1]] = False
        unmatched[ends] = False
        unknown = np.flatnonzero(unmatched)
        start, piece = np.concatenate([start, unknown]), np.concatenate([piece, np.full(len(unknown), -2)])
        end = start + np.where(piece >= 0, spelled[piece], 1)
        stretches, stretch = begins, np.repeat(np.arange(len(lengths)), lengths + 1)[start]
        if lengths.max(initial=0) > LONG_STRETCH:
            # No merge crosses a place that lies inside no piece, so the text between two such places is encoded alone.
            spans = np.bincount(start + 1, minlength=len(codes) + 1) - np.bincount(end, minlength=len(codes) + 1)
            stretches = np.flatnonzero(np.cumsum(spans[:len(codes)]) == 0)
            stretch = np.searchsorted(stretches, start, "right") - 1
        depth = end - stretches[stretch]
        order = np.argsort(depth, kind="stable")
        long = np.diff(stretches, append=len(codes))[stretch[order]] > LONG_STRETCH
        # the piece that ends at each place, and where it begins
        final, back = np.full(len(codes) + 1, -1), np.full(len(codes) + 1, -1)
        alone, order = order[long], order[~long]
        alone = alone[np.lexsort((start[alone], end[alone]))]
        self._relax_in_order(start[alone], piece[alone], end[alone], final, back)
        start, piece, end, depth = start[order], piece[order], end[order], depth[order]
        steps = np.searchsorted(depth, np.arange(1, depth.max(initial=0) + 2))
        for a, b in zip(steps, steps[1:]):
            good = np.ones(b - a, bool)
            known = piece[a:b] >= 0
            good[known] = self.keep_apart(final[start[a:b]][known], piece[a:b][known])
            final[end[a:b][good]], back[end[a:b][good]] = piece[a:b][good], start[a:b][good]
        final, back = final.tolist(), back.tolist()
        for segment, begin, end in zip(segments, begins.tolist(), ends.tolist()):
            ids = []
            while end > begin:
                if final[end] >= 0:
                    ids.append(final[end])
                else:
                    ids += [self.bytes[b] for b in reversed(joined[back[end]].encode("utf-8", "replace"))]
                end = back[end]
            self.known[segment] = np.array(ids[::-1], "<i4").tobytes()
        self.known_characters += len(joined)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes.

        No piece has a space after another character, so texts are cut before
        such spaces and equal segments are encoded once.
        """
        found = [SEGMENT.findall(f" {t.replace(SPACE, ' ')}") if t else [] for t in texts]
        if len(self.known) > CACHED_SEGMENTS or self.known_characters > CACHED_CHARACTERS:
            self.known.clear()
            self.known_characters = 0
        new, held = [], 0
        for segment in set().union(*found).difference(self.known):
            if "\0" in segment:
                parts = segment.split("\0")
                self._encode_new([p for p in parts if p])
                self.known[segment] = np.array([self.bytes[0]], "<i4").tobytes().join(self.known.get(p, b"") for p in parts)
                continue
            new.append(segment)
            held += len(segment) + 1
            if held > BATCH_CHARACTERS:
                self._encode_new(new)
                new, held = [], 0
        if new:
            self._encode_new(new)
        return [b"".join(map(self.known.__getitem__, segments)) for segments in found]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, without the space that encoding puts first."""
        data = b"".join(map(self.decoded.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One per Python worker, so that its tasks share what they have seen."""
    return PieceModel(path)


def encoded(text: Column, model_path: str) -> Column:
    """Piece ids of each whole text, and whether decoding them restores it.

    A null or empty text has no ids.
    """
    def run(column: pa.Array) -> pa.Array:
        model, ids, restored = piece_model(model_path), [], []
        texts = column.to_pylist()
        start = 0
        while start < len(texts):
            end, held = start, 0
            while end < len(texts) and (end == start or held + len(texts[end] or "") < 4 * BATCH_CHARACTERS):
                held += len(texts[end] or "")
                end += 1
            ids += model.encode(texts[start:end])
            restored += [model.decode(i) == (t or "") for i, t in zip(ids[start:end], texts[start:end])]
            start = end
        bounds = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, values), pa.array(restored, pa.bool_())],
                                          names=["ids", "restored"])

    return F.arrow_udf(run, ENCODED).asNondeterministic()(text)


def decoded(ids: Column, model_path: str) -> Column:
    """The text of each array of piece ids; null stays null."""
    def run(column: pa.Array) -> pa.Array:
        model = piece_model(model_path)
        return pa.array([None if i is None else model.decode(np.array(i, "<i4").tobytes()) for i in column.to_pylist()],
                        pa.string())

    return F.arrow_udf(run, "string")(ids)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", encoded(F.col("text"), model_path or default_model()).alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_tokens"), "found.*")
