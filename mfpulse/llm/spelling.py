"""Group spelling variants: words one edit apart, each led to its far more frequent form.

The sorted vocabulary is scanned word by word.  What an edit matrix says about
a prefix holds for all words that share it, so its rows are kept while the scan
moves on, and a range of words is skipped once its common prefix is too far
from the searched word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfpulse.llm.tables import keep

LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST = 7
LEAST_OCCURRENCES = 2
#: How many times as frequent as a variant its form is at least.
FORM_RATIO = 10
#: Larger groups of words are split further; see :func:`_spans`.
GROUP_WORDS = 100_000
BLOCK_BYTES = 4 << 20

NEAR = "word string, n long, near long, form_n long, form string"


def _row_steps() -> np.ndarray:
    """The next row of a banded edit matrix, by the row and by which letters match.

    A row holds the distances on three diagonals, 2 standing for more than
    one edit, written as one number in base 3.  Bit k of the second index says
    whether the new letter equals the searched word's letter on diagonal k.
    """
    steps = np.zeros((27, 8), np.uint8)
    for row in range(27):
        old = row // 9, row // 3 % 3, row % 3
        for match in range(8):
            differs = [1 - (match >> k & 1) for k in range(3)]
            low = min(old[0] + differs[0], old[1] + 1, 2)
            middle = min(old[1] + differs[1], old[2] + 1, low + 1, 2)
            high = min(old[2] + differs[2], middle + 1, 2)
            steps[row, match] = 9 * low + 3 * middle + high
    return steps


STEPS = _row_steps()
TOO_FAR = 26
#: The row of a prefix that the searched word shares.
SHARED = 9 * 1 + 3 * 0 + 1
DIAGONAL = np.array([9, 3, 1])


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, each followed by two zeros; where each begins; and its length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("\0\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    return letters, np.cumsum(lengths + 2) - lengths - 2, lengths


def _common_prefixes(letters: np.ndarray, first: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; -1 at the start of a group and after the last word."""
    common = np.full(len(first) + 1, -1)
    at = np.flatnonzero(group[1:] == group[:-1]) + 1
    depth = 0
    while len(at):
        common[at] = depth
        here = letters[first[at] + depth]
        at = at[(here == letters[first[at - 1] + depth]) & (here != 0)]
        depth += 1
    return common


def _range_ends(common: np.ndarray, first: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """For the letter at each depth of each word, the next word that does not share the word up to that letter."""
    ends = np.zeros(size, np.int64)
    at, depth = np.arange(len(first)), 0
    while len(at := at[lengths[at] > depth]):
        leaves = np.where(common[at + 1] <= depth, at + 1, len(first))
        ends[first[at] + depth] = np.minimum.accumulate(leaves[::-1])[::-1]
        depth += 1
    return ends


def one_edit_pairs(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of words of a group that differ by one edit, and how many first letters each pair shares.

    ``words`` are distinct and sorted within their groups; their lengths in a
    group differ by one at most.  All words are searched at once, each among
    those behind it: an array holds the place that each search has reached.
    """
    letters, first, lengths = _letters(words)
    common = _common_prefixes(letters, first, group)
    ends = _range_ends(common, first, lengths, len(letters))
    rows = np.full(len(letters), SHARED, np.uint8)
    found = []
    word = np.flatnonzero(common[1:] >= 0)
    at = word + 1
    depth = shared = common[at]
    while len(word):
        row_at = first[word] + depth
        row, letter = rows[row_at], letters[first[at] + depth]
        whole = letter == 0
        if whole.any():
            distance = row // DIAGONAL[lengths[word] - lengths[at] + 1] % 3
            near = whole & (distance == 1)
            found.append((word[near], at[near], shared[near]))
        match = ((letters[row_at - 1] == letter) | (letters[row_at] == letter) << 1
                 | (letters[row_at + 1] == letter) << 2)
        row = STEPS[row, match]
        on = ~whole & (row != TOO_FAR)
        rows[row_at[on] + 1] = row[on]
        following = np.where(on, at, np.where(whole, at + 1, ends[first[at] + depth]))
        depth = np.where(on, depth + 1, common[following])
        shared = np.where(on, shared, np.minimum(shared, depth))
        left = depth >= 0
        word, at, depth, shared = word[left], following[left], depth[left], shared[left]
    none = np.empty(0, np.int64)
    return tuple(np.concatenate([none, *part]) for part in zip(*found)) if found else (none, none, none)


def _near_words(table: pa.Table) -> pa.RecordBatch:
    """For each word with near words in its group: how many, and the most frequent of them."""
    table = table.combine_chunks()
    words, n = table["word"], table["n"].to_numpy()
    shorter, low, high = (table[c].to_numpy() for c in ("shorter", "low", "high"))
    group = pc.dictionary_encode(table["key"]).combine_chunks().indices.to_numpy()
    spelled = words.to_pylist()
    a, b, shared = one_edit_pairs(spelled, group)
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    own = (np.minimum(lengths[a], lengths[b]) == shorter[a]) & (low[a] <= shared) & (shared < high[a])
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    order = np.lexsort((b, -n[b], a))
    word, start, near = np.unique(a[order], return_index=True, return_counts=True)
    form = b[order][start]
    return pa.record_batch([words.take(pa.array(word)).combine_chunks(), pa.array(n[word]), pa.array(near),
                            pa.array(n[form]), words.take(pa.array(form)).combine_chunks()],
                           names=[c.split()[0] for c in NEAR.split(", ")])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole groups, several at a time; the rows of a group follow each other."""
    held, size, most = [], 0, BLOCK_BYTES
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= most:
            table = pa.Table.from_batches(held)
            last = pc.index(table["key"], table["key"][-1]).as_py()
            if last:
                yield _near_words(table.slice(0, last))
            held = table.slice(last).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held)
            most = max(BLOCK_BYTES, 2 * size)
    if held:
        yield _near_words(pa.Table.from_batches(held))


def _with_key(spans: DataFrame) -> DataFrame:
    """Name each group by the letters that its words have in common: those before and behind the span."""
    behind = F.greatest(F.lit(0), F.col("shorter") - F.col("high"))
    return spans.withColumn("key", F.concat_ws(
        "/", "shorter", "low", "high", F.substring("word", F.lit(1), F.col("low")),
        F.when(behind > 0, F.right("word", behind)).otherwise("")))


def _halves(low: Column, high: Column) -> Column:
    middle = F.floor((low + high) / 2).cast("int")
    return F.inline(F.array(F.struct(low.alias("low"), middle.alias("high")),
                            F.struct(middle.alias("low"), high.alias("high"))))


def _spans(words: DataFrame, group_words: int) -> DataFrame:
    """Put each word into groups such that every pair one edit apart meets in exactly one.

    The first difference of such a pair lies in a span of the shorter word;
    all letters before and behind the span are equal, so they name a group.
    Spans are halves of the words at first.  A group of more than
    ``group_words`` words is split by halving its span, down to one letter.
    """
    length = F.char_length("word")
    either = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    spans = _with_key(either.select("*", _halves(F.lit(0), F.col("shorter") + 1)))
    ready = []
    while True:
        large = keep(spans.where("high - low > 1").groupBy("key").count().where(F.col("count") > group_words)
                     .select("key"), "large-word-groups")
        if large.isEmpty():
            break
        ready.append(spans.join(large, "key", "left_anti"))
        wide = spans.join(large, "key", "left_semi")
        spans = keep(_with_key(wide.select("word", "n", "shorter", _halves(F.col("low"), F.col("high")))), "word-spans")
    for part in ready:
        spans = spans.unionByName(part)
    return spans


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word reaches by following forms; the steps double each time."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = keep(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, A-Z in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))


def spelling_variants(occurrences: DataFrame, column: str = "word", shortest: int = SHORTEST,
                      least_occurrences: int = LEAST_OCCURRENCES, form_ratio: int = FORM_RATIO,
                      group_words: int = GROUP_WORDS) -> DataFrame:
    """Lead rare spellings to the frequent word that they differ from by one letter.

    ``occurrences`` has one row per occurrence of a word; null words and other
    columns are ignored.  Words of at least ``shortest`` letters that occur
    ``least_occurrences`` times or more take part.  Returns ``word``, ``n``,
    ``n_near`` (words one inserted, deleted or replaced letter away), ``form``
    (the most frequent of them if ``form_ratio`` times as frequent, the first
    in code-point order among equals), ``form_n`` and ``root`` (the last word
    reached over forms, or the word itself).  An empty table gives no rows.
    """
    words = keep(occurrences.select(F.col(column).alias("word")).where(F.char_length("word") >= shortest)
                 .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_occurrences), "words")
    grouped = _spans(words, group_words).repartition("key").sortWithinPartitions("key", "word")
    near = grouped.mapInArrow(_scan, NEAR)
    alone = words.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast("long").alias("form_n"),
                         F.lit(None).cast("string").alias("form"))
    first = F.min(F.when(F.col("form_n") >= form_ratio * F.col("n"), F.struct((-F.col("form_n")).alias("rank"), "form")))
    found = keep(alone.unionByName(near).groupBy("word", "n").agg(F.sum("near").alias("n_near"), first.alias("first"))
                 .select("word", "n", "n_near", "first.form", (-F.col("first.rank")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
