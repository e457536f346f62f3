import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mfpulse.llm.alignment import BYTE_FILE, PIECE_FILE, align_tokenizers

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]


def expected(texts):
    """Whole texts through both tokenizers, every pair of tokens compared by the groups that it is in."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    rows, holders = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        bytes_a = [bytes(byte_of[c] for c in t) for t in a.tokens]
        ids_b = second.encode(text or "")
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(ids_b, second.id_to_piece(ids_b))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            rows.append(None)
            continue
        ends = [[sum(map(len, tokens[:i + 1])) for i in range(len(tokens))] for tokens in (bytes_a, bytes_b)]
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a.ids, ids_b)):
            for number, end in zip(ids, ends[side]):
                groups[min(c for c in cuts if c >= end)][side].append(number)
        groups = [groups[c] for c in cuts]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((len(a.ids), len(ids_b), len(groups), len(links), hashlib.sha256(written.encode()).hexdigest(), links))
        holders.update(set(links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(*r[:5], sum(holders[p] == best[p[0]] for p in r[5]), sum(holders[p] for p in r[5])) if r
            else (0, 0, 0, 0, "", 0, 0) for r in rows]


def test_equals_aligning_whole_texts(spark):
    """Made-up texts with markup of special tokens, odd white space, several scripts and long runs."""
    rng = random.Random(3)
    parts = ["the", "The", "unbelievable", "isn't", "naïve", "你好", "\U0001f600", "<|endoftext|>", "<s>", "12345",
             "a b", "x\ty", "\n\n", "", "", "...", "co-op", "Straße", "ไทย", "tab\t", "(why?)", "　", "\x1c"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(120)]
    texts += texts[:5] + [None, "", " ", "  ", " a", "a ", "▁", "a ▁b", "a\0b", "\n", "ab" * 500, " " * 300, "=" * 300]
    rows = [(i % 50 or None, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    for block_bytes in (1, 1 << 20):
        found = align_tokenizers(table, *PATHS, block_bytes=block_bytes).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
        want = Counter((row[0], *counts) for row, counts in zip(rows, expected(texts)))
        assert Counter(map(tuple, found.collect())) == want


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *PATHS).collect() == []


def test_long_text_without_spaces(spark):
    texts = spark.createDataFrame([(1, "你好a" * 100_000), (2, " " * 300_000)], "doc_id long, text string")
    assert all(r.n_links >= r.n_a > 0 for r in align_tokenizers(texts, *PATHS).collect())
