import random
import re

import pytest
import xxhash
from pyspark.sql import Row

from mfpulse.llm.simhash import covering_masks, near_duplicate_groups


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta", "eta"]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    texts = [None, "", " \n ", "one", "One", "two words", "two  words "] + base + base[:2]
    for text in base:
        for _ in range(8):
            copy = text.split(" ")
            copy[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [Row(doc_id=100 - i, text=t, bits="clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows)).collect()}
    prints = {r.doc_id: slow_fingerprint(r.text) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    assert len(set(root.values())) < len(root) - 10


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_groups(rows).collect()] == [3, 3, 3]
