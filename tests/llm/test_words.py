import re

import numpy as np
import pyarrow as pa

from mfpulse.llm.words import span_hashes, text_slices, word_spans

TEXTS = ["Ab  cd", None, "", " x\ty\n", "é à", "no-space", "   ", "cd"]


def test_word_spans_follow_the_pattern():
    got = []
    for rows, data, bounds in text_slices(pa.array(TEXTS), most=8):
        starts, ends, first = word_spans(data, bounds)
        for i in range(rows.stop - rows.start):
            got.append([bytes(data[a:b]).decode() for a, b in zip(starts[first[i]:first[i + 1]], ends[first[i]:first[i + 1]])])
    assert got == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]


def test_equal_words_hash_alike_wherever_they_stand():
    data = np.frombuffer(b"cd ab cd abc ab", np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    a, b, c, d, e = span_hashes(data, starts, ends).tolist()
    assert a == c and b == e and len({a, b, d}) == 3
