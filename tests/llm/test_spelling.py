import random
from collections import Counter

import pytest

from mfpulse.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def expected(occurrences, shortest, least, ratio):
    words = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= shortest and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * words[word]:
            form[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n, len(near[word]), form.get(word), words.get(form.get(word)), root))
    return rows


@pytest.mark.parametrize("group_words", [2, 1000])
def test_equals_comparing_all_pairs(spark, group_words):
    """Few letters, so that words meet in repeats; tiny groups are split down to single letters."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 2, 7, 50]))]
    long = "ab" * 3000
    occurrences += [long, long, long[:4000] + "x" + long[4000:], None, "", "ab"]
    table = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n long")
    found = spelling_variants(table, shortest=3, least_occurrences=1, form_ratio=2, group_words=group_words)
    assert {tuple(r) for r in found.collect()} == expected(occurrences, 3, 1, 2)


def test_forms_lead_to_a_root_over_several_steps(spark):
    counts = {"lettering": 1000, "letterinh": 100, "lettrrinh": 10, "lettrrjnh": 1}
    table = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    found = {r.word: r.root for r in spelling_variants(table, least_occurrences=1).collect()}
    assert found == dict.fromkeys(counts, "lettering")


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).collect() == []


def test_letter_runs_lower_only_ascii(spark):
    texts = spark.createDataFrame([("ÀB-c1É",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == [["Àb", "c", "É"], [], None]
