import random

import pytest

from mfpulse.llm.line_chunks import drop_repeated_chunks


LONG = " ".join(f"word{i}" for i in range(50))
SHORT = "  ".join(f"other{i}" for i in range(49))


def texts():
    """Invented lines for this test, with passages that several documents share."""
    rng = random.Random(3)
    passage = [f"shared line {i}" for i in range(12)]
    rows = []
    for doc in range(40):
        own = [f"doc {doc} line {i}" for i in range(rng.randrange(1, 9))]
        if doc % 2:
            at = rng.randrange(len(own))
            own[at:at] = passage
        if doc % 5 == 0:
            own += rng.choices(["again", "and again", "", " "], k=9)
        rows.append((doc, "\n".join(own)))
    return rows + [(50, None), (51, ""), (52, "\n\n\n"), (53, rows[1][1]), (None, rows[0][1]), (2, rows[2][1]),
                   (54, "\n\n\n"), (55, "run\nrun\nrun"), (56, "run\nrun\nrun\nrun\nrun"), (57, "go\ngo\ngo\ngo\nend"),
                   (58, LONG), (59, f"own\n{LONG}\nmine"), (60, f"{LONG}\n{LONG}\n{LONG}"), (61, f"a\n{SHORT}\nb"), (62, SHORT)]


def without_repeats(rows):
    """The text of each row by its id and text, from a walk over all line pairs and long lines in order."""
    first, left = {}, {}
    for doc, text in sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = text.split("\n")
        at, gone = [i for i, line in enumerate(lines) if line.strip()], set()
        for start, stop in [*zip(at, at[1:]), *((i, i) for i in at if len(lines[i].split()) >= 50)]:
            place = first.setdefault(tuple(lines[start:stop + 1]), (doc, start, stop))
            if place[0] != doc or start not in place[1:]:
                gone.update(range(start, stop + 1))
        left[doc, text] = "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)
    return left


def test_repeats_go_and_first_places_stay(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, numbers string, row_key int")
    got = drop_repeated_chunks(docs)
    assert got.columns == ["doc_id", "text", "numbers", "row_key", "removed_lines"]
    left = without_repeats(rows)
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    got = sorted([(r.doc_id, r.text, r.removed_lines) for r in got.collect()], key=key)
    assert got == sorted([(i, *left.get((i, t), (None, 0))) for i, t in rows], key=key)
    removed, text = {r[0]: r[2] for r in got}, {r[0]: r[1] for r in got}
    assert removed[1] == 0 and all(removed[i] >= 12 for i in range(3, 40, 2))
    assert text[58] == LONG and text[59] == "own\nmine" and text[60] == "" and removed[61] == removed[62] == 0
    assert text[52] == text[54] == "\n\n\n" and text[55] == "run\nrun\nrun" and text[56] == "" and text[57] == "go\ngo\nend"


@pytest.mark.parametrize("size", [2, 3, 4, 5])
def test_short_passages_go_whole_whatever_stands_around_them(spark, size):
    passages = [[f"passage {p} line {i}" for i in range(size)] for p in range(20)]
    rows = [(100 * copy + p, "\n".join([f"before {copy} {p}", *lines, f"after {copy} {p}"]))
            for p, lines in enumerate(passages) for copy in range(3)]
    got = {r.doc_id: r.text for r in drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t if i < 100 else f"before {i // 100} {i % 100}\nafter {i // 100} {i % 100}" for i, t in rows}


def test_empty_table(spark):
    assert drop_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0
