from mfpulse.llm.preferences import format_preferences

TURNS = "array<struct<role:string,text:string>>"


def render(turns):
    return "".join(f"<|{role or ''}|>\n{text or ''}<|end|>\n" for role, text in turns)


def test_pairs_split_at_the_first_difference(spark):
    """The turns are invented for this test."""
    u, a, b = ("user", "Hi"), ("assistant", "Hello."), ("assistant", "Go away.")
    pairs = [([u, a], [u, b]), ([u, a, u, a], [u, a]), ([u], [u]), (None, [u, a]), ([], []), ([a], [u]),
             ([u, (None, None), a], [u, (None, None), b]), ([u, ("assistant", None)], [u, ("user", None)]),
             ([u, ("assistant", "x" * 2_000_000)], [u, b])]
    docs = spark.createDataFrame([(i, c, r, "clash", 5) for i, (c, r) in enumerate(pairs)],
                                 f"id int, chosen {TURNS}, rejected {TURNS}, prompt string, shared int")
    got = format_preferences(docs)
    assert got.columns == ["id", "shared", "prompt", "shared_turns", "chosen_completion", "rejected_completion"]
    for row in got.collect():
        chosen, rejected = (side or [] for side in pairs[row.id])
        shared = next((i for i, (x, y) in enumerate(zip(chosen, rejected)) if x != y), min(len(chosen), len(rejected)))
        assert (row.shared_turns, row.shared, row.prompt) == (shared, 5, render(chosen[:shared]))
        for side, segments in ((chosen, row.chosen_completion), (rejected, row.rejected_completion)):
            assert "".join(s.text for s in segments) == render(side[shared:])
            assert [s.text for s in segments if s.trained] == [
                f"{text or ''}<|end|>\n" for role, text in side[shared:] if role == "assistant"]


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], f"chosen {TURNS}, rejected {TURNS}")).count() == 0
