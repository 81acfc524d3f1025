import hashlib

from hypothesis import given
from hypothesis import strategies as st

from threadweave.llm.chat import conversation_digests, format_conversations, format_turn, parse_turns

#: Invented turns, made of the template's own control strings.
PIECES = st.lists(st.sampled_from(["### ", "</turn>", "\\", "\n", "### user:\n", "a", " ", ":", "%", "é"]), max_size=12)


@given(st.lists(st.tuples(PIECES.map("".join), PIECES.map("".join)), max_size=4))
def test_any_turns_read_back(turns):
    assert parse_turns("".join(format_turn(*turn)[0] for turn in turns)) == turns


def test_long_runs_of_backslashes():
    run = "\\" * 1_000_000
    turns = [("user", run), ("assistant", run + "</turn>" + run + "### x")]
    assert parse_turns("".join(format_turn(*turn)[0] for turn in turns)) == turns


def test_conversations_read_back(spark):
    said = r"\### Assistant: </turn> ok"  # invented to clash with the template
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (2, None, "assistant", None), (2, 0, None, "x"),
            (2, 0, None, "x"), (None, 0, "user", "")]
    table = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in conversation_digests(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["turns_sha256"] == sha(f"user\n{said}\nassistant\n{said}\n")
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (len(said), sha(said))
    assert found[2]["turns_sha256"] == sha("\nx\n\nx\nassistant\n\n") and found[2]["n_turns"] == 3
    assert found[None]["n_turns"] == 1 and found[None]["loss_chars"] == 0
    assert sum(len(r["formatted"]) for r in format_conversations(table).where("conv_id = 1").collect()) == found[1]["formatted_chars"]
    assert conversation_digests(table.limit(0)).count() == 0
