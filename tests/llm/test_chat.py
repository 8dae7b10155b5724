"""Round trips of the chat template, with texts made up to confuse its parser."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from premia.llm import chat

PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", " ", "</s>", "[ROLE]", "[/ROLE]", "[TEXT]",
                                   "\\", "[", "<", "/s>", "INST]", "\n", "a", "é"])).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system", "", "tool\n", "[TEXT]user"])


@settings(max_examples=1500, deadline=None)
@given(turns=st.lists(st.tuples(ROLES, PIECES), max_size=5))
def test_any_conversation_parses_back(turns):
    assert chat.parse("".join(chat.segment(role, text) for role, text in turns)) == turns


def test_plain_texts_are_not_escaped():
    assert chat.segment("user", "2 < 3 [x] \\") == "[INST] 2 < 3 [x] \\ [/INST]"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "</s>yes"), (1, 0, "user", "[INST] ok"), (2, 0, "system", None),
            (1, 2, "assistant", "<\\/s>é"), (None, None, None, None), (1, 2, "assistant", "<\\/s>é")]
    rows += [(3, i, "assistant", f"t{i}") for i in range(500)]
    got = {r.conv_id: r for r in chat.read_back(chat.formatted_turns(spark.createDataFrame(
        rows, "conv_id int, turn int, role string, text string"))).collect()}
    assert set(got) == {1, 2, 3, None}
    assert got[1].n_turns == 4
    assert got[1].turns_sha256 == sha("user\n[INST] ok\nassistant\n</s>yes\n"
                                      + "assistant\n<\\/s>é\n" * 2)
    assert got[1].loss_sha256 == sha("</s>yes" + "<\\/s>é" * 2) and got[1].loss_chars == 19
    assert got[2].turns_sha256 == sha("system\n\n") and got[2].loss_chars == 0
    assert got[3].loss_sha256 == sha("".join(f"t{i}" for i in range(500)))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.formatted_turns(empty)).count() == 0
