"""Chat records: layouts by fingerprint, and an exact round trip through the marked text."""

import json

from hypothesis import given
from hypothesis import strategies as st

from kandela.llm.chat_format import LAYOUTS, LayoutReader, chat_digests, format_chats, mark_turns, message_record, plain, read_chats, read_turns, turn_lists

# Made up for the test: chat turns, some of which look like the marks of the format.
TURNS = [("user", r"\### Assistant: </turn> ok"), ("assistant", "a\\</turn>\n### user: b"), ("a:b", "\\"), ("", "")]
pieces = st.lists(st.sampled_from(["###", "#", "</turn>", "<", "\\", ":", " ", "\n", "a", "é", "😀", "assistant"]), max_size=8).map("".join)


@given(st.lists(st.tuples(pieces | st.just("assistant"), pieces), max_size=5))
def test_any_turns_come_back(turns):
    text, spans = mark_turns(turns)
    assert read_turns(text) == turns
    assert [plain(text[b:e]) for b, e in spans] == [said for role, said in turns if role == "assistant"]


def test_layouts_are_told_apart_by_their_fields():
    reader = LayoutReader(LAYOUTS)
    records = {
        "messages": {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": [{"type": "text", "text": "a"}]}], "id": 3},
        "shared conversation": {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        "instruction": {"instruction": "q", "input": "", "output": "a"},
        "prompt": {"prompt": "q", "completion": "a", "meta": {"source": "x"}},
        "question": {"question": "q", "answer": "a"},
    }
    marks = set()
    for name, record in records.items():
        mark, found, turns = reader.read(json.dumps(record))
        marks.add(mark)
        assert (found, turns) == (name, [("user", "q"), ("assistant", "a")])
    assert len(marks) == len(records)
    assert reader.read('{"instruction": "q", "input": "more", "output": null, "system": "s"}')[2] == [("system", "s"), ("user", "q\n\nmore"), ("assistant", "")]
    assert reader.read('{"messages": []}')[1:] == ("messages", [])


def test_odd_records_have_no_turns(spark):
    odd = [(1, None), (2, ""), (3, "{cut"), (4, "[1]"), (5, '{"other": 1}'), (None, '{"prompt": "q", "completion": "a"}'), (5, '{"prompt": "q", "completion": "a"}')]
    rows = format_chats(spark.createDataFrame(odd, "conv_id long, record string")).collect()
    assert [(r.layout, r.formatted) for r in rows[:5]] == [(None, "")] * 5
    assert [(r.conv_id, r.layout) for r in rows[5:]] == [(None, "prompt"), (5, "prompt")]
    assert format_chats(spark.createDataFrame([], "conv_id long, record string")).count() == 0


def test_turn_rows_keep_their_order(spark):
    rows = [(1, n, role, text, "extra") for n, (role, text) in reversed(list(enumerate(TURNS)))]
    rows += [(2, 1, "user", "b", ""), (2, 1, "user", "b", ""), (2, None, None, None, None), (2, 0, "assistant", "é" * 100_000, "")]
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    records = lists.select("conv_id", message_record(lists.turns).alias("record"))
    back = {r.conv_id: r for r in read_chats(format_chats(records)).collect()}
    assert [tuple(t) for t in back[1].turns] == TURNS
    assert [tuple(t) for t in back[2].turns] == [("", ""), ("assistant", "é" * 100_000), ("user", "b"), ("user", "b")]
    digests = {r.conv_id: r for r in chat_digests(records).collect()}
    assert (digests[2].n_turns, digests[2].loss_chars) == (4, 100_000)
    assert digests[2].formatted_chars == len(mark_turns([tuple(t) for t in back[2].turns])[0])
