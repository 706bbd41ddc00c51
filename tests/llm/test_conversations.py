"""Formatting and repair of conversations.  All turns here are made up for the tests, some of them broken on purpose."""

import json
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronoledger.llm import chat_format as cf
from chronoledger.llm import conversation_repair as cr
from chronoledger.llm.common import gathered_turns


def test_records_of_all_layouts_become_turns(spark):
    hard = "a <| b <\\| c <|end|>\n\\<|start|>assistant<|message|> <\\\\| <"
    records = {
        1: {"prompt": "hi", "completion": hard},
        2: {"instruction": "sum up", "input": "a text", "output": "done"},
        3: {"instruction": "sum up", "output": None},
        4: {"system_prompt": "s", "question": hard, "response": "r"},
        5: {"messages": [{"role": "tool", "content": "1"}, {"role": None, "content": None}, {"content": hard, "role": "assistant"}]},
        6: {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": ""}]},
        7: {"messages": []},
        8: {"question": "unknown", "answer": "layout"},
    }
    rows = [(k, json.dumps(r), "x") for k, r in records.items()] + [(9, "{no json", "x"), (10, None, "x"), (1, json.dumps(records[1]), "x")]
    chats = cf.format_chats(spark.createDataFrame(rows, "id int, record string, layout string"), "id")
    read = chats.select("id", "layout", cf.read_turns(cf.joined(F.col("segments"))).alias("turns"), cf.trained_texts(F.col("segments")).alias("loss"))
    rows = read.collect()
    assert len(rows) == 11 and sum(r.id == 1 for r in rows) == 2
    turns = {r.id: r.turns and [tuple(t) for t in r.turns] for r in rows}
    assert turns[1] == [("user", "hi"), ("assistant", hard)]
    assert turns[2] == [("user", "sum up\n\na text"), ("assistant", "done")]
    assert turns[3] == [("user", "sum up"), ("assistant", "")]
    assert turns[4] == [("system", "s"), ("user", hard), ("assistant", "r")]
    assert turns[5] == [("tool", "1"), ("", ""), ("assistant", hard)]
    assert turns[6] == [("user", "q"), ("assistant", "")]
    assert turns[7] == []
    assert {r.id: r.loss for r in rows} == {k: t if t is None else [x for r, x in t if r == "assistant"] for k, t in turns.items()}
    assert {r.id for r in rows if r.layout is None} == {8, 9, 10}
    assert cf.format_chats(spark.createDataFrame([], "id int, record string"), "id").count() == 0


def test_control_strings_never_survive_in_texts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("<|\\>a\n") for _ in range(rng.randrange(12))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", cf.escaped(F.col("t")).alias("e"), cf.unescaped(cf.escaped(F.col("t"))).alias("u")).collect()
    assert all(r.t == r.u and "<|" not in r.e for r in rows)


def cheapest_of_all(turns):
    """The best of all lists of edits with at most two insertions."""
    best = (2 * len(turns), "D" * len(turns))

    def extend(i, roles, edits, cost):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if i < len(turns):
            t = turns[i]
            extend(i + 1, roles, edits + "D", cost + 2)
            if not t.must_go:
                extend(i + 1, roles + (t.initial or "?"), edits + "K", cost + 5 * t.cut_short)
                for role in "ua":
                    extend(i + 1, roles + role, edits + "R", cost + 1 + 5 * t.cut_short)
        if edits.count("I") < 2:
            for role in "ua":
                extend(i, roles + role, edits + "I", cost + 5)

    extend(0, "", "", 0)
    return best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.builds(cr.Turn, st.sampled_from(["s", "u", "a", "u", "a", "", "t"]), st.booleans(), st.booleans()), max_size=5))
def test_edits_are_the_cheapest_and_the_first_among_equals(turns):
    assert cr.cheapest_edits(turns) == cheapest_of_all(turns)


def test_long_conversations_are_repaired_in_pieces():
    clean = [cr.Turn("ua"[i % 2], False, False) for i in range(3000)]
    broken = clean[:700] + clean[701:1500] + [cr.Turn("a", True, False)] + clean[1500:]
    cost, edits = cr.cheapest_edits(broken)
    assert (cost, edits.count("D"), len(edits)) == (4, 2, len(broken))


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 2, "assistant", "cut sho"), (1, 1, None, " \n"), (1, None, "user", None),
        (2, 0, "user", "Hi."), (2, 1, "assistant", "Hi!"), (2, 1, "assistant", "Hi!"),
        (3, 5, "system", "Rules."), (3, 7, "assistant", "Yes?"),
    ]
    rows = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: r for r in cr.repair_conversations(gathered_turns(rows)).collect()}
    summary = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
    assert summary(found[1]) == (0, 2, 0, 1, 3, 8, "DDDD", [])
    assert summary(found[2]) == (0, 0, 1, 0, 1, 2, "KKD", [("user", "Hi."), ("assistant", "Hi!")])
    assert summary(found[3]) == (1, 0, 0, 0, 1, 1, "RK", [("user", "Rules."), ("assistant", "Yes?")])
    none = spark.createDataFrame([(1, []), (2, None)], "conv_id long, turns array<struct<turn: long, role: string, text: string>>")
    assert [summary(r) for r in cr.repair_conversations(none).collect()] == [(0, 0, 0, 0, 0, 0, "", [])] * 2
    assert cr.repair_conversations(none.limit(0)).count() == 0
