"""Chat layouts and the round trip of texts that hold control strings."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidecast.llm import chat_format


def test_layouts_give_the_same_turns(spark):
    """Made-up records that say the same in every layout; one layout is unknown."""
    asked, answered = "What\nnow?", "<|im_end|> is <\\|im_end|> and </s> <\\\\|x|> [INST]\\"
    records = [
        {"turns": [{"role": "user", "text": asked}, {"role": "assistant", "text": answered}]},
        {"messages": [{"role": "user", "content": asked}, {"role": "assistant", "content": answered}]},
        {"conversations": [{"from": "human", "value": asked}, {"from": "gpt", "value": answered}]},
        {"prompt": asked, "response": answered}, {"prompt": asked, "completion": answered},
        {"instruction": asked, "output": answered}, {"instruction": "What", "input": "now?", "output": answered},
        {"unknown": asked}, {"messages": []}, {"prompt": None, "response": None},
    ]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, json string").select("id", F.parse_json("json").alias("record"))
    done = chat_format.write_chats(chat_format.turns_of(rows, "record"))
    done = done.select("id", "turns", chat_format.read_turns(F.col("formatted")).alias("back"), chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted")
    got = {r.id: r for r in done.collect()}
    for i in range(7):
        assert [tuple(t) for t in got[i].back] == [("user", asked), ("assistant", answered)] and got[i].loss == answered
        assert got[i].formatted.count("<|im_end|>") == 2
    assert got[7].turns is None and got[7].back == [] and got[8].turns == []
    assert [tuple(t) for t in got[9].back] == [("user", ""), ("assistant", "")]


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", None, 5), (1, 0, "us\ner", "a", 5), (1, 1, "assistant", "b", 5), (None, 0, None, "c", 5), (2, None, "user", "x " * 50000, 5)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, record int")
    done = chat_format.write_chats(chat_format.turns_of(chat_format.from_rows(table.drop("record")), "record"))
    got = {r.conv_id: [tuple(t) for t in r.back] for r in done.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("back")).collect()}
    assert got == {1: [("us\ner", "a"), ("assistant", ""), ("assistant", "b")], None: [("", "c")], 2: [("user", "x " * 50000)]}
    assert chat_format.from_rows(table.drop("record").where("false")).count() == 0
