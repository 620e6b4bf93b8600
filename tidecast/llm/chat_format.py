"""Chat transcripts from records of different layouts.

Records are variants. The paths of a record's fields, hashed, are the fingerprint of its
layout, and each known fingerprint selects a mapping: expressions that say where the turns
are. The turns are then written with marks between them, and strings in a text that look
like marks are escaped so that they can be told apart and restored. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role: string, text: string>>"


def _pair(asked: str, answered: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {asked}), named_struct('role', 'assistant', 'text', {answered}))"


def _field(name: str) -> str:
    return f"variant_get({{r}}, '$.{name}', 'string')"


#: For each layout an example of its fields, and its turns as SQL over the variant {r}.
LAYOUTS = {
    "turns": ('{"turns": [{"role": "", "text": ""}]}', f"variant_get({{r}}, '$.turns', '{_TURNS}')"),
    "messages": ('{"messages": [{"role": "", "content": ""}]}', "transform(variant_get({r}, '$.messages', 'array<struct<role: string, content: string>>'), m -> named_struct('role', m.role, 'text', m.content))"),
    "conversations": ('{"conversations": [{"from": "", "value": ""}]}', "transform(variant_get({r}, '$.conversations', 'array<struct<from: string, value: string>>'), m -> named_struct('role', case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end, 'text', m.value))"),
    "response": ('{"prompt": "", "response": ""}', _pair(_field("prompt"), _field("response"))),
    "completion": ('{"prompt": "", "completion": ""}', _pair(_field("prompt"), _field("completion"))),
    "instruction": ('{"instruction": "", "output": ""}', _pair(_field("instruction"), _field("output"))),
    "instruction_input": ('{"instruction": "", "input": "", "output": ""}', _pair(f"concat_ws('\\n', {_field('instruction')}, nullif({_field('input')}, ''))", _field("output"))),
}
START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
#: The beginnings of control strings, of this template and of other common ones, and what may follow them.
_MARK = r"([<\[])(\\*)(\||/?s>|/?INST\]|<?/?SYS>)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<?/?SYS>)"


def escape(text: Column) -> Column:
    """Put a backslash into each control string, one more where there are some already."""
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fingerprint(record: Column) -> Column:
    """A hash of the paths of a variant's fields, whatever the types of their values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (STRING|VOID|BIGINT|BOOLEAN|DOUBLE|FLOAT|DATE|TIMESTAMP|BINARY|DECIMAL\([0-9,]+\))(?=[,>])", ":"))


def turns_of(records: DataFrame, record: str) -> DataFrame:
    """Add `turns`, an array of (role, text), to rows whose column `record` holds a variant.

    Rows of an unknown layout, with other fields than a known one, have null turns. A column
    that is already named `turns` is replaced.
    """
    mark, found = fingerprint(F.col(record)), F.lit(None).cast(_TURNS)
    for example, turns in LAYOUTS.values():
        marks = [fingerprint(F.parse_json(F.lit(x))) for x in {example, re.sub(r"\[.*\]", "[]", example)}]
        found = F.when(mark.isin(*marks), F.expr(turns.replace("{r}", f"`{record}`")).cast(_TURNS)).otherwise(found)
    return records.withColumn("turns", found)


def from_rows(rows: DataFrame) -> DataFrame:
    """One record for each conversation of rows (conv_id, turn, role, text): conv_id and a variant.

    Turns come in the order of their numbers, nulls first, then by role and text. Rows
    without a conv_id are one conversation.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    turns = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.toDF("conv_id", "turn", "role", "text").groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.to_variant_object(F.struct("turns")).alias("record"))


def write_chats(chats: DataFrame) -> DataFrame:
    """Add `formatted` and `loss_spans` to rows with `turns`.

    formatted holds all turns between marks. loss_spans has the start, counted from 1, and
    the length of each assistant text in it: what a loss should be taken on. A null role or
    text is empty, and null turns are none. Columns that already have these names are replaced.
    """
    def parts(t: Column) -> Column:
        role = F.replace(escape(F.coalesce(t["role"], F.lit(""))), F.lit("\n"), F.lit(LINE))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.coalesce(t["text"], F.lit(""))).alias("text"), (F.coalesce(t["role"], F.lit("")) == "assistant").alias("loss"))

    tail = f"{END}\n"
    chats = chats.withColumn("_parts", F.transform(F.coalesce("turns", F.array().cast(_TURNS)), parts))
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "")
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def add(have: Column, p: Column) -> Column:
        begin = have["at"] + F.length(p["head"])
        own = F.array(F.struct(begin.alias("start"), F.length(p["text"]).alias("length")))
        return F.struct((begin + F.length(p["text"]) + len(tail)).alias("at"), F.when(p["loss"], F.concat(have["spans"], own)).otherwise(have["spans"]).alias("spans"))

    return chats.withColumn("formatted", text).withColumn("loss_spans", F.aggregate("_parts", start, add, lambda have: have["spans"])).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns that `write_chats` wrote, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, re.escape(START)), lambda p: p != "")

    def turn(p: Column) -> Column:
        body = F.substring(p, F.instr(p, F.lit("\n")) + 1, F.length(p))
        role = F.replace(F.substring_index(p, "\n", 1), F.lit(LINE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.left(body, F.length(body) - len(END) - 1)).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, one piece after the other, as it was before it was escaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")
