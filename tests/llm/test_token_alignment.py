"""Token alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tidecast.llm import token_alignment
from tidecast.llm.token_alignment import Aligner, alignments, link_statistics

TEXTS = [
    None, "", " ", "a", "The cat sat.", "The cat sat. The dog sat, too.", "two  spaces   and a tail  ", "line\nbreaks\r\nand);\r\ttabs \r x", "a space sign ▁ here",
    "</s> <|endoftext|> <0x0A> <unk>", "ÀÉ é ﬁ 中文字 テスト 🙂", "zero \x00 byte", "\x1c\x85\xa0 odd　white space", "The cat sat. " * 700, "q" * 3000,
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def notation(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def _expected(rows, files) -> tuple[list[list], list[tuple]]:
    """Groups and statistics of each row, from encodings of the whole texts."""
    with open(files[0], encoding="utf-8") as definition, open(files[1], "rb") as model:
        tools = Aligner(definition.read(), model.read())
    every, documents = [], Counter()
    for _, text in rows:
        a = tools.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = tools.b.encode(text) if text else []
        sides = [[table[i] for i in ids] for table, ids in ((tools.a_bytes, a), (tools.b_bytes, b))]
        if any(b"".join(side) != f" {text}".encode() for side in sides):
            a, b, sides = [], [], [[], []]
        groups, left, right = [], b"", b""
        ids = ([], [])
        while len(a) or len(b):
            which = 0 if len(left) <= len(right) else 1
            token = sides[which].pop(0)
            ids[which].append((a, b)[which].pop(0))
            left, right = (left + token, right) if which == 0 else (left, right + token)
            if len(left) == len(right):
                groups.append(([*ids[0]], [*ids[1]]))
                ids[0].clear(), ids[1].clear()
                left = right = b""
        every.append(groups)
        documents.update({(x, y) for group in groups for x in group[0] for y in group[1]})
    most = Counter()
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    stats = []
    for (doc_id, _), groups in zip(rows, every):
        links = [(x, y) for group in groups for x in group[0] for y in group[1]]
        digest = hashlib.sha256(notation(groups).encode()).hexdigest() if groups else ""
        sizes = sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links)
        stats.append((doc_id, *sizes, digest, sum(documents[link] == most[link[0]] for link in links), sum(documents[link] for link in links)))
    return every, stats


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, 5, "x") for i, t in rows], "doc_id long, text string, n_a int, id string").repartition(3)


def test_statistics_equal_the_plain_version(spark, files):
    rows = [*enumerate(TEXTS), (None, "no id"), (4, "The cat sat."), (4, "The cat sat.")]
    got = link_statistics(_docs(spark, rows), *files)
    assert got.columns == ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(_expected(rows, files)[1], key=repr)


def test_groups_equal_the_plain_version(spark, files):
    rows = list(enumerate(TEXTS))
    got = {r.id: [(g.a, g.b) for g in r.groups] for r in alignments(_docs(spark, rows), *files).collect()}
    assert got == dict(enumerate(_expected(rows, files)[0]))


def test_texts_without_tokens_count_nothing(spark, files):
    """A space sign of the piece model in a text reads back as a space, so the text has no tokens."""
    got = {r.id: r for r in link_statistics(_docs(spark, [(1, "a ▁ b"), (2, None), (3, "a b")]), *files).collect()}
    assert got[1][1:] == got[2][1:] == (0, 0, 0, 0, "", 0, 0)
    assert got[3].n_links == got[3].n_best == got[3].count_sum == 2


def test_empty_table(spark, files):
    assert link_statistics(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_groups_of_several_tokens():
    ends = token_alignment.common_cuts([1, 2, 4], [2, 3, 4])
    assert [e.tolist() for e in ends] == [[2, 3], [1, 3]]
    groups = token_alignment.Groups(np.array([0, 1, 2]), np.array([3, 4, 4]), *ends)
    assert [(link >> 32, link & 0xFF) for link in groups.links().tolist()] == [(0, 3), (1, 3), (2, 4), (2, 4)]
