"""The burst trie against one built turn by turn, for containers of every size."""

import hashlib
import random

import pytest

from knockwise.llm import queries

ROW = "conv_id long, turns array<struct<role:string,text:string>>, path int, head string"


def made_up():
    """Invented conversations with shared beginnings, copies and odd turns."""
    rng = random.Random(9)
    words = ["hi", "no", "why?", "", None, "längere Antwort 😀", "x" * 5_000]
    rows = []
    for i in range(400):
        length = rng.choice([0, 1, 2, 3, 5, 8])
        turns = [(rng.choice(["user", "user", "assistant"]), rng.choice(words[: 2 + d])) for d in range(min(length, 5))]
        rows.append((i * 7 % 1000 - 50, turns + [("user", "bye")] * (length - len(turns))))
    common = [("user", "hello"), ("assistant", "hello, what is it?")]
    rows += [(2000 + i, common) for i in range(300)]  # a hot conversation
    rows += [(3000 + i, [*common, ("user", f"question {i}")]) for i in range(80)]
    rows += [(4000, None), (4001, [(None, "a role is missing")]), (4002, [("", "a role is missing")])]
    rows += [(4003, [("user", "a")] * 300), (4004, [("user", "a")] * 299), (4005, [("usera", "")]), (4006, [("user", "a")])]
    return rows


def turn_by_turn(rows):
    members, ends = {}, {}
    for conv, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        ends.setdefault(turns, []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    figures = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        children, leaves, saved = figures.get(node, (0, 0, 0))
        figures[node] = total = (children, leaves or 1, saved + own)
        if node:
            up = figures.get(node[:-1], (0, 0, 0))
            figures[node[:-1]] = (up[0] + 1, up[1] + total[1], up[2] + total[2])
    return sorted(
        (
            (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), *figures[node],
             hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
            for node, m in members.items()
        ),
        key=repr,
    )


@pytest.mark.parametrize("container", [10_000, 60, 4])
def test_nodes(spark, container):
    rows = made_up()
    if container == 4:  # every shared turn costs a burst here, so no conversation of 300 turns
        rows = [r for r in rows if r[0] not in (4003, 4004)]
    frame = spark.createDataFrame([(*r, 1, "clash") for r in rows], ROW).repartition(6)
    found = queries.share_beginnings(frame, container=container).collect()
    assert sorted(map(tuple, found), key=repr) == turn_by_turn(rows)


def test_no_conversations(spark):
    assert queries.share_beginnings(spark.createDataFrame([], ROW)).count() == 0
