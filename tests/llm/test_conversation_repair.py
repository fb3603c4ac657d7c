"""Conversation repair against all edits tried out; the chat turns here are made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import pytest

from tallyline.llm.conversation_repair import conversations, repaired
from tallyline.llm.turn_edits import cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, piece string, cost int"


def tried_out(turns: str) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits, from every sequence of edits that could be cheapest."""
    best = (4 * len(turns), "D" * len(turns))
    for chosen in itertools.product("DKua", repeat=len(turns)):
        for inserted in itertools.product(("", "u", "a", "ua", "au"), repeat=len(turns) + 1):
            cost, edits, roles = 0, "", ""
            for turn, edit, new in zip([*turns, ""], [*chosen, ""], inserted, strict=True):
                edits, roles, cost = edits + "I" * len(new), roles + new, cost + 3 * len(new)
                if edit:
                    edits += edit if edit in "DK" else "R"
                    cost += {"D": 4, "K": 0}.get(edit, 3) + (99 if turn == "x" and edit != "D" else 3 * (turn.isupper() and edit != "D"))
                    roles += {"D": "", "K": turn.lower()}.get(edit, edit)
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, edits))
    return best[1], best[0]


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_are_the_cheapest(length):
    for turns in itertools.product("suaoUAx" if length < 3 else "suaUx", repeat=length):
        assert cheapest_edits("".join(turns))[:2] == tried_out("".join(turns)), turns


def plainly(rows):
    """Facts, edits and text of each conversation, in one piece."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn is not None, turn or 0, role or "", text or "", turn))
    result = {}
    for conv_id, turns in found.items():
        turns.sort(key=lambda t: t[:4])
        blank = duplicate = truncated = 0
        letters, seen = "", set()
        for _, _, role, text, _ in turns:
            bare = text.strip(" \t\n\x0b\x0c\r")
            letter = role[0] if role[:1] in tuple("sua") else "o"
            if not bare:
                blank, letter = blank + 1, "x"
            elif (role, text) in seen:
                duplicate, letter = duplicate + 1, "x"
            elif bare[-1] not in ".!?":
                truncated, letter = truncated + 1, letter.upper()
            letters += letter
            seen.add((role, text))
        numbers = [t[4] for t in turns if t[4] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        pairs = zip(turns, turns[1:], strict=False)
        illegal = sum((a[2] or " ")[0] + (b[2] or " ")[0] not in ("su", "ua", "au") for a, b in pairs)
        edits, cost, _ = cheapest_edits(letters)
        lines, left, due = [], iter(turns), "user"
        for edit in edits:
            turn = ("", "", "", "", None) if edit == "I" else next(left)
            if edit != "D":
                role = turn[2] if edit == "K" else due
                lines.append(f"{role}:{turn[3]}")
                due = "assistant" if role[0] == "u" else "user"
        result[conv_id] = (gaps, blank, duplicate, truncated, illegal, cost, edits, "\n".join(lines))
    return result


def invented(rng, conv_ids, most):
    texts = ["Hello.", "Yes!", "Why?", "And then", " ", "", None, "A word", "Fine. "]
    for conv_id in conv_ids:
        turn = 0
        for _ in range(rng.randrange(1, most)):
            turn += rng.choice([1, 1, 1, 1, 3])
            text = rng.choice([*texts, f"Number {rng.random()}.", f"Number {rng.random()}.", f"Cut {rng.random()}"])
            yield conv_id, rng.choice([turn] * 9 + [None]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]), text


@pytest.mark.parametrize(("batch_rows", "piece_turns"), [(10_000, 1000), (7, 3), (1, 1)])
def test_pieces_give_the_same_as_whole_conversations(spark, batch_rows, piece_turns):
    """However conversations are cut, also one of 400 turns."""
    rng = random.Random(batch_rows)
    rows = [*invented(rng, range(60), 12), *invented(rng, [100], 800), *invented(rng, [None], 20)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = conversations(repaired(spark.createDataFrame([(*r, "a", 7) for r in rows], SCHEMA), piece_turns)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = plainly(rows)
    assert len(got) == len(want)
    for row in got:
        assert tuple(row)[1:] == want[row["conv_id"]], row["conv_id"]


def test_no_turns(spark):
    assert conversations(repaired(spark.createDataFrame([], SCHEMA))).collect() == []
