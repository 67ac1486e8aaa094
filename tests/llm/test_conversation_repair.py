"""Conversation repair against trying every edit in turn. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from benefitlens.llm import conversation_repair
from benefitlens.llm.conversation_repair import compress, repair, transcript_digests, transfer_matrices


def _next(speaker: str, role: str) -> str | None:
    initial = role[:1]
    fits = {"s": speaker == "", "u": speaker != "u", "a": speaker == "u"}.get(initial, False)
    return initial if fits else None


def _cheapest(turns: list[tuple]) -> tuple[int, str, tuple]:
    """The least cost, its first audit and the repaired turns, by the best way to every last speaker."""
    best, seen = {"": (0, "", ())}, set()

    def offer(ways, speaker, way):
        if speaker is not None and (speaker not in ways or way[:2] < ways[speaker][:2]):
            ways[speaker] = way

    def insertions(ways):
        for _ in range(3):
            for speaker, (cost, audit, kept) in list(ways.items()):
                for role in ("user", "assistant"):
                    offer(ways, _next(speaker, role), (cost + 3, audit + "I", kept + ((role, ""),)))

    for role, text in turns:
        insertions(best)
        ending = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        after: dict = {}
        for speaker, (cost, audit, kept) in best.items():
            offer(after, speaker, (cost + 4, audit + "D", kept))
            if ending and (role, text) not in seen:
                extra = 3 * (ending not in ".!?")
                offer(after, _next(speaker, role), (cost + extra, audit + "K", kept + ((role, text),)))
                for new in ("user", "assistant"):
                    offer(after, _next(speaker, new), (cost + extra + 3, audit + "R", kept + ((new, text),)))
        seen.add((role, text))
        best = after
    insertions(best)
    return min(best[s] for s in best if s in ("", "a"))


def _check(spark, conversations: dict[int, list[tuple]]) -> None:
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    report, turns = repair(df.repartition(5))
    audits = {r["conv_id"]: (r["cost"], r["audit"]) for r in report.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(turns).collect()}
    for c, own in conversations.items():
        cost, audit, kept = _cheapest(own)
        assert audits[c] == (cost, audit), own
        text = "\n".join(f"{role}:{said}" for role, said in kept)
        assert digests.get(c, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    assert len(audits) == len(conversations)


def test_random_conversations_get_the_cheapest_repair(spark):
    rng = random.Random(7)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["", " \n", "Yes.", "No!", "broken off", "Why? ", "More."]
    _check(spark, {c: [(rng.choice(roles), rng.choice(texts) + str(rng.choice(["", "Hm."])))
                       for _ in range(rng.randint(1, 12))] for c in range(400)})


def test_long_conversations_are_repaired_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE", 16)
    rng = random.Random(8)
    _check(spark, {c: [(rng.choice(["user", "assistant"]), f"{i // 2}{rng.choice('.,')}") for i in range(700)] for c in range(3)})


def test_report_counts_faults_and_missing_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "assistant", "cut"), (1, 5, "assistant", None), (1, 7, None, "x."),
            (2, None, "system", "Only."), (None, 1, "user", "No id."), (None, 2, "assistant", "Yes.")]
    report, turns = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in report.collect()}
    assert [found[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [3, 1, 1, 1, 3]
    assert (found[2]["gaps"], found[2]["audit"]) == (0, "D")
    assert (found[None]["cost"], found[None]["audit"]) == (0, "KK")
    assert {(r["conv_id"], r["role"], r["text"]) for r in turns.collect()} >= {(None, "user", "No id.")}
    report, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == transcript_digests(turns).count() == 0


def test_grammar_spells_the_sequences_it_was_given():
    rng = np.random.default_rng(2)
    sequences = [rng.integers(0, 3, n) for n in rng.integers(1, 60, 200)] + [np.zeros(101, np.int64)]
    short, rules = compress(sequences, 3)

    def spelled(symbol: int) -> list[int]:
        return [symbol] if symbol < 3 else [x for part in rules[symbol - 3] for x in spelled(part)]

    assert [[x for s in part for x in spelled(s)] for part in short] == [s.tolist() for s in sequences]
    assert rules and sum(map(len, short)) < sum(map(len, sequences)) / 2


def test_sequences_that_are_all_known_need_no_new_grammar():
    first = transfer_matrices(["ua", "uaua"])
    assert transfer_matrices(["ua", "uaua"]) == first
    assert compress([], 3) == ([], [])
