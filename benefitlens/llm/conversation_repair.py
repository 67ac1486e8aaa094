"""Cheapest repair of damaged conversations: who speaks when, and what is missing.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Every turn is kept (free), given the role user or assistant
(3), or deleted (4); turns without text can be inserted (3). Blank and repeated
turns must go, and a turn that breaks off costs 3 more if it stays. Of the
cheapest repairs, the one whose edits (D, I, K, R in order) sort first is taken.

Turns become one letter each, for role and fault. Re-Pair compresses the letter
sequences of many conversations into one grammar: its most frequent pair of
symbols becomes a rule until no pair is frequent. Each rule has one min-plus matrix,
from the last speaker before it to the last speaker after it, of costs and edits;
edits are ropes, joined without copying. A rule's matrix is the product of its two
symbols' matrices, and serves every conversation that contains the rule.

Turns stand in the order of ``turn`` (nulls first), equal ones as stored. Long
conversations are cut into pieces of ``PIECE`` turns; only letters and edits of one
conversation meet in a task, never its texts. A null role or text is an empty one,
and rows without ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import materialize

PIECE = 1024
FREQUENT = 16                           # rarer pairs cost more to find than they save
DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
_NOBODY, _SYSTEM, _USER, _ASSISTANT = range(4)
_KNOWN_SEQUENCES = 200_000

Matrix = list[list[tuple | None]]       # (cost, rope of edits) or None where there is no way


def _flat(rope: str | tuple) -> str:
    parts, waiting = [], [rope]
    while waiting:
        rope = waiting.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            waiting += (rope[1], rope[0])
    return "".join(parts)


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way through ``a`` and then ``b``, between every two speakers."""
    result: Matrix = []
    for row in a:
        line = []
        for end in range(4):
            best = None
            for way, column in zip(row, b):
                if way is None or column[end] is None:
                    continue
                cost, rope = way[0] + column[end][0], (way[1], column[end][1])
                if best is None or cost < best[0]:
                    best = (cost, rope)
                elif cost == best[0]:
                    best = (cost, min(_flat(best[1]), _flat(rope)))
            line.append(best)
        result.append(line)
    return result


def _matrix(ways: dict[tuple[int, int], tuple[int, str]]) -> Matrix:
    return [[ways.get((i, j)) for j in range(4)] for i in range(4)]


_STAY = {(i, i): (0, "") for i in range(4)}
INSERTS = _matrix(_STAY | {(i, _USER): (INSERT, "I") for i in (_NOBODY, _SYSTEM, _ASSISTANT)}
                  | {(i, _ASSISTANT): (2 * INSERT, "II") for i in (_NOBODY, _SYSTEM)}
                  | {(_USER, _ASSISTANT): (INSERT, "I")})


def turn_matrix(letter: str) -> Matrix:
    """Insertions before a turn, then its own edit.

    ``-`` must be deleted; ``s``, ``u``, ``a`` and ``x`` (another role) may stay; capitals break off.
    """
    ways = {(i, i): (DELETE, "D") for i in range(4)}
    if letter != "-":
        extra, role = BROKEN_OFF * letter.isupper(), letter.lower()
        for before in range(4):
            after = _ASSISTANT if before == _USER else _USER
            keeps = role == "a" if before == _USER else role == "u"
            ways[before, after] = (extra, "K") if keeps else (REROLE + extra, "R")
        if role == "s":
            ways[_NOBODY, _SYSTEM] = (extra, "K")
    return product(INSERTS, _matrix(ways))


def compress(sequences: list[np.ndarray], symbols: int) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair: the sequences in terms of rules, and each rule's two symbols.

    Rule i is symbol ``symbols + i``.
    """
    ends = np.cumsum([len(s) + 1 for s in sequences], dtype=np.int64)
    line = np.full(ends[-1] if len(ends) else 0, -1)
    inside = np.ones(len(line), bool)
    inside[ends - 1] = False
    line[inside] = np.concatenate(sequences) if sequences else 0
    rules: list[tuple[int, int]] = []
    while len(line) > 1:
        at = np.flatnonzero((line[:-1] >= 0) & (line[1:] >= 0))
        pairs, counts = np.unique(line[at] << 32 | line[at + 1], return_counts=True)
        if not len(pairs) or counts.max() < FREQUENT:
            break
        top = int(pairs[counts.argmax()])
        left, right = top >> 32, top & 0xFFFFFFFF
        at = at[(line[at] == left) & (line[at + 1] == right)]
        if left == right:                               # of a run, take every other place
            starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            run = np.repeat(starts, np.diff(np.append(starts, len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        line[at] = symbols + len(rules)
        line = np.delete(line, at + 1)
        rules.append((left, right))
    return [part[:-1] for part in np.split(line, np.flatnonzero(line < 0) + 1)[:-1]], rules


_LETTERS = "-suaxSUAX"
_known: dict[str, Matrix] = {}


def transfer_matrices(sequences: Iterable[str]) -> dict[str, Matrix]:
    """The matrix of every letter sequence, by one grammar over those not yet known."""
    wanted = set(sequences)
    if len(_known) > _KNOWN_SEQUENCES:
        _known.clear()
    new = sorted(wanted - _known.keys())
    code = np.zeros(128, np.int64)
    code[np.frombuffer(_LETTERS.encode(), np.uint8)] = np.arange(len(_LETTERS))
    short, rules = compress([code[np.frombuffer(s.encode(), np.uint8)] for s in new], len(_LETTERS))
    matrices = [turn_matrix(letter) for letter in _LETTERS]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    for sequence, symbols in zip(new, short):
        whole = reduce(product, (matrices[s] for s in symbols))
        _known[sequence] = [[way and (way[0], _flat(way[1])) for way in row] for row in whole]
    return {s: _known[s] for s in wanted}


_PIECES = ("conv_id long, piece long, letters string, places array<long>, blank long, duplicate long, truncated long, "
           "illegal long, first_role string, last_role string, turns long, first_turn long, last_turn long")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as rows of up to ``PIECE`` turns of one conversation."""
    piece = TaskContext.get().partitionId() << 40
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv = batch["conv_id"].fill_null(0).to_numpy() * 2 + batch["conv_id"].is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        since = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        cuts = np.append(np.flatnonzero(since % PIECE == 0), n)
        first, last = cuts[:-1], cuts[1:] - 1
        letters, roles, faults = ("".join(batch[c].to_pylist()) for c in ("letter", "role", "fault"))
        role = np.frombuffer(roles.encode(), np.uint8)
        legal = np.isin(role[:-1].astype(int) << 8 | role[1:], [int.from_bytes(p) for p in (b"su", b"ua", b"au")])
        inner = np.ones(n, bool)
        inner[first] = False
        fault = np.frombuffer(faults.encode(), np.uint8)
        count = lambda found: np.add.reduceat(found.astype(np.int64), first)
        turn, dated = batch["turn"].fill_null(0).to_numpy(), batch["turn"].is_valid().to_numpy(zero_copy_only=False)
        new_turn = dated & np.append(True, (turn[1:] != turn[:-1]) | ~dated[:-1] | ~inner[1:])
        # Nulls come first, so the first turn of a piece stands where the nulls end.
        undated = count(~dated)
        opening = np.minimum(first + undated, last)
        known = dated[last]
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch["conv_id"].take(pa.array(first)), "piece": pa.array(piece + np.arange(len(first))),
            "letters": [letters[a:b] for a, b in zip(cuts, cuts[1:])],
            "places": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch["place"]),
            "blank": count(fault == ord("b")), "duplicate": count(fault == ord("d")), "truncated": count(fault == ord("t")),
            "illegal": count(inner & np.append(False, ~legal)),
            "first_role": [roles[i] for i in first], "last_role": [roles[i] for i in last],
            "turns": count(new_turn), "first_turn": pa.array(turn[opening], mask=~known),
            "last_turn": pa.array(turn[last], mask=~known)})
        piece += len(first)


class _Path:
    """The edits of the pieces so far, shared between ways that begin alike."""

    __slots__ = ("before", "edits")

    def __init__(self, before: _Path | None, edits: str):
        self.before, self.edits = before, edits

    def __lt__(self, other: _Path) -> bool:
        """Whether these edits sort first; both paths have equally many pieces."""
        mine, theirs, a, b = [], [], self, other
        while a is not b:
            mine.append(a.edits)
            theirs.append(b.edits)
            a, b = a.before, b.before
        return "".join(reversed(mine)) < "".join(reversed(theirs))

    def pieces(self) -> list[str]:
        found, at = [], self
        while at is not None:
            found.append(at.edits)
            at = at.before
        return found[::-1]


def _step(ways: list[tuple[int, _Path | None] | None], matrix: Matrix) -> list:
    """The cheapest way to every speaker after one more piece."""
    after = []
    for end in range(4):
        options = [(way[0] + row[end][0], _Path(way[1], row[end][1]))
                   for way, row in zip(ways, matrix) if way is not None and row[end] is not None]
        least = min((cost for cost, _ in options), default=None)
        tied = [path for cost, path in options if cost == least]
        after.append((least, min(tied)) if tied else None)
    return after


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPAIRED = f"conv_id long, step long, place long, edit string, role string, report struct<{_REPORT}>"


class _Conversation:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.places, self.roles = conv_id, [], []
        self.ways = [(0, None), None, None, None]
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
        self.first_turn = self.last_turn = self.last_role = None

    def add(self, row: dict, matrix: Matrix) -> None:
        for name in self.counts:
            self.counts[name] += row[name]
        if self.last_role is not None:
            self.counts["illegal"] += self.last_role + row["first_role"] not in ("su", "ua", "au")
        self.last_role = row["last_role"]
        if row["turns"]:
            self.counts["turns"] -= self.last_turn == row["first_turn"]
            self.first_turn = row["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = row["last_turn"]
        self.places.append(row["places"])
        self.roles.append(row["letters"])
        self.ways = _step(self.ways, matrix)

    def repaired(self) -> pa.RecordBatch:
        """Every edit in order, and a last row with the report."""
        ends = [way for i, way in enumerate(_step(self.ways, INSERTS)) if way and i in (_NOBODY, _ASSISTANT)]
        cost, path = min(ends, key=lambda way: way[0])
        for other, way in ends:
            if other == cost and way is not path and way < path:
                path = way
        edits = "".join(path.pieces())
        places, letters = (x for part in self.places for x in part), iter("".join(self.roles))
        at, roles, speaker = [], [], ""
        for edit in edits:
            at.append(None if edit == "I" else next(places))
            letter = "" if edit == "I" else next(letters)
            new = None
            if edit == "K":
                speaker = letter.lower()
            elif edit != "D":
                speaker = "a" if speaker == "u" else "u"
                new = "assistant" if speaker == "a" else "user"
            roles.append(new)
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.counts["turns"]
        report = {"gaps": gaps, "cost": cost, "audit": edits} | {
            k: self.counts[k] for k in ("blank", "duplicate", "truncated", "illegal")}
        n = len(edits)
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array([self.conv_id] * (n + 1), pa.int64()), "step": pa.array(range(n + 1), pa.int64()),
            "place": pa.array(at + [None], pa.int64()), "edit": pa.array(list(edits) + [None], pa.string()),
            "role": pa.array(roles + [None], pa.string()),
            "report": pa.array([None] * n + [report], pa.struct(
                [(name, pa.string() if name == "audit" else pa.int64())
                 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")]))})


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, done = None, []
    for batch in batches:
        rows = batch.to_pylist()
        matrices = transfer_matrices(row["letters"] for row in rows)
        for row in rows:
            if current is None or current.conv_id != row["conv_id"]:
                if current is not None:
                    done.append(current.repaired())
                current = _Conversation(row["conv_id"])
            current.add(row, matrices[row["letters"]])
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if current is not None:
        yield current.repaired()


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``conv_id, turn, role, text``.

    Returns a report with one row per conversation (``conv_id``, missing turn
    numbers as ``gaps``, faults by kind, ``illegal`` successions of roles, ``cost``
    and the edits as ``audit``) and the repaired turns (``conv_id, step, role, text``).
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = materialize(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), empty("role"), empty("text"))
        .withColumn("place", F.monotonically_increasing_id()), "conversation turns")

    ending = F.right(F.rtrim("text", F.lit(SPACE_CHARACTERS)), F.lit(1))
    initial = F.left("role", F.lit(1))
    marked = turns.select("conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
                          F.when(ending == "", "b").when(~ending.isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
                          F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("said"))
    firsts = (marked.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "place")).alias("first"))
              .select(F.col("first.place").alias("first_place")))
    fault = (F.when(F.col("fault") == "b", "b").when(F.col("first_place").isNull(), "d").otherwise(F.col("fault")))
    letter = (F.when(fault.isin("b", "d"), "-").when(fault == "t", F.upper("role")).otherwise(F.col("role")))
    order = ["conv_id", "turn", "place"]
    pieces = materialize(marked.join(firsts, marked["place"] == firsts["first_place"], "left")
                         .select(*order, "role", fault.alias("fault"), letter.alias("letter"))
                         .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pieces, _PIECES),
                         "conversation pieces")
    repaired = materialize(pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
                           .mapInArrow(_repair, _REPAIRED), "conversation edits")
    report = repaired.where("report IS NOT NULL").select("conv_id", "report.*")
    kept = (repaired.where("edit IN ('K', 'R')").withColumnRenamed("role", "new_role").drop("conv_id").join(turns, "place")
            .select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text"))
    inserted = repaired.where("edit = 'I'").select("conv_id", "step", "role", F.lit("").alias("text"))
    return report, kept.unionByName(inserted)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, done = (), None, []
    for batch in batches:
        for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if current != (conv_id,):
                if digest is not None:
                    done.append((current[0], digest.hexdigest()))
                current, digest = (conv_id,), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                         ["conv_id", "sha256"])
        done = []
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current[0]], pa.int64()), "sha256": [digest.hexdigest()]})


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines in order of ``step``.

    Turns stream through one digest, so a conversation of any length fits.
    """
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "role", "text")
            .mapInArrow(_digests, "conv_id long, sha256 string"))
