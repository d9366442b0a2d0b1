"""The cheapest repair of damaged conversations.

A sound conversation may open with a system turn and goes on in pairs of a user
and an assistant turn.  Turns can be kept, given another role, deleted or
inserted, each at a price.  ``lightest_repair`` deduces how the rest of a
conversation can be mended from how a shorter rest can, the cheapest first, and
stops as soon as the whole is reached.

Long conversations are cut into stretches.  Each stretch says what it costs to
get through it from any state to any other; a walk over these few numbers picks
the states at the cuts, and then every stretch is mended on its own.
"""

from __future__ import annotations

import heapq
from hashlib import sha256
from itertools import product
from typing import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

ROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # prices; keeping a turn is free
START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
_INTO = {SYSTEM: [(START, "s")], USER: [(START, "u"), (SYSTEM, "u"), (ASSISTANT, "u")], ASSISTANT: [(USER, "a")], START: []}
_NEXT = {(before, role): after for after, ways in _INTO.items() for before, role in ways}
_CLOSING = {START: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}
_SPACE = " \t\n\x0b\x0c\r"

_TURN = "turn: long, role: string, fault: string, text: string"
_STRETCH = f"conv_id long, part int, stretch int, marks string, turns array<struct<{_TURN}>>"
_MENDED = f"conv_id long, part int, stretch int, cost long, steps array<struct<edit: string, {_TURN}, new_role: string>>"


def lightest_repair(marks: str, begin: int = START, end: int | None = None) -> tuple[int, str] | None:
    """Cost and edits (K, R, D, I for keep, role, delete, insert) of the cheapest way through ``marks``.

    ``marks`` has one letter for each turn: s, u or a for its role, x for any
    other one, a capital if its text is cut off, and - if it must go.  ``begin``
    and ``end`` are the states before and after; without ``end`` the conversation
    must be complete, and turns may be inserted behind the last one.  Of equally
    cheap edits the first in ASCII order counts; None if there is no way.

    An item is a state before the last ``done`` turns, with the cost and edits to
    finish from there.  Every deduction adds cost or turns, so what is popped
    first for an item is final.  Edits are added in front, which keeps their order.
    """
    agenda = [(0, 0, "", state) for state in ((START, ASSISTANT) if end is None else (end,))]
    final = set()
    while agenda:
        cost, done, edits, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(marks) and state == begin:
            return cost, edits
        mark = marks[-1 - done] if done < len(marks) else ""
        cut_off = TRUNCATED if mark.isupper() else 0
        if mark:
            heapq.heappush(agenda, (cost + DELETE, done + 1, "D" + edits, state))
        for before, role in _INTO[state]:
            if mark.lower() == role:
                heapq.heappush(agenda, (cost + cut_off, done + 1, "K" + edits, before))
            if role != "s":
                if mark and mark != "-":
                    heapq.heappush(agenda, (cost + ROLE + cut_off, done + 1, "R" + edits, before))
                if done or end is None:
                    heapq.heappush(agenda, (cost + INSERT, done, "I" + edits, before))
    return None


def passage_costs(marks: str) -> list[int]:
    """For each state before and after a stretch its cost and the rank of its edits, -1 if there is no way."""
    ways = {(a, b): lightest_repair(marks, a, b) for a, b in product(range(4), range(4))}
    ranks = {edits: i for i, edits in enumerate(sorted({w[1] for w in ways.values() if w}))}
    return [n for w in ways.values() for n in ((w[0], ranks[w[1]]) if w else (-1, -1))]


def choose_states(stretches: list[list[int]]) -> list[list[int]]:
    """The states before and after each stretch of a conversation in its cheapest repair.

    The edits of two ways through a stretch always differ before one of them ends,
    so comparing them stretch by stretch orders the whole.
    """
    after, choices = _CLOSING, []
    for costs in reversed(stretches):
        best = {}
        for a, b in product(range(4), range(4)):
            cost, rank = costs[8 * a + 2 * b:8 * a + 2 * b + 2]
            if cost >= 0 and b in after:
                best[a] = min(best.get(a, (float("inf"),)), (cost + after[b], rank, b))
        choices.append(best)
        after = {a: way[0] for a, way in best.items()}
    states = [START]
    for best in reversed(choices):
        states.append(best[states[-1]][2])
    return [list(pair) for pair in zip(states, states[1:])]


def _fault(text: Column, repeated: Column) -> Column:
    visible = F.rtrim(text, F.lit(_SPACE))
    return (F.when(visible == "", "blank").when(repeated, "duplicate")
            .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _judged(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn with its fault and its mark; equal rows are numbered, so that they can be dealt to several tasks."""
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = materialize(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n")), "turns")
    place = F.struct(F.col("turn").isNotNull(), "turn")
    said_again = (rows.groupBy("conv_id", "role", "text").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                  .where("times > 1").drop("times"))
    repeated = (F.col("copy") > 1) | F.coalesce(place != F.col("first"), F.lit(False))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    return (rows.join(said_again, ["conv_id", "role", "text"], "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
            .withColumn("fault", _fault(F.col("text"), repeated))
            .withColumn("mark", F.when(F.col("fault") == "truncated", F.upper(initial))
                        .when(F.col("fault").isNotNull(), "-").otherwise(initial))
            .select("conv_id", "turn", "role", "text", "copy", "fault", "mark"))


def _stretches(judged: DataFrame, most_turns: int) -> DataFrame:
    """Turns in order, up to ``most_turns`` of one conversation to a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, marks = batch.column("conv_id").to_pylist(), batch.column("mark").to_pylist()
            starts = []
            for at, conv in enumerate(ids):
                if not at or conv != ids[at - 1] or at - starts[-1] == most_turns:
                    starts.append(at)
            ends = [*starts[1:], len(ids)]
            columns = ["turn", "role", "fault", "text"]
            turns = pa.StructArray.from_arrays([batch.column(c) for c in columns], names=columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[s] for s in starts], pa.int64()), pa.array([part] * len(starts), pa.int32()),
                 pa.array(range(number, number := number + len(starts)), pa.int32()),
                 pa.array(["".join(marks[s:e]) for s, e in zip(starts, ends)], pa.string()),
                 pa.ListArray.from_arrays(pa.array([*starts, len(ids)], pa.int32()), turns)],
                names=["conv_id", "part", "stretch", "marks", "turns"])

    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    return materialize(judged.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, _STRETCH), "stretches")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", most_turns: int = 1000) -> DataFrame:
    """Mend every conversation at the least cost.

    Returns one row per stretch of a conversation: ``conv_id``, ``part`` and
    ``stretch`` (their order), ``cost`` and ``steps``, the edited turns in order:
    ``edit`` (K, R, D or I), ``turn``, ``role``, ``fault``, ``text`` and
    ``new_role``, which is null for deleted turns.  The mended conversation is
    what has a ``new_role``; inserted turns have an empty text and no ``turn``.

    A turn's fault is ``blank`` (no visible text), ``duplicate`` (role and text
    came earlier) or ``truncated`` (the text doesn't end in ``.``, ``!`` or
    ``?``); blank and duplicate turns are always deleted.  Turns are taken by
    number, those without one first, and by role and text where numbers repeat.
    A null role or text is empty; rows without a conversation are left out; an
    empty table gives an empty result.  No task holds more than ``most_turns``
    turns of a conversation at a time, however long it is.
    """
    stretches = _stretches(_judged(turns, id_col, turn_col, role_col, text_col), most_turns)
    # Most conversations are one stretch and need no walk over their parts.
    long_ones = stretches.groupBy("conv_id").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1")
    costs = F.udf(lambda marks: passage_costs(marks), "array<int>")("marks").alias("costs")
    walks = (stretches.select("conv_id", "part", "stretch", "marks").join(long_ones, "conv_id", "left_semi")
             .select("conv_id", "part", "stretch", costs)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "stretch", "costs"))).alias("parts"))
             .withColumn("states", F.udf(lambda costs: choose_states(costs), "array<array<int>>")(F.col("parts.costs")))
             .select(F.posexplode(F.arrays_zip("parts", "states")).alias("at", "p"), F.size("parts").alias("n"))
             .select("p.parts.part", "p.parts.stretch", F.col("p.states")[0].alias("begin"),
                     F.when(F.col("at") < F.col("n") - 1, F.col("p.states")[1]).alias("end")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, steps = [], []
            for row in batch.select(["marks", "turns", "begin", "end"]).to_pylist():
                state = row["begin"] or START
                cost, edits = lightest_repair(row["marks"], state, row["end"])
                turns, made = iter(row["turns"]), []
                for edit in edits:
                    turn = {"text": ""} if edit == "I" else next(turns)
                    role = turn["role"] if edit == "K" else "assistant" if state == USER else "user"
                    if edit == "D":
                        role = None
                    else:
                        state = _NEXT[state, role[0]]
                    made.append({**turn, "edit": edit, "new_role": role})
                costs.append(cost)
                steps.append(made)
            kinds = [(c, pa.string()) for c in ("edit", "role", "fault", "text", "new_role")]
            kinds.insert(1, ("turn", pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "part", "stretch")), pa.array(costs, pa.int64()),
                 pa.array(steps, pa.list_(pa.struct(kinds)))], names=["conv_id", "part", "stretch", "cost", "steps"])

    return (stretches.join(walks, ["part", "stretch"], "left")
            .select("conv_id", "part", "stretch", "marks", "turns", "begin", "end").mapInArrow(run, _MENDED))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, cost, edits and a digest of the mended text.

    ``gaps`` are turn numbers missing between the first and the last; ``illegal``
    counts neighbours that can't follow each other in the conversation as it was.
    The digest is the SHA-256 of ``role:text`` of all mended turns, in lines.
    Stretches are read in order and never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        conv = None

        def close() -> list:
            gaps = numbers[1] - numbers[0] + 1 - distinct if numbers else 0
            return [conv, gaps, *faults.values(), cost, "".join(audit), digest.hexdigest()]

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    if conv is not None:
                        done.append(close())
                    conv, numbers, distinct, cost, audit, digest = row["conv_id"], None, 0, 0, [], sha256()
                    faults, before, line = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0), None, ""
                cost += row["cost"]
                for step in row["steps"]:
                    audit.append(step["edit"])
                    if step["edit"] != "I":
                        initial, turn = step["role"][:1], step["turn"]
                        faults["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                        before = initial
                        if step["fault"]:
                            faults[step["fault"]] += 1
                        if turn is not None:
                            distinct += not numbers or turn != numbers[1]
                            numbers = (numbers[0] if numbers else turn, turn)
                    if step["new_role"] is not None:
                        digest.update(f"{line}{step['new_role']}:{step['text']}".encode())
                        line = "\n"
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done])
        if conv is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, close()))])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "stretch").mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "repaired_sha256 string"))
