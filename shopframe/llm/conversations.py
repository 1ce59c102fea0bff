"""Faults in conversations, and the cheapest edits that repair their structure.

A repaired conversation may open with the system, then user and assistant take turns, the assistant last. Turns can
be kept, given to the other role, deleted, or inserted; a depth-first branch and bound finds the cheapest edits. It
keeps an explicit stack, bounds what the rest of the conversation costs at least, drops what can't beat the best
repair found so far, and at each place drops all but the best way to get there.

The search sees one letter for a turn's role and one for its fault, never its text. Turns are sorted over all tasks and
cut into pieces of bounded size. A conversation that spans several pieces has each solved for every role it may
follow and end on, and the best chain of these solutions is the best repair of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.tables import bound_batches, map_batches
from shopframe.sources.sinks import stage

INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Turns that one search takes at most; the parts of a longer conversation are solved apart.
PIECE_TURNS = 1024
#: First fault of a turn.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
#: Initials of the role that a repair ends with so far; nothing yet is the start.
START, SYSTEM, USER, ASSISTANT = "^sua"
#: A pair that may stand side by side; ``$`` is the end.
FITTING = {"^s", "^u", "^$", "su", "ua", "au", "a$"}
_WHITE = "\t\n\v\f\r "

Repair = tuple[int, str]  # cost, and the initials of the edits


def _next(role: str) -> str:
    return ASSISTANT if role == USER else USER


def rest_costs(roles: str, faults: str, goal: str | None) -> list[dict[str, float]]:
    """What the turns from each place on cost at least, by the role before them."""
    if goal is None:
        after: dict[str, float] = {START: 0, ASSISTANT: 0, USER: INSERT_COST, SYSTEM: 2 * INSERT_COST}
    else:
        after = {role: 0 if role == goal else float("inf") for role in (START, SYSTEM, USER, ASSISTANT)}
    costs = [after]
    for own, fault in zip(reversed(roles), reversed(faults), strict=True):
        here = {role: DELETE_COST + cost for role, cost in after.items()}
        if fault not in (BLANK, DUPLICATE):
            more = TRUNCATED_COST * (fault == TRUNCATED)
            for role in here:
                here[role] = min(here[role], REROLE_COST + more + after[_next(role)])
                if role + own in FITTING:
                    here[role] = min(here[role], more + after[own])
        for role in (ASSISTANT, USER, ASSISTANT, SYSTEM, START):  # a new turn before this one
            here[role] = min(here[role], INSERT_COST + here[_next(role)])
        costs.append(after := here)
    return costs[::-1]


def cheapest_repair(roles: str, faults: str, start: str = START, goal: str | None = None) -> Repair | None:
    """The least cost and the initials of its edits (of equals the first in ASCII order), or None if there is no way.

    Edits are K(eep), R(erole), D(elete) and I(nsert). ``start`` is the role before the first turn. Without a ``goal`` the
    conversation ends here, and has to end well; else more turns follow, and its last role has to be the goal.
    """
    least, size = rest_costs(roles, faults, goal), len(roles)
    best: Repair | None = None
    seen: dict[tuple[int, str], Repair] = {}
    stack = [(least[0][start], "", 0, 0, start)]
    while stack:
        bound, audit, cost, place, role = stack.pop()
        if bound == float("inf") or (best and (bound > best[0] or (bound == best[0] and audit > best[1][: len(audit)]))):
            continue
        known = seen.get((place, role))
        if known and known <= (cost, audit):
            continue
        seen[place, role] = cost, audit
        if place == size and (role + "$" in FITTING if goal is None else role == goal):
            best = min(best, (cost, audit)) if best else (cost, audit)
            continue
        steps = []
        if place < size or goal is None:
            steps.append(("I", INSERT_COST, place, _next(role)))
        if place < size:
            steps.append(("D", DELETE_COST, place + 1, role))
            if faults[place] not in (BLANK, DUPLICATE):
                more = TRUNCATED_COST * (faults[place] == TRUNCATED)
                steps.append(("R", REROLE_COST + more, place + 1, _next(role)))
                if role + roles[place] in FITTING:
                    steps.append(("K", more, place + 1, roles[place]))
        ways = [(cost + price + least[to][after], audit + edit, cost + price, to, after) for edit, price, to, after in steps]
        stack += sorted(ways, reverse=True)  # the most promising comes off first
    return best


def _solutions(roles: str, faults: str, opens: bool, closes: bool) -> list[dict]:
    """The cheapest repairs of a piece for each role before it and after it."""
    out = []
    for start in START if opens else START + SYSTEM + USER + ASSISTANT:
        for goal in (None,) if closes else (START, SYSTEM, USER, ASSISTANT):
            if (found := cheapest_repair(roles, faults, start, goal)) is not None:
                out.append({"start": start, "goal": goal or "$", "cost": found[0], "audit": found[1]})
    return out


def _chained(pieces: list[list[dict]]) -> list[dict]:
    """The solution of each piece that together are the cheapest repair."""
    ways: dict[str, tuple[int, str, list[dict]]] = {START: (0, "", [])}
    for solutions in pieces:
        longer: dict[str, tuple[int, str, list[dict]]] = {}
        for s in solutions:
            if s["start"] in ways:
                cost, audit, path = ways[s["start"]]
                way = cost + s["cost"], audit + s["audit"], [*path, s]
                if s["goal"] not in longer or way[:2] < longer[s["goal"]][:2]:
                    longer[s["goal"]] = way
        ways = longer
    return ways["$"][2]


def _edited(roles: str, start: str, audit: str) -> list[list[str]]:
    """For each turn what comes out in its place: ``=`` for the turn as it is, ``>`` and a role for it in that role, ``+`` and a role for a new one."""
    role, turn, out = start, 0, [[] for _ in roles]
    for edit in audit:
        if edit == "I":  # new turns at the very end come after the last one
            out[min(turn, len(roles) - 1)].append("+" + (role := _next(role)))
            continue
        if edit == "K":
            role = roles[turn]
            out[turn].append("=")
        elif edit == "R":
            out[turn].append(">" + (role := _next(role)))
        turn += 1
    return out


def _placed(conversations: DataFrame) -> DataFrame:
    """The turns in order, with their ``place`` over all conversations and their first ``fault``."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "text", "row"]  # nulls first; the last spreads equal rows over several tasks
    ends = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    placed = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
        .select("conv_id", "turn", "role", "text", "place", F.sha2("text", 256).alias("digest"), ends.alias("end")), "placed_turns")
    repeated = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    facts = placed.select("conv_id", "turn", "role", "place", "digest", "end").join(repeated.drop("last"), ["conv_id", "role", "digest"], "left")
    initial = F.left("role", F.lit(1))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE).when(~F.col("end").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    facts = facts.select("conv_id", "turn", "place", F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise(" ").alias("initial"), fault.alias("fault"))
    return placed.select("conv_id", "place", "role", "text"), stage(facts, "turn_faults")


def repair_conversations(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the turns of the repaired conversations.

    The report has conv_id, ``gaps`` (missing numbers between the lowest and highest turn), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault, of neighbours whose roles don't fit (``illegal``), the
    ``cost`` of the repair and its edits' initials (``audit``). The repaired turns have conv_id, ``place`` and ``step``,
    by which they are sorted, role and text; new turns have an empty text.

    Turns are ordered by their number, those without one first, then by role and text. A null role or text counts as
    one space. Blank and repeated turns are always deleted. A conversation that has no turn worth keeping is repaired
    to none; an empty table gives two empty ones. Other columns are ignored.
    """
    placed, facts = _placed(conversations)
    facts = facts.withColumn("piece", F.floor(F.col("place") / piece_turns))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0).cast("bigint"))
    spans = stage(facts.groupBy("conv_id").agg(gaps.alias("gaps"), F.min("piece").alias("first"), F.max("piece").alias("last")), "conversation_spans")
    turns = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))  # piece_turns at most
    pieces = facts.groupBy("conv_id", "piece").agg(turns.alias("turns")).join(spans, "conv_id").select(
        "conv_id", "piece", "first", "last", F.col("turns.place").alias("places"),
        F.array_join("turns.initial", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))

    def solve(batch: pa.RecordBatch) -> dict:
        known: dict[tuple, list[dict]] = {}
        found = []
        for key in zip(*(batch.column(n).to_pylist() for n in ("roles", "faults", "piece", "first", "last")), strict=True):
            roles, faults, piece, first, last = key
            case = roles, faults, piece == first, piece == last
            if case not in known:
                known[case] = _solutions(*case)
            found.append(known[case])
        kind = pa.list_(pa.struct([("start", pa.string()), ("goal", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
        return {n: batch.column(n) for n in ("conv_id", "piece", "first", "last", "places", "roles", "faults")} | {"solutions": pa.array(found, kind)}

    solved = stage(map_batches(pieces, solve, (
        "conv_id bigint, piece bigint, first bigint, last bigint, places array<bigint>, roles string, faults string, "
        "solutions array<struct<start:string,goal:string,cost:bigint,audit:string>>")), "solved_pieces")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, roles = None, [], []
        names = ["conv_id", "piece", "clashes", "start", "cost", "audit"]

        def finished() -> pa.RecordBatch:
            chosen = _chained([solutions for _, solutions in waiting])
            clashes = [0, *(int(a[-1] + b[0] not in FITTING) for a, b in zip(roles, roles[1:]))]
            columns = [[at] * len(chosen), [p for p, _ in waiting], clashes, *([c[n] for c in chosen] for n in names[3:])]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        for batch in batches:
            for conv_id, piece, edges, solutions in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "piece", "edges", "solutions")), strict=True):
                if conv_id != at and waiting:
                    yield finished()
                    waiting, roles = [], []
                at = conv_id
                waiting.append((piece, solutions))
                roles.append(edges)
        if waiting:
            yield finished()

    whole = solved.filter("first = last").select("conv_id", "piece", F.lit(0).cast("bigint").alias("clashes"), F.inline("solutions"))
    cut = solved.filter("first < last").select("conv_id", "piece", F.concat(F.left("roles", F.lit(1)), F.right("roles", F.lit(1))).alias("edges"), "solutions")
    chained = cut.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        chain, "conv_id bigint, piece bigint, clashes bigint, start string, cost bigint, audit string")
    chosen = stage(whole.select(chained.columns).union(chained).join(solved.select("conv_id", "piece", "places", "roles", "faults"), ["conv_id", "piece"]), "chosen_repairs")

    def count(fault: str) -> Column:
        return F.sum(F.length("faults") - F.length(F.translate("faults", fault, "")))

    roles = F.col("roles")
    neighbours = F.transform(F.sequence(F.lit(1), F.length(roles)), lambda i: F.substring(roles, i, F.lit(2)))
    clashing = F.size(F.filter(neighbours, lambda pair: (F.length(pair) == 2) & ~pair.isin("su", "ua", "au")))
    edits = F.sort_array(F.collect_list(F.struct("piece", "audit")))
    report = chosen.groupBy("conv_id").agg(
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        F.sum(clashing + F.col("clashes")).alias("illegal"), F.sum("cost").alias("cost"), F.array_join(edits["audit"], "").alias("audit"))
    report = spans.select("conv_id", "gaps").join(report, "conv_id")

    def edit(batch: pa.RecordBatch) -> dict:
        changed = []
        for places, roles, start, audit in zip(*(batch.column(n).to_pylist() for n in ("places", "roles", "start", "audit")), strict=True):
            changed += [(place, out) for place, out in zip(places, _edited(roles, start, audit), strict=True) if out != ["="]]
        return {"place": pa.array([c[0] for c in changed], pa.int64()), "turns": pa.array([c[1] for c in changed], pa.list_(pa.string()))}

    changes = map_batches(chosen, edit, "place bigint, turns array<string>")
    role = F.when(F.col("edit") == "=", F.col("role")).when(F.endswith("edit", F.lit(USER)), "user").otherwise("assistant")
    repaired = (
        placed.join(changes, "place", "left")
        .select("conv_id", "place", "role", "text", F.posexplode(F.coalesce("turns", F.array(F.lit("=")))).alias("step", "edit"))
        .select("conv_id", "place", "step", role.alias("role"), F.when(F.startswith("edit", F.lit("+")), "").otherwise(F.col("text")).alias("text")))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) over each conversation's ``role:text`` in order of place and step, joined by line feeds.

    A digest needs its bytes in order, so one task reads a conversation, but holds one batch of its turns at a time.
    """
    bound_batches(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for conv_id, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv_id != at:
                    if digest is not None:
                        done.append((at, digest.hexdigest()))
                    at, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, sha256 string")
