"""Repair of conversations: the cheapest edits that restore turns taken in order.

A sound conversation is empty, or has an optional system turn followed by pairs of a user
and an assistant turn. Turns can be kept (K), deleted (D, cost 2), given the role user or
assistant (R, cost 1), and empty turns can be inserted (I, cost 5). Blank turns and those
that repeat an earlier one must be deleted; truncated ones that stay cost 5 more.

The edits are found by iterative-deepening A*: a depth-first search that tries edits in
ASCII order within a cost bound, raises the bound to the least cost that went beyond it,
and remembers states that failed. The first path that ends well is the cheapest, and of
equally cheap ones the first in ASCII order.

A long conversation is searched in parts of a few turns, from the last to the first. The
search of a part starts from each state and adds the known cost of what follows it, so
the outcome is that of one search while time and memory stay in proportion to the length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import map_batches
from halfstar.session import new_run_dir, ship_package, stage

PART = 12      # turns searched together
TURNS = 1024   # turn numbers brought in order together

# A turn's letter is A plus 4 times its role's place here plus its fault's place.
ROLES = "sua"  # initials of the roles that have a place in a sound conversation
FAULTS = ("none", "blank", "duplicate", "truncated")

# What precedes the next turn: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
_NEXT = (USER, USER, ASSISTANT, USER)  # after a turn that is inserted or gets a new role
_END = ((0, ""), (10, "II"), (5, "I"), (0, ""))  # edits that finish a conversation

_FIRST = -2**63  # turns without a number come first


@lru_cache(maxsize=200_000)
def search(turns: str, state: int, ends: tuple[int, int, int, int]) -> tuple[int, str, int]:
    """Cheapest edits of a few turns: cost, edits and the state they lead to.

    ends has the cost of what follows, for each state that these turns can lead to.
    """
    kinds = [divmod(ord(c) - 65, 4) for c in turns]
    ahead = [min(ends)]
    for _, fault in reversed(kinds):
        ahead.append(ahead[-1] + (2 if fault else 0))
    ahead.reverse()
    bound, beyond = ahead[0], 0
    failed: dict[tuple[int, int], int] = {}

    def visit(i: int, state: int, cost: int) -> tuple[str, int] | None:
        nonlocal beyond
        total = cost + (ahead[i] if i < len(kinds) else ends[state])
        if total > bound:
            beyond = min(beyond, total)
            return None
        if i == len(kinds):
            return "", state
        if failed.get((i, state), cost + 1) <= cost:
            return None
        role, fault = kinds[i]
        steps = [("D", i + 1, state, 2), ("I", i, _NEXT[state], 5)]
        if fault not in (1, 2):
            extra = 5 if fault else 0
            if (state, role) in _KEEP:
                steps.append(("K", i + 1, _KEEP[state, role], extra))
            steps.append(("R", i + 1, _NEXT[state], 1 + extra))
        for edit, j, after, price in steps:
            found = visit(j, after, cost + price)
            if found:
                return edit + found[0], found[1]
        failed[i, state] = cost
        return None

    while True:
        beyond = 10**18
        failed.clear()
        found = visit(0, state, 0)
        if found:
            return bound - ends[found[1]], *found
        bound = beyond


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of a whole conversation, given by its turns' letters."""
    ends = tuple(cost for cost, _ in _END)
    parts = [turns[i:i + PART] for i in range(0, len(turns), PART)]
    found = []
    for number in range(len(parts) - 1, -1, -1):
        least = min(ends)  # only differences matter to the search, which is then often known
        ahead = tuple(e - least for e in ends)
        found.append([search(parts[number], state, ahead) for state in (range(4) if number else (START,))])
        ends = tuple(cost + ends[after] for cost, _, after in found[-1])
    state, edits = START, []
    for options in reversed(found):
        _, part, state = options[state]
        edits.append(part)
    return ends[0], "".join(edits) + _END[state][1]


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their place, a key of what is said in which conversation, role and text, and a letter."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3)
    initial = F.instr(F.lit(ROLES), F.left(role, F.lit(1)))
    initial = F.when((role == "") | (initial == 0), len(ROLES)).otherwise(initial - 1)
    said = F.concat(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")),
                    F.lit("\0"), role, F.lit("\0"), text)
    return turns.select("conv_id", F.coalesce("turn", F.lit(_FIRST)).alias("at"), role.alias("role"),
                        F.unhex(F.md5(said.cast("binary"))).alias("said"), (initial * 4 + fault).alias("kind"),
                        text.alias("text"))


def _letters(marked: DataFrame) -> DataFrame:
    """Each conversation as one letter per turn, with its gaps: conv_id, turns, gaps.

    Equal rows are counted first. The turns of a long conversation are brought in order in
    ranges of TURNS numbers, so only one letter per turn comes together in the end.
    """
    rows = marked.groupBy("conv_id", "at", "role", "said", "kind").agg(F.count("*").cast("int").alias("n"))
    first = rows.groupBy("said").agg(F.min("at").alias("first"))
    repeated = F.when(F.col("kind") % 4 == 1, F.col("kind")).otherwise(F.col("kind") - F.col("kind") % 4 + 2)
    own = F.when(F.col("at") == F.col("first"), F.col("kind")).otherwise(repeated)
    letters = F.concat(F.char(own + 65), F.repeat(F.char(repeated + 65), F.col("n") - 1))
    parts = rows.join(first, "said").groupBy("conv_id", F.floor(F.col("at") / TURNS).alias("range")).agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "said", letters.alias("letters")))).alias("rows"),
        F.count_distinct(F.when(F.col("at") != _FIRST, F.col("at"))).alias("numbers"),
        F.min(F.when(F.col("at") != _FIRST, F.col("at"))).alias("least"), F.max("at").alias("most"))
    parts = parts.withColumn("letters", F.array_join(F.col("rows.letters"), ""))
    gaps = F.max("most") - F.min("least") + 1 - F.sum("numbers")
    return parts.groupBy("conv_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("range", "letters")))["letters"], "").alias("turns"),
        F.coalesce(gaps, F.lit(0)).alias("gaps"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation, for rows of conv_id, turn, role and text.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate and truncated (turns
    whose first fault it is), illegal (neighbouring roles out of order), cost and edits.
    Turns are taken by number, those without one first; ties go by role, then by a digest
    of the text, so equal rows are neighbours. A null role or text counts as one space.
    Rows without a conv_id are one conversation. Other columns are ignored.
    """
    letters = _letters(_marked(turns))
    order = {a + b for a, b in ("su", "ua", "au")}

    def repair(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for turns in batch["turns"].to_pylist():
            kinds = [divmod(ord(c) - 65, 4) for c in turns]
            roles = "".join((ROLES + "-")[role] for role, _ in kinds)
            faults = [fault for _, fault in kinds]
            found.append((*(faults.count(k) for k in (1, 2, 3)),
                          sum(roles[i:i + 2] not in order for i in range(len(roles) - 1)), *cheapest_edits(turns)))
        names = [*FAULTS[1:], "illegal", "cost", "edits"]
        types = [pa.int64()] * 5 + [pa.string()]
        return pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["gaps"], *(pa.array([f[i] for f in found], t) for i, t in enumerate(types))],
            ["conv_id", "gaps", *names])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(letters, repair, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                        "illegal long, cost long, edits string")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the edits of plan_repairs: conv_id, place (from 0), role and text of every turn left.

    Each conversation's rows are neighbours in one partition, in order. They pass through
    one at a time, so memory doesn't grow with the length of a conversation.
    """
    rows = _marked(turns).select("conv_id", F.lit(None).cast("string").alias("edits"), "at", "role", "said", "text")
    heads = plans.select("conv_id", "edits", *(F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                               for c in ("at", "role", "said", "text")))
    ordered = heads.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "at", "role", "said")
    names = {USER: "user", ASSISTANT: "assistant"}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, place, state = None, "", 0, 0, START
        out: list[tuple] = []

        def add(role: str, text: str, after: int) -> None:
            nonlocal place, state
            out.append((conv, place, role, text))
            place, state = place + 1, after

        def insert() -> None:
            nonlocal at
            while at < len(edits) and edits[at] == "I":
                add(names[_NEXT[state]], "", _NEXT[state])
                at += 1

        def packed(schema: pa.Schema) -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate(
                (schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "role", "text"])

        schema = None
        for batch in batches:
            schema = batch.schema
            for own, plan, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edits", "role", "text"))):
                if plan is not None:  # the head of the next conversation
                    insert()
                    conv, edits, at, place, state = own, plan, 0, 0, START
                    continue
                insert()
                edit = edits[at]
                at += 1
                if edit == "K":
                    add(role, text, _KEEP[state, ROLES.index(role[0])])
                elif edit == "R":
                    add(names[_NEXT[state]], text, _NEXT[state])
            yield packed(schema)
        if schema is not None:
            insert()
            yield packed(schema)

    ship_package(turns.sparkSession)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(apply, f"conv_id {id_type}, place long, role string, text string")



def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of plan_repairs and a digest of the repaired turns, for every conversation.

    conversations has a conv_id for each row to return, repeated ones once; those without
    turns count as sound. repaired_sha256 is of the lines role:text. A digest is computed
    in order by nature, so a conversation's turns pass through one task, one at a time.
    """
    plans = stage(plan_repairs(turns), f"{new_run_dir(turns.sparkSession, 'conversations')}/plans")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, conv, done = None, None, []

        def packed() -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in done], t) for i, t in enumerate((id_arrow, pa.string()))]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["of", "repaired_sha256"])

        for batch in batches:
            id_arrow = batch.schema.field("conv_id").type
            for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place:
                    lines.update(b"\n")
                else:
                    if lines:
                        done.append((conv, lines.hexdigest()))
                    lines, conv = hashlib.sha256(), own
                lines.update(f"{role}:{text}".encode())
            yield packed()
        if lines:
            done.append((conv, lines.hexdigest()))
            yield packed()

    id_type = turns.schema["conv_id"].dataType.simpleString()
    digests = repair_turns(turns, plans).mapInArrow(digest, f"of {id_type}, repaired_sha256 string")
    rows = conversations.select("conv_id").distinct()
    planned = plans.withColumnRenamed("conv_id", "planned")
    report = rows.join(planned, F.col("conv_id").eqNullSafe(F.col("planned")), "left").join(
        digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    counts = [c for c, kind in planned.dtypes if kind == "bigint" and c != "planned"]
    return report.drop("planned", "of").fillna(0, counts).fillna(
        {"edits": "", "repaired_sha256": hashlib.sha256().hexdigest()})
