"""Conversations brought back into shape: an optional system turn, then user and assistant in turn.

The cheapest edits are found by iterative deepening: a depth-first search
tries edits in alphabetical order under a rising cost bound and remembers the
states it failed from. Long conversations are searched in stretches, from
every state to every state, and the stretches are chained afterwards, so no
task has to hold a whole conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from airq.llm.common import in_batches, lookup, rows_of
from airq.session import scratch_dir

SPACE = " \t\n\x0b\x0c\r"
ENDS = ".!?"
#: Turns searched at a time.
STRETCH = 16
DELETE, INSERT, REROLE, MEND = 2, 5, 1, 5
#: States are named for the last role; "-" is the start. What may follow each, the first being what edits can make.
FOLLOWS = {"-": "us", "s": "u", "u": "a", "a": "u"}
#: What still has to be inserted when a conversation ends in a state.
TAILS = {"-": "", "s": "II", "u": "I", "a": ""}
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

WAY = ("before", "after", "cost", "edits")
STRETCHES = "place long, ways array<struct<before string, after string, cost int, edits string>>, initials string, blank long, duplicate long, truncated long, first_turn long, last_turn long, turns long, roles array<string>, texts array<string>"
PIECES = "place long, state string, edits string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str, start: str, end: str) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of some turns that lead from one state to another.

    A code is ``x`` for a turn that must go, else its role's initial (``o``
    for others), upper-case if its text is cut off. Of equally cheap edits
    the first in ASCII order are returned; none if the end can't be reached.
    Insertions stand before the turn that follows them.
    """
    if start != end and (end == "-" or not codes.strip("x") or (end == "s" and (start != "-" or "s" not in codes.lower()))):
        return None
    least = [0]
    for code in reversed(codes):
        least.append(least[-1] + (DELETE if code == "x" or code.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}

    def search(i: int, state: str, budget: int) -> str | None:
        if least[i] > budget or failed.get((i, state), -1) >= budget:
            return None
        if i == len(codes):
            return "" if state == end else None
        code, made = codes[i], FOLLOWS[state][0]
        role, extra = code.lower(), MEND if code.isupper() else 0
        for edit, cost, at, to in (
            ("D", DELETE, i + 1, state),
            ("I", INSERT, i, made),
            ("K", extra, i + 1, role if role in FOLLOWS[state] else ""),
            ("R", REROLE + extra, i + 1, made if code != "x" and role != made else ""),
        ):
            if to and (rest := search(at, to, budget - cost)) is not None:
                return edit + rest
        failed[i, state] = budget
        return None

    # Deleting all turns but one, and inserting up to two before it, leads to every state that can be reached.
    for bound in range(least[0], DELETE * len(codes) + 2 * INSERT + MEND + REROLE + 1):
        if (edits := search(0, start, bound)) is not None:
            return bound, edits
    return None


def ways_through(codes: str, starts: Iterable[str] = tuple(FOLLOWS)) -> list[tuple[str, str, int, str]]:
    """Start, end, cost and edits of the cheapest way through a stretch between every two states."""
    return [(a, b, *way) for a in starts for b in FOLLOWS if (way := cheapest_edits(codes, a, b))]


def chained(stretches: list[list[tuple[str, str, int, str]]]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest edits of a conversation from the ways through its stretches: their cost, and each stretch's state and edits.

    Equally cheap chains are compared by rank. Two different edit sequences
    of the same turns never start with one another, so the ranks of what came before decide.
    """
    reached, steps = {"-": (0, 0)}, []
    for ways in stretches:
        found = {}
        for before, after, more, edits in ways:
            if before in reached:
                cost, rank = reached[before]
                option = (cost + more, rank, edits, before)
                found[after] = min(found.get(after, option), option)
        ranks = {pair: i for i, pair in enumerate(sorted({o[1:3] for o in found.values()}))}
        reached = {state: (o[0], ranks[o[1:3]]) for state, o in found.items()}
        steps.append({state: (o[3], o[2]) for state, o in found.items()})
    end = min(reached, key=lambda state: (reached[state][0] + INSERT * len(TAILS[state]), reached[state][1]))
    cost, tail, state, chain = reached[end][0] + INSERT * len(TAILS[end]), TAILS[end], end, []
    for step in reversed(steps):
        state, edits = step[state]
        chain.append((state, edits + tail))
        tail = ""
    return cost, chain[::-1]


def stretches_of(rows: Iterator[tuple], first_place: int) -> Iterator[tuple]:
    """Stretches of turns, with each turn's fault, from ordered (conversation, turn, role, text, repeats) rows."""
    last, starts = None, tuple(FOLLOWS)  # the first conversation may have begun in an earlier partition
    for conversation, group in groupby(rows, key=itemgetter(0)):
        while chunk := list(islice(group, STRETCH)):
            codes, faults = "", dict(blank=0, duplicate=0, truncated=0)
            for row in chunk:
                role, end = row[2], row[3].rstrip(SPACE)[-1:]
                fault = "blank" if not end else "duplicate" if row[4] or row[:4] == last else "truncated" if end not in ENDS else None
                if fault:
                    faults[fault] += 1
                code = role[:1] if role[:1] and role[:1] in "sua" else "o"
                codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
                last = row[:4]
            turns = [r[1] for r in chunk if r[1] is not None]
            yield (
                conversation, first_place, [dict(zip(WAY, w)) for w in ways_through(codes, starts)], "".join(r[2][:1] or " " for r in chunk), *faults.values(),
                turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)), [r[2] for r in chunk], [r[3] for r in chunk],
            )
            first_place, starts = first_place + 1, tuple(FOLLOWS)
        starts = ("-",)


def reports_of(stretches: Iterator[dict]) -> Iterator[dict]:
    """The edits of each stretch, with the whole conversation's report beside the last one."""
    for _, group in groupby(stretches, key=itemgetter("conversation")):
        group = list(group)
        cost, chain = chained([[tuple(w.values()) for w in s["ways"]] for s in group])
        for stretch, (state, edits) in zip(group, chain):
            yield {"conversation": stretch["conversation"], "place": stretch["place"], "state": state, "edits": edits}
        initials = "".join(s["initials"] for s in group)
        timed = [s for s in group if s["turns"]]
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(timed, timed[1:]))
        gaps = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - sum(s["turns"] for s in timed) + shared if timed else 0
        yield {
            "conversation": group[0]["conversation"], "gaps": gaps, **{f: sum(s[f] for s in group) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(initials[i : i + 2] not in LEGAL for i in range(len(initials) - 1)), "cost": cost, "audit": "".join(e for _, e in chain),
        }


def edited(stretch: dict) -> Iterator[tuple]:
    """The turns that a stretch's edits leave: edit, role and text."""
    state, said = stretch["state"], zip(stretch["roles"], stretch["texts"])
    for edit in stretch["edits"]:
        role, text = ("", "") if edit == "I" else next(said)
        if edit == "D":
            continue
        state = role[0] if edit == "K" else FOLLOWS[state][0]
        yield edit, role if edit == "K" else ROLES[state], text


def _mapped(df: DataFrame, function, columns: str) -> DataFrame:
    """``df`` with an iterator of its rows mapped to an iterator of rows, one partition at a time."""
    schema = T.StructType([T.StructField("conversation", df.schema["conversation"].dataType), *T._parse_datatype_string(columns)])
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: in_batches(function(rows_of(batches)), arrow), schema)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report for each conversation.

    Turns are taken in order, those without a number first, equal numbers by
    role and text. A null role or text counts as one space. Blank turns and
    repeats of an earlier turn's role and text must go; a turn whose text
    doesn't end in a full stop, exclamation or question mark costs more to
    keep than to drop. The report counts missing turn numbers, each fault, neighbours
    whose roles don't follow one another, and the cost, and tells the edits by their initials:
    Delete, Insert, Keep, Rerole. Rows with a null key form one conversation.
    An empty table gives no rows; other columns play no part.

    Repaired turns are (``conversation``, ``place``, ``number``, ``edit``,
    ``role``, ``text``), ordered by ``place`` and ``number``.
    """
    spark = turns.sparkSession
    said = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" "))
    rows = turns.select(F.col(key).alias("conversation"), F.col(turn).cast("long").alias("turn"), said(role).alias("role"), said(text).alias("text"))
    rows = rows.withColumn("mark", F.sha1(F.concat_ws(":", said("conversation"), F.length("role"), "role", "text").cast("binary")))
    # Repeats of one turn number lie side by side in order, so only those of different numbers are looked up.
    unnumbered = F.count_if(F.col("turn").isNull()) > 0
    spread = rows.groupBy("mark").agg(F.min("turn").alias("first"), F.max("turn").alias("last"), unnumbered.alias("unnumbered"))
    spread = spread.where("first < last or (unnumbered and first is not null)").select("mark", "first", "unnumbered")
    repeats = F.coalesce(F.col("turn").isNotNull() & (F.col("unnumbered") | (F.col("turn") > F.col("first"))), F.lit(False))
    order = ["conversation", "turn", "role", "text"]
    ordered = rows.join(lookup(spread), "mark", "left").select(*order, repeats.alias("repeats")).repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(found: Iterator[tuple]) -> Iterator[tuple]:
        return stretches_of(found, TaskContext.get().partitionId() << 40)

    path = scratch_dir(spark, "conversations")
    _mapped(ordered, cut, STRETCHES).write.parquet(f"{path}/stretches")
    stretches = spark.read.parquet(f"{path}/stretches")

    narrow = stretches.drop("roles", "texts").repartition("conversation").sortWithinPartitions("conversation", "place")
    names = narrow.columns
    fields = ["conversation", *T._parse_datatype_string(PIECES).names]

    def report(found: Iterator[tuple]) -> Iterator[tuple]:
        return (tuple(map(r.get, fields)) for r in reports_of(dict(zip(names, row)) for row in found))

    _mapped(narrow, report, PIECES).write.parquet(f"{path}/edits")
    pieces = spark.read.parquet(f"{path}/edits")

    chosen = stretches.select("conversation", "place", "roles", "texts").join(pieces.where("place is not null").select("place", "state", "edits"), "place")
    held = ["conversation", "place", "state", "edits", "roles", "texts"]

    def repair(found: Iterator[tuple]) -> Iterator[tuple]:
        for row in found:
            for number, kept in enumerate(edited(dict(zip(held, row)))):
                yield row[0], row[1], number, *kept

    repaired = _mapped(chosen.select(held), repair, "place long, number int, edit string, role string, text string")
    reports = pieces.where("place is null").select("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return repaired, reports


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, worked out as its turns stream by."""

    def digest(found: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(found, key=itemgetter(0)):
            whole = hashlib.sha256()
            for i, (_, role, text) in enumerate(group):
                whole.update(("\n" * (i > 0) + f"{role}:{text}").encode())
            yield conversation, whole.hexdigest()

    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "place", "number")
    return _mapped(ordered.select("conversation", "role", "text"), digest, "repaired_sha256 string")
