"""Chat transcripts with their roles repaired at the least cost.

A legal conversation may begin with a system turn, then alternates between user
and assistant, and ends with the assistant. Recorded turns can break this. A
turn may be kept, given another role, or merged into the turn before it, and
empty turns may be put in between; each has a price. Which repairs are cheapest
is found by dynamic programming over the states of the legal-turn automaton,
where a state is the role of the last turn.

The program composes: what a stretch of turns costs between any two states is a
small matrix. So a conversation of any length is cut into stretches that tasks
work on alone; their matrices then tell where each stretch begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.plans.common import materialize

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ALIASES = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER,
           "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
INSERT, MERGE, RELABEL, NAME = 4, 1, 6, 2
NEVER = 1 << 40


def _fillers() -> dict[tuple[int, int], tuple[int, ...] | None]:
    """The shortest run of empty turns that leads from one state to another (breadth first)."""
    out = {(s, s): () for s in range(4)}
    for s in range(4):
        ring = [s]
        while ring:
            at = ring.pop(0)
            for t in NEXT[at]:
                if (s, t) not in out:
                    out[s, t] = (*out[s, at], t)
                    ring.append(t)
    return out


FILLERS = _fillers()


def _step(role: int, a: int, b: int) -> tuple[int, tuple[int, ...], bool]:
    """Cheapest way from state ``a`` to ``b`` over a turn: cost, turns put in before it, merged or not."""
    rename = 0 if role == b else NAME if role == START else RELABEL
    ways = [(INSERT * len(FILLERS[a, m]) + rename, FILLERS[a, m], False)
            for m in range(4) if b in NEXT[m] and (a, m) in FILLERS]
    if a == b != START:
        ways.append((MERGE + rename, (), True))
    return min(ways, default=(NEVER, (), False))


STEPS = {(r, a, b): _step(r, a, b) for r in range(4) for a in range(4) for b in range(4)}


def role_number(role: str | None) -> int:
    """The state that a recorded role stands for; unknown and null roles give START."""
    return ALIASES.get((role or "").strip().lower(), START)


def costs(roles: list[int], entry: int) -> list[list[int]]:
    """Least cost of reaching each state after 0, 1, ... turns from ``entry``."""
    out = [[0 if s == entry else NEVER for s in range(4)]]
    for r in roles:
        out.append([min(out[-1][a] + STEPS[r, a, b][0] for a in range(4)) for b in range(4)])
    return out


def path(roles: list[int], entry: int, last: int) -> list[int]:
    """States before, between and after the turns on a cheapest way to ``last``."""
    table, back = costs(roles, entry), [last]
    for k in range(len(roles), 0, -1):
        b = back[-1]
        back.append(min(range(4), key=lambda a: (table[k - 1][a] + STEPS[roles[k - 1], a, b][0], a)))
    return back[::-1]


def closing(state: int) -> int:
    """Cost of the empty turns that end a conversation legally."""
    return INSERT * len(FILLERS[state, ASSISTANT])


def route(matrices: list[list[list[int]]]) -> list[int]:
    """States between the stretches of a conversation, from their cost matrices."""
    best, back = [0, NEVER, NEVER, NEVER], []
    for m in matrices:
        from_ = [min(range(4), key=lambda a: (best[a] + m[a][b], a)) for b in range(4)]
        best = [min(NEVER, best[a] + m[a][b]) for b, a in enumerate(from_)]
        back.append(from_)
    out = [min(range(4), key=lambda s: (best[s] + closing(s), s))]
    for from_ in reversed(back):
        out.append(from_[out[-1]])
    return out[::-1]


def _open(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


CLOSE = "<|im_end|>\n"


def render(turns: list[tuple[str | None, str | None]], entry: int, last: int, ends: bool) -> tuple[str, int]:
    """Text and repair cost of a stretch of turns between two states.

    A stretch leaves its last turn open, for the next one may add to it; the
    final stretch closes it. Turn marks inside a text are broken up by a blank.
    """
    roles = [role_number(r) for r, _ in turns]
    out, cost = [], 0
    for (_, text), role, (a, b) in zip(turns, roles, pairwise(path(roles, entry, last))):
        price, filler, merged = STEPS[role, a, b]
        cost += price
        if merged:
            out.append("\n")
        else:
            out += [CLOSE] * (a != START) + [_open(f) + CLOSE for f in filler] + [_open(b)]
        out.append((text or "").replace("<|im_", "<| im_"))
    if ends:
        cost += closing(last)
        out += [CLOSE, *[_open(f) + CLOSE for f in FILLERS[last, ASSISTANT]]]
    return "".join(out), cost


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Repaired and rendered conversations: ``conv_id``, ``part``, ``n_turns``, ``cost`` and ``chat``.

    Turns are ordered by number, null last, then by role and text. Nearly every
    conversation is one row, with ``part`` 0. One that lies across partitions of
    the sorted input has a row for each; joined in order of ``part`` they give
    the whole. Rows with a null ``conv_id`` form one conversation. Null texts
    are empty, and repeated rows are merged like other turns of the same role.
    """
    def column(name, alias, kind=None):
        c = F.col(f"`{name}`")
        return (c.cast(kind) if kind else c).alias(alias)

    rows = turns.select(column(conv_id, "conv_id"), column(turn, "turn"), column(role, "role", "string"),
                        column(text, "text", "string"))
    n_tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(n_tasks, "conv_id", F.col("turn").asc_nulls_last(), "role", F.xxhash64("text"))
    said = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")
    stretches = materialize(turns.sparkSession, dealt.groupBy("conv_id", F.spark_partition_id().alias("place"))
                            .agg(F.sort_array(F.collect_list(said)).alias("said")), "chat-stretches")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cost = [[costs([role_number(r) for r in roles], a)[-1] for a in range(4)]
                    for roles in b.column("roles").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), b.column("place"), pa.array(
                cost, pa.list_(pa.list_(pa.int64())))], ["conv_id", "place", "cost"])

    def guide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            states = [route([p["cost"] for p in parts]) for parts in b.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), b.column("parts"), pa.array(
                states, pa.list_(pa.int32()))], ["conv_id", "parts", "states"])

    id_type = rows.schema["conv_id"].dataType.simpleString()
    split = stretches.groupBy("conv_id").agg(F.count("*").alias("n")).filter("n > 1").select(
        F.col("conv_id").alias("split_id"))
    parts_type = "array<struct<place:int,cost:array<array<bigint>>>>"
    places = (stretches.join(split, F.col("conv_id").eqNullSafe(F.col("split_id")), "left_semi")
              .select("conv_id", "place", F.col("said.role").alias("roles"))
              .mapInArrow(measure, f"conv_id {id_type}, place int, cost array<array<bigint>>")
              .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "cost"))).alias("parts"))
              .mapInArrow(guide, f"conv_id {id_type}, parts {parts_type}, states array<int>")
              .select(F.col("conv_id").alias("guide_id"), F.size("parts").alias("n_parts"), "states",
                      F.posexplode("parts.place").alias("part", "guide_place")))
    guided = (stretches.join(places, F.col("conv_id").eqNullSafe(F.col("guide_id"))
                             & (F.col("place") == F.col("guide_place")), "left")
              .select("conv_id", F.coalesce("part", F.lit(0)).alias("part"), "said",
                      F.get("states", F.col("part")).alias("entry"), F.get("states", F.col("part") + 1).alias("last"),
                      F.coalesce(F.col("part") + 1 == F.col("n_parts"), F.lit(True)).alias("ends")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            chats, prices, sizes = [], [], []
            for said, entry, last, ends in zip(*(b.column(c).to_pylist() for c in ("said", "entry", "last", "ends"))):
                if entry is None:
                    entry, last = route([[costs([role_number(t["role"]) for t in said], a)[-1] for a in range(4)]])
                chat, price = render([(t["role"], t["text"]) for t in said], entry, last, ends)
                chats.append(chat)
                prices.append(price)
                sizes.append(len(said))
            yield pa.RecordBatch.from_arrays(
                [b.column("conv_id"), b.column("part"), pa.array(sizes, pa.int32()), pa.array(prices, pa.int64()),
                 pa.array(chats, pa.string())], ["conv_id", "part", "n_turns", "cost", "chat"])

    return guided.mapInArrow(write, f"conv_id {id_type}, part int, n_turns int, cost long, chat string")
