"""How likely texts are under a small attention model trained on the same corpus.

Texts are read as subword ids. The ids are the leaves of a binary tree, and the
probability of an id is that of all turns on the way to it. A causal
self-attention layer over the ids before it shifts the odds of every turn away
from those that the counts of the ids give.

Every task trains a copy of the model on all its training texts. All copies
start from one that has learnt from a few megabytes, texts with the smallest hashes
wherever they lie, and each row of weights is
averaged by the steps that changed it. Scoring cuts a text into windows that
overlap: each begins with ids that the window before it has scored, as context,
and scores only the ids after them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tokenizer import encoding, read_rank_file, tokens_by_id
from lakeforge.llm.words import Words, find_words, slices, sums
from lakeforge.plans.common import materialize

CONTEXT, SCORED = 32, 32
WINDOW = CONTEXT + SCORED
WIDTH = 16
BATCH = 128
RATE = 0.1
LEAST_STEPS = 300
COMMON_WORDS = 1 << 19
HELD_WORDS = 1 << 20
SLICE_BYTES = 1 << 20
START_TEXTS = 1000
WORD, TOKEN, WEIGHT = 0, 1, 2
SUMS = "kind int, key long, value double, weights array<float>"

_LATER = np.where(np.arange(WINDOW) > CONTEXT + np.arange(SCORED)[:, None], -1e9, 0).astype(np.float32)
_SCALE = np.float32(WIDTH ** -0.5)


class Tree(NamedTuple):
    """A binary tree with an id at every leaf.

    The way to id ``i`` are the entries ``first[i]`` to ``first[i + 1]`` of
    ``nodes``, and of ``turns``, which are 1 or -1.
    """

    first: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray

    def ways(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the way to each of ``ids`` begins, and the nodes and turns of all ways in order."""
        length = self.first[ids + 1] - self.first[ids]
        begin = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(self.first[ids] - begin, length)
        return begin, self.nodes.take(at), self.turns.take(at)

    def leaning(self, counts: np.ndarray) -> np.ndarray:
        """Log odds of turn 1 at every node, by the counts of the ids on either side."""
        weight = np.repeat(counts, np.diff(self.first))
        one, other = (np.bincount(self.nodes, weight * (self.turns == k), len(counts) - 1) for k in (1, -1))
        return np.log(one / other).astype(np.float32)


def build_tree(counts: np.ndarray) -> Tree:
    """The tree with the shortest ways for ids that occur as often as ``counts``, all above 0."""
    n = len(counts)
    heap = [(c, k) for k, c in enumerate(counts.tolist())]
    heapq.heapify(heap)
    above, turn = np.full(2 * n - 1, 2 * n - 2), np.ones(2 * n - 1, dtype=np.float32)
    for node in range(n, 2 * n - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left] = above[right] = node
        turn[right] = -1
        heapq.heappush(heap, (a + b, node))
    at, nodes, turns = np.arange(n), [], []
    while (at < 2 * n - 2).any():
        nodes.append(np.where(at < 2 * n - 2, above[at] - n, -1))
        turns.append(turn[at])
        at = above[at]
    nodes, turns = np.stack(nodes, 1), np.stack(turns, 1)
    return Tree(np.concatenate(([0], np.cumsum((nodes >= 0).sum(axis=1)))), nodes[nodes >= 0], turns[nodes >= 0])


class Model:
    """Weights as rows of WIDTH numbers, with a view of them for every part.

    ``embed`` has a row for every id and one for the start of a text, ``nodes``
    one for every node of the tree over the ids.
    """

    def __init__(self, n_ids: int, rows: np.ndarray | None = None):
        sizes = {"place": WINDOW, "mix": 3 * WIDTH, "back": WIDTH, "embed": n_ids + 1, "nodes": n_ids - 1}
        self.begin = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
        if rows is None:
            rows = np.random.default_rng(11).normal(0, 0.2, (sum(sizes.values()), WIDTH)).astype(np.float32)
            rows[self.begin["nodes"]:] = 0
        self.rows, self.start = rows, n_ids
        self.place, self.mix, self.back, self.embed, self.nodes = (
            rows[at:at + sizes[k]] for k, at in self.begin.items())
        self.mix = self.mix.reshape(WIDTH, 3 * WIDTH)


def cut_windows(ids: np.ndarray, offsets: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Input ids of all windows, and the place of every id they score (-1: none).

    Each id of each text is scored by exactly one window. Before a text's first
    id, the input is ``start``.
    """
    count = -(-np.diff(offsets) // SCORED)
    text = np.repeat(np.arange(len(count)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    first = offsets[text] + turn * SCORED
    goal = first[:, None] + np.arange(SCORED)
    seen = first[:, None] + np.arange(-CONTEXT, SCORED) - 1
    given = np.where(seen >= offsets[text][:, None], ids[np.clip(seen, 0, max(len(ids) - 1, 0))], start)
    return given, np.where(goal < offsets[text + 1][:, None], goal, -1)


def _forward(m: Model, given: np.ndarray) -> tuple[np.ndarray, ...]:
    x = m.embed.take(given, axis=0) + m.place
    q, k, v = x[:, CONTEXT:] @ m.mix[:, :WIDTH], x @ m.mix[:, WIDTH:2 * WIDTH], x @ m.mix[:, 2 * WIDTH:]
    weights = np.exp(np.minimum(q @ k.transpose(0, 2, 1) * _SCALE + _LATER, 60))
    weights /= weights @ np.ones((WINDOW, 1), dtype=x.dtype)
    read = weights @ v
    return x, q, k, v, weights, read, x[:, CONTEXT:] + read @ m.back


def _turn_odds(m: Model, tree: Tree, leaning: np.ndarray, state: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log odds of every turn on the ways to ``ids``, each way seen from its row of ``state``."""
    begin, nodes, turns = tree.ways(ids)
    seen = np.repeat(state, np.diff(begin, append=len(nodes)), axis=0)
    rows = m.nodes.take(nodes, axis=0)
    return begin, nodes, turns, seen, rows, turns * (leaning[nodes] + np.einsum("ij,ij->i", seen, rows))


def id_log10(m: Model, tree: Tree, leaning: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log10 probability of every id of every text, given those before it."""
    given, goal = cut_windows(ids, offsets, m.start)
    out = np.zeros(len(ids))
    for k in range(0, len(given), BATCH):
        part = goal[k:k + BATCH]
        place = part[part >= 0]
        begin, *_, odds = _turn_odds(m, tree, leaning, _forward(m, given[k:k + BATCH])[-1][part >= 0], ids[place])
        out[place] = np.add.reduceat(np.logaddexp(0, -odds), begin) / -np.log(10)
    return out


def _by_row(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and the sum of the rows of ``values`` of each."""
    order = np.argsort(keys.astype(np.uint16) if keys.max() < 1 << 16 else keys, kind="stable")
    keys = keys[order]
    begin = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[begin], np.add.reduceat(values.take(order, axis=0), begin, axis=0)


def slopes(m: Model, tree: Tree, leaning: np.ndarray, given: np.ndarray, wanted: np.ndarray,
           real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of weights that matter here, and the gradient of the mean negative log-probability there.

    ``real`` flags the places that hold an id.
    """
    x, q, k, v, weights, read, state = _forward(m, given)
    begin, nodes, turns, seen, rows, odds = _turn_odds(m, tree, leaning, state[real], wanted[real])
    miss = (-turns / (1 + np.exp(np.minimum(odds, 60))) / len(begin)).astype(x.dtype)[:, None]
    to_nodes = _by_row(nodes, miss * seen)
    to_state = np.zeros_like(state)
    to_state[real] = np.add.reduceat(miss * rows, begin, axis=0)
    flat = (lambda a: a.reshape(-1, a.shape[-1]))
    back = flat(read).T @ flat(to_state)
    to_read = to_state @ m.back.T
    to_weights = to_read @ v.transpose(0, 2, 1)
    to_score = weights * (to_weights - (to_weights * weights) @ np.ones((WINDOW, 1), dtype=x.dtype)) * _SCALE
    to_mix = np.zeros((*x.shape[:2], 3 * WIDTH), dtype=x.dtype)
    to_mix[:, CONTEXT:, :WIDTH] = to_score @ k
    to_mix[..., WIDTH:2 * WIDTH] = to_score.transpose(0, 2, 1) @ q
    to_mix[..., 2 * WIDTH:] = weights.transpose(0, 2, 1) @ to_read
    mix = flat(x).T @ flat(to_mix)
    to_x = to_mix @ m.mix.T
    to_x[:, CONTEXT:] += to_state
    to_embed = _by_row(given.ravel(), flat(to_x))
    return (np.concatenate((np.arange(m.begin["embed"]), m.begin["embed"] + to_embed[0], m.begin["nodes"] + to_nodes[0])),
            np.concatenate((to_x.sum(axis=0), mix.reshape(-1, WIDTH), back, to_embed[1], to_nodes[1])))


class Trainer:
    """Adaptive steps over batches of windows, in the order in which they come."""

    def __init__(self, tree: Tree, rows: np.ndarray | None = None):
        self.tree, self.counts = tree, np.full(len(tree.first) - 1, 0.5)
        self.model, self.steps, self.last = Model(len(self.counts), rows), 0, None
        self.square = np.full(len(self.model.rows), 1e-12, dtype=np.float32)
        self.used = np.zeros(len(self.model.rows))

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        if len(ids):
            self.counts += np.bincount(ids, minlength=len(self.counts))
            self.last = ids, offsets
            self._go_over(ids, offsets)

    def _go_over(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        leaning = self.tree.leaning(self.counts)
        given, goal = cut_windows(ids, offsets, self.model.start)
        for k in range(0, len(given), BATCH):
            part = goal[k:k + BATCH]
            at, slope = slopes(self.model, self.tree, leaning, given[k:k + BATCH], ids[part], part >= 0)
            self.square[at] += np.einsum("ij,ij->i", slope, slope) / WIDTH
            self.model.rows[at] -= RATE * slope / np.sqrt(self.square[at])[:, None]
            self.used[at] += 1
            self.steps += 1

    def finish(self) -> None:
        """Go over the last texts again while there were too few to settle."""
        while self.last and self.steps < LEAST_STEPS:
            self._go_over(*self.last)


def _encoded(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by one that stands for its end, and where every text begins."""
    coder = encoding(ranks)
    ids = [np.append(coder.encode_to_numpy(t or "", disallowed_special=()), coder.n_vocab) for t in texts.to_pylist()]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64)
    return np.concatenate(ids).astype(np.int64) if ids else np.zeros(0, dtype=np.int64), offsets


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, weights=np.concatenate([n for _, n in parts]), minlength=len(keys))


def _sum_rows(kind: int, keys: np.ndarray, values: np.ndarray, rows: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(keys), 1 << 16):
        part = keys[k:k + (1 << 16)]
        lists = pa.nulls(len(part), pa.list_(pa.float32())) if rows is None else pa.ListArray.from_arrays(
            pa.array(np.arange(len(part) + 1) * WIDTH, pa.int32()), pa.array(rows[k:k + (1 << 16)].astype(np.float32).ravel()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(part), kind, dtype=np.int32)), pa.array(part.astype(np.int64)),
             pa.array(values[k:k + (1 << 16)].astype(np.float64)), lists], ["kind", "key", "value", "weights"])


def _trained(trainer: Trainer) -> Iterator[pa.RecordBatch]:
    """Counts of ids, and the changed rows of weights times the steps that changed them."""
    counts = trainer.counts - 0.5
    yield from _sum_rows(TOKEN, np.flatnonzero(counts), counts[counts > 0])
    changed = np.flatnonzero(trainer.used)
    used = trainer.used[changed]
    yield from _sum_rows(WEIGHT, changed, used, trainer.model.rows[changed] * used[:, None])


def _read_counts(sums_: DataFrame, n_ids: int) -> np.ndarray:
    """How often every id occurs, each counted half a time more."""
    table = sums_.filter(F.col("kind") == TOKEN).groupBy("key").agg(F.sum("value").alias("value")).toArrow()
    counts = np.full(n_ids, 0.5)
    counts[table.column("key").to_numpy()] += table.column("value").to_numpy()
    return counts


def _read_weights(sums_: DataFrame, start: np.ndarray) -> np.ndarray:
    """The rows of ``start``, those that were trained replaced by their mean over all steps."""
    table = sums_.filter(F.col("kind") == WEIGHT).groupBy("key").agg(
        *[(F.sum(F.col("weights")[k]) / F.sum("value")).alias(f"w{k}") for k in range(WIDTH)]).toArrow()
    rows = start.copy()
    rows[table.column("key").to_numpy()] = np.stack([table.column(f"w{k}").to_numpy() for k in range(WIDTH)], axis=1)
    return rows


def first_model(texts: DataFrame, ranks, n_ids: int) -> tuple[Tree, np.ndarray]:
    """A tree and weights from a few megabytes of ``text``, for all tasks to start from.

    Copies trained apart can be averaged only if they begin close to each other. ``texts``
    is small and lies in one partition.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = next(slices(batches, "text"), None)
        if part is not None:
            ids, offsets = _encoded(part.column("text"), ranks.value)
            trainer = Trainer(build_tree(np.bincount(ids, minlength=n_ids) + 0.5))
            trainer.learn(ids, offsets)
            trainer.finish()
            yield from _trained(trainer)

    found = materialize(texts.sparkSession, texts.coalesce(1).mapInArrow(run, SUMS), "first-model")
    return build_tree(_read_counts(found, n_ids)), _read_weights(found, Model(n_ids).rows)


def learn(texts: DataFrame, ranks, first) -> DataFrame:
    """What every task finds in its ``text``: ``kind`` (WORD, TOKEN or WEIGHT), ``key``, ``value`` and ``weights``.

    ``ranks`` and ``first``, a tree and weights to start from, are broadcasts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows = first.value
        trainer, words, held = Trainer(tree, rows.copy()), [], 0
        for part in slices(batches, "text", SLICE_BYTES):
            trainer.learn(*_encoded(part.column("text"), ranks.value))
            found, count = np.unique(find_words(part.column("text"), lower=True).hashes, return_counts=True)
            words.append((found.view(np.int64), count))
            held += len(found)
            if held > HELD_WORDS:
                yield from _sum_rows(WORD, *_tally(words))
                words, held = [], 0
        if words:
            yield from _sum_rows(WORD, *_tally(words))
        yield from _trained(trainer)

    return texts.mapInArrow(run, SUMS)


def _least_common_count(words: DataFrame) -> float:
    """The smallest count of which at most COMMON_WORDS words have as much."""
    levels = words.groupBy(F.floor(F.log2("value")).alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, float("inf")
    for row in levels:
        total += row["count"]
        if total > COMMON_WORDS:
            break
        least = 2.0 ** row.level
    return least


def score_documents(docs: DataFrame, held_out, ranks_file: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Scores of every document; the models learn from those not ``held_out``.

    ``base_score`` and ``score`` are log10 probabilities: by counts of lower-cased
    words and by the attention model, both with an end after each text. ``n_tokens``
    counts words and the end, ``n_known`` those found in the ``train_tokens``
    training tokens. Null texts are empty; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), held_out.alias("held_out"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    texts, ranks = rows.filter(~F.col("held_out")).select("text"), read_rank_file(ranks_file)
    n_ids, ranks = max(tokens_by_id(ranks)) + 2, spark.sparkContext.broadcast(ranks)
    some = rows.filter(~F.col("held_out")).orderBy(F.xxhash64("doc_id", "text")).limit(START_TEXTS).select("text")
    tree, start = first_model(some, ranks, n_ids)
    learnt = materialize(spark, learn(texts, ranks, spark.sparkContext.broadcast((tree, start))), "corpus-parts")
    words = materialize(spark, learnt.filter(F.col("kind") == WORD).groupBy("key").agg(F.sum("value").alias("value")),
                        "corpus-words")
    ends = rows.filter(~F.col("held_out")).count()
    total, distinct = words.agg(F.coalesce(F.sum("value"), F.lit(0.0)), F.count("*")).first()
    total, distinct = int(total) + ends, distinct + (ends > 0)
    floor = total + 0.5 * (distinct + 1)
    common = words.filter(F.col("value") >= _least_common_count(words)).orderBy("key").toArrow()
    shared = spark.sparkContext.broadcast((
        tree, tree.leaning(_read_counts(learnt, n_ids)), _read_weights(learnt, start),
        common.column("key").to_numpy(), common.column("value").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, leaning, weights, known, count = shared.value
        model = Model(n_ids, weights)
        row = TaskContext.get().partitionId() << 40
        known, count = np.append(known, np.iinfo(np.int64).max), np.append(count, 0.0)
        for part in slices(batches, "text", SLICE_BYTES):
            ids, offsets = _encoded(part.column("text"), ranks.value)
            chance = id_log10(model, tree, leaning, ids, offsets)
            found: Words = find_words(part.column("text"), lower=True)
            keys = found.hashes.view(np.int64)
            place = np.searchsorted(known, keys)
            here = (known[place] == keys) & (count[place] > 0)
            base = np.where(here, np.log10((count[place] + 0.5) / floor), 0.0)
            rare = np.flatnonzero(~here)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, found.offsets), pa.int32()),
                                             pa.array(keys[rare]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(part.num_rows)), part.column("doc_id"), part.column("held_out"),
                 pa.array(np.diff(found.offsets) + 1), pa.array(sums(here, found.offsets) + (ends > 0)),
                 pa.array(sums(base, found.offsets) + np.log10((ends + 0.5) / floor)), pa.array(sums(chance, offsets)),
                 lists], ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
            row += part.num_rows

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = materialize(spark, rows.mapInArrow(
        run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, "
             "score double, rare array<long>"), "scored-texts")
    rest = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
            .agg(F.count("value").alias("more_known"),
                 F.sum(F.log10((F.coalesce("value", F.lit(0.0)) + 0.5) / floor)).alias("more_score")))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score")
