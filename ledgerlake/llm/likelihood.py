"""Pseudo-likelihood of documents under a model that sees both sides of a word.

A word's hash puts it into one of many groups, which lie in rows and columns of a
square.  A small network reads the two words before and after a masked word and
predicts the row of its group, then the column; within its group, a word is as
likely as its share of the group's occurrences.  The sum of the log probabilities
over all words scores a document.  Before the network has learned anything, a
word's chance is exactly its share of all words.

Texts are stored once as blocks of word numbers.  Words meet their other blocks
in parts by hash, where they are counted, so no process holds the vocabulary.
Every part of the corpus trains the network on its own windows, starting from
common weights, and the weights are averaged by the number of windows after each
round.
"""

from __future__ import annotations

import sys
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import words
from ledgerlake.session import ensure_checkpoint_dir, ship_by_value

SIDE = 2
HIDDEN = 8
# A third of the documents trains in each round, so every word is predicted once.
ROUNDS = 3
BATCH = 4096
RATE = 0.05
# Bound of an output weight, which keeps the odds finite.
LARGEST = 4.0
BLOCK_WORDS = 1 << 19
BLOCKS_PER_TASK = 2
# Distinct words of blocks that are counted together, roughly.
PART_WORDS = 1 << 20
# Numbers that travel in one row when tasks add up their arrays.
SLICE = 1 << 14
BLOCK = ("keys", "lengths", "ids", "words", "counts")


class WindowNetwork:
    """Predicts the group of a word from the words around it."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        """``counts`` has the occurrences of every group; their number is a power of 4."""
        self.counts = counts
        self.bits = (len(counts).bit_length() - 1) // 2
        self.side = side = 1 << self.bits
        square = counts.reshape(side, side)
        down = square.sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.rows = np.log(down / down.sum()).astype(np.float32)
            self.columns = np.log(square / down[:, None]).astype(np.float32)
        # what one batch holds of a word's group, and of places beyond a text
        held = BATCH * np.append(counts / counts.sum(), 0.01)
        self.pace = np.tile(1 / np.sqrt(1 + held), 2 * SIDE).astype(np.float32)
        shapes = [(2 * SIDE * (len(counts) + 1), HIDDEN), (HIDDEN,), (HIDDEN, side), (side, HIDDEN, side)]
        sizes = [int(np.prod(shape)) for shape in shapes]
        if weights is None:
            weights = np.random.default_rng(11).normal(0, 0.1, sum(sizes))
            weights[sizes[0]:] = 0
        self.weights = np.array(weights, np.float32)
        self.inputs, self.hidden, self.to_row, self.to_column = (
            part.reshape(shape) for part, shape in zip(np.split(self.weights, np.cumsum(sizes)[:-1]), shapes))

    def windows(self, groups: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For every word the rows of ``inputs`` for the words around it; places beyond a text have their own row."""
        gaps = np.repeat(np.arange(1, len(lengths) + 1) * SIDE, lengths) + np.arange(len(groups))
        padded = np.full(len(groups) + (len(lengths) + 1) * SIDE, len(self.counts), np.int32)
        padded[gaps] = groups
        offsets = [i for i in range(-SIDE, SIDE + 1) if i]
        return np.stack([padded[gaps + i] + k * (len(self.counts) + 1) for k, i in enumerate(offsets)], axis=1)

    def _odds(self, windows: np.ndarray, groups: np.ndarray):
        """Hidden values, odds of all rows and of the columns of the word's row, and the words of each row.

        ``groups`` must ascend.
        """
        seen = self.inputs.take(windows.ravel(), axis=0).reshape(len(windows), -1, HIDDEN)
        inner = np.tanh(self.hidden + sum(seen[:, i] for i in range(2 * SIDE)))
        row = groups >> self.bits
        edges = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row))
        runs = [(row[a], slice(a, b)) for a, b in zip(edges[:-1], edges[1:])]
        # a last hidden value of 1 brings in what is known without the network
        known = np.append(inner, np.ones((len(row), 1), np.float32), axis=1)
        down, across = known @ np.vstack([self.to_row, self.rows]), np.empty((len(row), self.side), np.float32)
        to_column = np.append(self.to_column, self.columns[:, None], axis=1)
        for r, run in runs:
            np.matmul(known[run], to_column[r], out=across[run])
        return inner, np.exp(down, out=down), np.exp(across, out=across), runs

    def log_chances(self, windows: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Log probability of each word's group."""
        order = np.argsort(groups)
        groups, every, ones = groups[order], np.arange(len(groups)), np.ones(self.side, np.float32)
        _, down, across, _ = self._odds(windows[order], groups)
        found = np.empty(len(groups))
        found[order] = (np.log(down[every, groups >> self.bits] / (down @ ones))
                        + np.log(across[every, groups & (self.side - 1)] / (across @ ones)))
        return found

    def learn(self, windows: np.ndarray, groups: np.ndarray, rate: float) -> None:
        """One gradient step on the windows; what occurs often in them moves less each time."""
        order = np.argsort(groups)
        windows, groups, every = windows[order], groups[order], np.arange(len(groups))
        inner, down, across, runs = self._odds(windows, groups)
        ones = np.ones(self.side, np.float32)
        # errors stay multiplied by the sum of their odds; the few hidden values are divided instead
        of_row, of_column = down @ ones, across @ ones
        down[every, groups >> self.bits] -= of_row
        across[every, groups & (self.side - 1)] -= of_column
        back, found = np.empty_like(inner), inner / of_column[:, None]
        for r, run in runs:
            error = across[run]
            np.matmul(error, self.to_column[r].T, out=back[run])
            self.to_column[r] -= rate / (1 + run.stop - run.start) ** 0.5 * (found[run].T @ error)
        back /= of_column[:, None]
        back += down @ self.to_row.T / of_row[:, None]
        back *= 1 - inner ** 2
        self.to_row -= rate / len(groups) ** 0.5 * ((inner / of_row[:, None]).T @ down)
        np.clip(self.to_row, -LARGEST, LARGEST, out=self.to_row)
        np.clip(self.to_column, -LARGEST, LARGEST, out=self.to_column)
        self.hidden -= rate / len(groups) ** 0.5 * back.sum(axis=0)
        steps, places = (rate * self.pace).take(windows), windows.ravel()
        for i in range(HIDDEN):
            np.subtract.at(self.inputs[:, i], places, (steps * back[:, i, None]).ravel())


def word_blocks(documents: DataFrame, text: str = "text") -> DataFrame:
    """Texts in blocks: their keys and lengths, word numbers within the block, and the block's words with counts."""
    def block(keys, codes):
        found, ids, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order))
        return pa.RecordBatch.from_pylist([{
            "block": uuid.uuid4().int >> 65, "keys": np.array(keys, np.int64).tobytes(),
            "lengths": np.array([len(c) for c in codes], np.int64).tobytes(),
            "ids": pa.compress(number[ids].tobytes(), "zstd", asbytes=True), "words": found[order].tobytes(),
            "counts": pa.compress(counts[order].tobytes(), "zstd", asbytes=True)}], schema)

    def encode(batches):
        keys, codes, size = [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                codes.append(words.word_codes(value.as_py()))
                size += len(codes[-1])
                if size >= BLOCK_WORDS:
                    yield block(keys, codes)
                    keys, codes, size = [], [], 0
        if keys:
            yield block(keys, codes)

    schema = pa.schema([("block", pa.int64()), *((name, pa.binary()) for name in BLOCK)])
    return documents.select(F.xxhash64(text), text).mapInArrow(
        encode, "block long, " + ", ".join(f"{name} binary" for name in BLOCK))


def _read(batch: pa.RecordBatch):
    """Per block: text keys, lengths, word numbers, and the block's words with their counts."""
    for keys, lengths, ids, found, counts in zip(*(batch.column(name) for name in BLOCK)):
        lengths, found = np.frombuffer(lengths.as_py(), np.int64), np.frombuffer(found.as_py(), np.uint64)
        ids = np.frombuffer(pa.decompress(ids.as_py(), int(lengths.sum()) * 4, "zstd", asbytes=True), np.int32)
        counts = np.frombuffer(pa.decompress(counts.as_py(), len(found) * 8, "zstd", asbytes=True), np.int64)
        yield np.frombuffer(keys.as_py(), np.int64), lengths, ids, found, counts


def _groups(found: np.ndarray, bits: int) -> np.ndarray:
    """Group of each word: the first bits of its code."""
    return (found >> np.uint64(64 - 2 * bits)).astype(np.int64)


def _total(blocks: DataFrame, task) -> np.ndarray | None:
    """Sum of the arrays that ``task`` returns for the blocks of every partition; None stands for no array."""
    def slices(batches):
        values = task(block for batch in batches for block in _read(batch))
        for i in range(0, 0 if values is None else len(values), SLICE):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int64()), pa.array([values[i:i + SLICE].astype(np.float64).tobytes()])], ["at", "part"])

    def add(parts: pa.Table) -> pa.Table:
        whole = sum(np.frombuffer(part.as_py(), np.float64) for part in parts["part"])
        return pa.table({"at": parts["at"][:1], "part": [whole.tobytes()]})

    found = blocks.mapInArrow(slices, "at long, part binary").groupBy("at").applyInArrow(
        add, "at long, part binary").collect()
    return np.concatenate([np.frombuffer(r["part"], np.float64) for r in sorted(found)]) if found else None


def train_network(blocks: DataFrame) -> WindowNetwork | None:
    """Network averaged over all parts of the corpus, each trained by its own task; None without any word.

    The number of groups grows with the number of words.
    """
    size = _total(blocks, lambda found: np.array([sum(len(ids) for _, _, ids, _, _ in found)]))
    if size is None or not size[0]:
        return None
    bits = int(size[0]).bit_length() // 5 + 1
    network = WindowNetwork(_total(blocks, lambda found: sum(
        (np.bincount(_groups(codes, bits), counts, 1 << 2 * bits) for _, _, _, codes, counts in found),
        np.zeros(1 << 2 * bits))))
    for turn in range(ROUNDS):
        def train(found, start=network, turn=turn):
            local, trained = WindowNetwork(start.counts, start.weights), 0
            for _, lengths, ids, codes, _ in found:
                chosen = np.arange(len(lengths)) % ROUNDS == turn
                groups, lengths = _groups(codes, bits)[ids[np.repeat(chosen, lengths)]], lengths[chosen]
                windows = local.windows(groups, lengths)
                for i in range(0, len(groups), BATCH):
                    local.learn(windows[i:i + BATCH], groups[i:i + BATCH], RATE / (1 + turn))
                trained += len(groups)
            return np.append(local.weights.astype(np.float64) * trained, trained) if trained else None

        sums = _total(blocks, train)
        if sums is not None:
            network = WindowNetwork(network.counts, sums[:-1] / sums[-1])
    return network


def counted_words(blocks: DataFrame, partitions: int) -> DataFrame:
    """(block, totals): for the words of each block how often the whole corpus has them, in parts by hash.

    A part holds all blocks' words of one range of hashes, so each is counted
    once and the totals return to the blocks that asked.
    """
    entries = blocks.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = entries // 8 // PART_WORDS + 1

    def split(batches):
        for batch in batches:
            for name, (_, _, _, found, counts) in zip(batch.column("block"), _read(batch)):
                part = (found % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
                pieces = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
                if pieces:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part[piece[0]]) for piece in pieces], pa.int64()),
                         pa.array([name.as_py()] * len(pieces), pa.int64()),
                         pa.array([found[piece].tobytes() for piece in pieces]),
                         pa.array([counts[piece].tobytes() for piece in pieces])], ["part", "block", "words", "counts"])

    def count(asked: pa.Table) -> pa.Table:
        codes = [np.frombuffer(piece.as_py(), np.uint64) for piece in asked["words"]]
        counts = np.concatenate([np.frombuffer(piece.as_py(), np.int64) for piece in asked["counts"]])
        _, places = np.unique(np.concatenate(codes), return_inverse=True)
        totals = np.bincount(places, counts)[places].astype(np.int64)
        pieces = np.split(totals, np.cumsum([len(piece) for piece in codes])[:-1])
        return pa.table({"block": asked["block"], "part": asked["part"],
                         "totals": [pa.compress(piece.tobytes(), "zstd", asbytes=True) for piece in pieces],
                         "size": pa.array([len(piece) for piece in pieces], pa.int64())})

    returned = blocks.select("block", *BLOCK).mapInArrow(
        split, "part long, block long, words binary, counts binary").groupBy("part").applyInArrow(
        count, "block long, part long, totals binary, size long")
    return returned.repartition(partitions, "block").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("part", "totals", "size"))).alias("totals"), F.lit(parts).alias("parts"))


def score_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``n_words``, ``log_likelihood`` and its mean per word.

    A text without words, or a null text, has likelihood 0 and a null mean.
    Repeated texts train the network as often as they occur and have equal
    scores.  Columns with the names of the results are replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_by_value(sys.modules[__name__], words)
    blocks = word_blocks(documents, text).checkpoint()
    network = train_network(blocks)

    def score(batches):
        for batch in batches:
            for totals, parts, (keys, lengths, ids, found, _) in zip(
                    batch.column("totals"), batch.column("parts"), _read(batch)):
                chances = np.zeros(0)
                if len(ids):
                    # the totals come in the order of the parts
                    share, groups = np.empty(len(found)), _groups(found, network.bits)
                    share[np.argsort(found % np.uint64(parts.as_py()), kind="stable")] = np.concatenate([np.frombuffer(
                        pa.decompress(piece["totals"], piece["size"] * 8, "zstd", asbytes=True), np.int64)
                        for piece in totals.as_py()])
                    share = np.log(share / network.counts[groups])
                    groups = groups[ids]
                    windows = network.windows(groups, lengths)
                    chances = share[ids] + np.concatenate([
                        network.log_chances(windows[i:i + BATCH], groups[i:i + BATCH]) for i in range(0, len(ids), BATCH)])
                sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), chances, len(lengths)).astype(float)
                yield pa.RecordBatch.from_arrays([keys, lengths, sums], ["_text", "n_words", "log_likelihood"])

    # the blocks are few bytes but much work, which Spark would otherwise put into a few tasks
    partitions = blocks.count() // BLOCKS_PER_TASK + 1
    placed = blocks.repartition(partitions, "block").join(counted_words(blocks, partitions), "block", "left")
    # equal texts have equal scores
    scores = placed.mapInArrow(score, "_text long, n_words long, log_likelihood double").groupBy("_text").agg(
        F.max(F.struct("n_words", "log_likelihood")).alias("_score"))
    scored = documents.withColumn("_text", F.xxhash64(text)).join(scores, "_text")
    mean = F.when(F.col("_score.n_words") > 0, F.col("_score.log_likelihood") / F.col("_score.n_words"))
    return scored.withColumns({"n_words": F.col("_score.n_words"), "log_likelihood": F.col("_score.log_likelihood"),
                               "mean_log_likelihood": mean}).drop("_score", "_text")


def score_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(documents).drop("text")
