"""Byte-pair encoding by fragments between forced boundaries.

Two neighbouring bytes that occur together in no token of the vocabulary can
never be merged.  Such pairs cut a text into short fragments whose encodings
do not depend on each other: every distinct fragment is encoded once per task,
and a text's ids are its fragments' ids in a row.

A tokenizer is read on the driver from the JSON file of the ``tokenizers``
library (byte-level BPE) and sent to the tasks, so executors need no file.
"""

from __future__ import annotations

import json
import os
import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.session import ship_by_value

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Fragments a task remembers before it starts afresh.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentTokenizer:
    """Encodes and decodes like the byte-level BPE tokenizer of a JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()
               if all(c in letters for c in token)}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = [(as_bytes(left), as_bytes(right)) for left, right in pairs]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs] + [-1], np.int64)
        self.rank_of = np.argsort(keys)
        self.pair_keys = keys[self.rank_of]
        self.made = np.array([ids[a + b] for a, b in pairs] + [-1], np.int64)
        inside = np.zeros((256, 256), bool)
        for token in self.tokens.values():
            inside[list(token[:-1]), list(token[1:])] = True
        self.never = ~inside
        self.known: dict[str, bytes] = {}
        self.pieces = regex.compile(PIECES)
        # no white space lies beyond U+3000
        self.space = np.array([chr(c).isspace() for c in range(0x3002)])

    def fragments(self, text: str) -> list[str]:
        """``text`` cut where a byte pair of no token meets between two characters.

        White space before a cut, and an apostrophe after it, would change how
        the text is split into words first, so no cut is made there.
        """
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        last = np.where(codes < 128, codes, 128 | (codes & 63)).astype(np.uint8)
        first = np.select([codes < 0x80, codes < 0x800, codes < 0x10000],
                          [codes, 0xC0 | (codes >> 6), 0xE0 | (codes >> 12)], 0xF0 | (codes >> 18)).astype(np.uint8)
        after_space = self.space[np.minimum(codes[:-1], 0x3001)]
        cuts = np.flatnonzero(self.never[last[:-1], first[1:]] & ~after_space & (codes[1:] != ord("'"))) + 1
        edges = [0, *cuts.tolist(), len(text)]
        return [text[a:b] for a, b in zip(edges, edges[1:])]

    def merged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of word-like pieces in a row, and the number of ids of each piece.

        In every round each piece applies its earliest merge wherever it fits,
        from left to right; pieces without a merge are done.
        """
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        none = len(self.made) - 1
        done_ids, done_owners = [], []
        while len(ids):
            keys = (ids[:-1] << 32) | ids[1:]
            at = np.searchsorted(self.pair_keys, keys)
            at[at == len(self.pair_keys)] = 0
            rank = np.where((self.pair_keys[at] == keys) & (owner[:-1] == owner[1:]), self.rank_of[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            hit = (rank == best) & (best < none)
            # of overlapping hits in a row every second one applies
            place = np.arange(len(ids))
            last_miss = np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (place - last_miss) % 2 == 1
            done = best == none
            done_ids.append(ids[done])
            done_owners.append(owner[done])
            ids = np.where(hit, self.made[best], ids)
            stays = ~done & ~np.append(False, hit[:-1])
            ids, owner = ids[stays], owner[stays]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owners)
        return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(pieces))

    def learn(self, fragments: list[str]) -> None:
        """Remembers the ids of fragments."""
        pieces = [self.pieces.findall(fragment) for fragment in fragments]
        ids, lengths = self.merged([piece.encode() for found in pieces for piece in found])
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, pieces)])].tolist()
        packed = ids.tobytes()
        self.known.update((f, packed[4 * a:4 * b]) for f, a, b in zip(fragments, ends, ends[1:]))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text; a special token's own text becomes its id."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        special = "|".join(map(regex.escape, self.special))
        cut = []
        for text in texts:
            parts = regex.split(f"({special})", text) if special else [text]
            cut.append([f for part in parts if part
                        for f in ([part] if part in self.special else self.fragments(part))])
        known = self.known
        known.update((token, np.int32(i).tobytes()) for token, i in self.special.items())
        new = list({f for fragments in cut for f in fragments if f not in known})
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join([known[f] for f in fragments]), np.int32) for fragments in cut]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids) -> str:
        """Text of the ids; bytes that are not UTF-8 become U+FFFD, unknown ids nothing."""
        tokens = self.tokens
        return b"".join([tokens.get(i, b"") for i in ids]).decode("utf-8", "replace")


def groups_of(texts: list[str], characters: int = 1 << 20):
    """The texts in order, in lists of about so many characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    yield group


def encoder(tokenizer: FragmentTokenizer):
    """Column function: text to its ids and the text decoded from them; null is encoded as empty text."""
    ship_by_value(sys.modules[__name__])

    def encode(texts: pa.Array) -> pa.Array:
        rows = [ids for group in groups_of([text.as_py() or "" for text in texts]) for ids in tokenizer.encode_all(group)]
        offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows])),
             pa.array([tokenizer.decode(ids.tolist()) for ids in rows], pa.string())], ["ids", "decoded"])

    return F.arrow_udf(encode, "struct<ids:array<int>,decoded:string>")


def decoder(tokenizer: FragmentTokenizer):
    """Column function: stored array of ids to text; null is decoded as empty."""
    ship_by_value(sys.modules[__name__])

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([tokenizer.decode(row.as_py() or []) for row in rows], pa.string())

    return F.arrow_udf(decode, "string")


def read_tokenizer(tokenizer_dir: str | None = None) -> FragmentTokenizer:
    """The byte-level tokenizer in a folder, by default the one TOKENIZER_DIR names."""
    return FragmentTokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` with ``ids`` and the text ``decoded`` from them."""
    coded = documents.withColumn("_coded", encoder(read_tokenizer(tokenizer_dir))("text"))
    return coded.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def encode_documents_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents, tokenizer_dir).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
