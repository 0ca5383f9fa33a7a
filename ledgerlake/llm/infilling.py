"""Fill-in-the-middle examples: a text cut in two places and put together in another order.

Cuts fall between units, which are characters or words.  Each text is seen as
fixed blocks of its UTF-8 bytes; a Fenwick tree over them holds how many units and
code points they begin.  A cut descends the tree to the block in which its unit
begins, and only that block is looked at closely, however long the text is.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.session import ship_by_value

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# In a hundred: texts that are cut at all, and of those the ones that start with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def character_starts(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes begin a code point."""
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes begin a run without ASCII white space."""
    solid = ~_SPACE[data]
    return solid & ~np.concatenate([[False], solid[:-1]])


UNITS = {"characters": character_starts, "words": word_starts}


class BlockTree:
    """Units and code points of a text, counted by blocks of its bytes."""

    def __init__(self, data: np.ndarray, unit: str = "characters"):
        self.size = len(data)
        self.starts = np.stack([UNITS[unit](data), character_starts(data)], axis=1)
        blocks = -(-len(data) // BLOCK_BYTES)
        sums = np.zeros((blocks + 1, 2), np.int64)
        if blocks:
            np.cumsum(np.add.reduceat(self.starts, np.arange(0, len(data), BLOCK_BYTES), axis=0, dtype=np.int64),
                      axis=0, out=sums[1:])
        self.units, self.characters = sums[-1].tolist()
        # node i covers the blocks after i without its lowest bit, up to i
        nodes = np.arange(blocks + 1)
        self.tree = sums - sums[nodes & (nodes - 1)]

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and code points in front of the unit with this number; 0 cuts at the very start."""
        if unit == 0 or unit >= self.units:
            return (0, 0) if unit == 0 else (self.size, self.characters)
        block, before, step = 0, np.zeros(2, np.int64), 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and before[0] + self.tree[block + step][0] <= unit:
                block += step
                before = before + self.tree[block]
        start = block * BLOCK_BYTES
        inside = self.starts[start:start + BLOCK_BYTES]
        at = int(np.flatnonzero(inside[:, 0])[unit - before[0]])
        return start + at, int(before[1] + np.count_nonzero(inside[:at, 1]))


def rearranged(text: str, key: str, seed: int, unit: str) -> tuple:
    """(n units, form, code points of prefix and middle, output) of one text; the key decides cuts and form."""
    data = text.encode("utf-8", "replace")
    tree = BlockTree(np.frombuffer(data, np.uint8), unit)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, cut, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or cut % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tree.units, "plain", None, None, text
    ends = sorted((first % (tree.units + 1), second % (tree.units + 1)))
    (a, chars_a), (b, chars_b) = map(tree.cut, ends)
    prefix, middle, suffix = (part.decode() for part in (data[:a], data[a:b], data[b:]))
    suffix_first = order % 100 < SUFFIX_FIRST_PERCENT
    parts = [SUFFIX, suffix, PREFIX, prefix] if suffix_first else [PREFIX, prefix, SUFFIX, suffix]
    return tree.units, "spm" if suffix_first else "psm", chars_a, chars_b - chars_a, "".join([*parts, MIDDLE, middle])


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   unit: str = "characters") -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) of every row.

    ``n`` counts the text's units.  Form ``psm`` is prefix, suffix, middle, each
    behind its mark; ``spm`` has the suffix first.  Nine of ten texts are cut;
    the others, empty and null texts (both empty here), and texts that hold a
    mark already stay ``plain``, with null lengths.  The key and the seed decide
    everything, so repeated rows agree; a null key counts as an empty one.  Other
    columns are left out, whatever their names.
    """
    ship_by_value(sys.modules[__name__])

    def cut(batches):
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            rows = [rearranged(value.as_py(), name.as_py(), seed, unit)
                    for name, value in zip(batch.column("name"), batch.column("text"))]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"),
                            F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(cut, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string") \
        .withColumnRenamed("key", key)


def restored(output: F.Column, form: F.Column) -> F.Column:
    """The original text, from an output and its form."""
    part = lambda i: F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), F.lit(i))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def fill_in_middle_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of the output and of the text restored from it."""
    cut = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
