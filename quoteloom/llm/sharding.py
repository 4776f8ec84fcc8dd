"""A reproducible shuffle into shards: a Feistel permutation of global row numbers.

Rows are numbered 0 to n-1 in an order that depends on their content only. The
permutation works on pairs (left, right) of a grid with at least n cells; a
number that leaves the range is permuted again until it is back (cycle
walking). The permuted number gives shard and slot, so both can be computed
for any row number without the table, and back.

Null texts count as empty. Repeated rows get numbers of their own. An empty
table gives an empty result.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm import ordering

ROUNDS = 4
SPARK_HASH_SEED = 42


def _hash(key: int, value: int) -> int:
    """``xxhash64(key, value)`` as Spark computes it for two longs."""
    h = SPARK_HASH_SEED
    for x in (key, value):
        h = xxhash.xxh64_intdigest(struct.pack("<q", x), h)
    return h - (1 << 64) if h >> 63 else h


@dataclass(frozen=True)
class Permutation:
    """A fixed permutation of ``0 .. n-1`` for a seed, as a column and as plain numbers."""

    n: int
    seed: int = 0

    @property
    def left(self) -> int:
        return max(1, math.isqrt(max(self.n - 1, 0)) + 1)

    @property
    def right(self) -> int:
        return max(1, -(-self.n // self.left))

    def _once(self, x: int) -> int:
        a, b = divmod(x, self.right)
        for i in range(ROUNDS):
            if i % 2:
                b = (b + _hash(self.seed * ROUNDS + i, a)) % self.right
            else:
                a = (a + _hash(self.seed * ROUNDS + i, b)) % self.left
        return a * self.right + b

    def __call__(self, x: int) -> int:
        while (x := self._once(x)) >= self.n:
            pass
        return x

    def longest_walk(self) -> int:
        """The most steps that any number needs, found from the cells beyond n (fewer than the grid's side)."""
        most = 1
        for first in range(self.n, self.left * self.right):
            steps, x = 2, self._once(first)
            while x >= self.n and x != first:  # some cycles stay beyond n, where no row starts
                steps, x = steps + 1, self._once(x)
            if x < self.n:
                most = max(most, steps)
        return most

    def apply(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with the numbers in ``column`` permuted, by built-in expressions."""
        out = rows.withColumn("_todo", F.lit(True))
        for _ in range(self.longest_walk()):
            out = out.withColumns({"_a": F.floor(F.col(column) / self.right).cast("long"),
                                   "_b": F.pmod(column, F.lit(self.right))})
            for i in range(ROUNDS):
                moved, by, side = ("_b", "_a", self.right) if i % 2 else ("_a", "_b", self.left)
                key = F.lit(self.seed * ROUNDS + i).cast("long")
                # The hash is reduced first: the sum stays far from the limits of a long.
                out = out.withColumn(moved, F.pmod(F.col(moved) + F.xxhash64(key, by) % side, F.lit(side)))
            out = out.withColumn(column, F.when(F.col("_todo"), F.col("_a") * self.right + F.col("_b"))
                                 .otherwise(F.col(column))).withColumn("_todo", F.col(column) >= self.n)
        return out.drop("_a", "_b", "_todo")


def row_numbers(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number the rows from 0 in an order that depends on the columns ``order`` only."""
    ordered = ordering.hashed_order(rows, *order)
    offsets = ordering.bucket_offsets(ordered, F.lit(1), [])
    return ordering.running_total(ordered, F.lit(1), offsets, [], order, name)


def assign_shards(rows: DataFrame, n_shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Columns of these names are replaced. Shard sizes differ by one row at most. ``rows`` is read twice, so give a stored table.
    """
    n = rows.count()
    numbered = row_numbers(rows, order, "_place")
    return (Permutation(n, seed).apply(numbered, "_place")
            .withColumn("shard", F.pmod("_place", F.lit(n_shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long")).drop("_place"))


def locate(row_number: int, n_rows: int, n_shards: int, seed: int = 0) -> tuple[int, int]:
    """Shard and slot of a row number, without the table."""
    slot, shard = divmod(Permutation(n_rows, seed)(row_number), n_shards)
    return shard, slot


def lay_out(rows: DataFrame) -> DataFrame:
    """Order sharded rows as they are to be written: by shard, then slot."""
    return rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
