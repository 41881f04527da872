"""Whole texts in a session: its settings, and column expressions."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airshed.session import ship_package

#: Texts, or vectors, that Python workers receive at a time. By rows alone, a batch could
#: take any amount of memory.
BATCH_BYTES = "4m"

#: Values of an array that are added up together.
RUNNING_BLOCK = 256


def prepare(spark: SparkSession) -> None:
    """Lets Python workers run the corpus operators, in bounded memory."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, after which unused memory goes back to the system.
    Python workers outlive their tasks, and idle ones would hold on to it."""

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return run


def count_words(text: Column, gap: str) -> Column:
    """The number of words in ``text``, which are what the pattern ``gap``
    separates. A null has none. Splitting is several times faster than counting
    matches of a negated character class."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), gap, -1), "")).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated, and planned, once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, kind: str, add: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, of SQL type ``kind``, what it and all before it add up to.

    ``add`` is associative, and null if its first argument is. Blocks are added up on
    their own first, as appending to one long array would copy it every time.
    """

    def scan(part: Column) -> Column:
        more = lambda done, x: F.concat(done, F.array(F.coalesce(add(F.get(done, F.size(done) - 1), x), x)))
        return F.aggregate(part, F.array().cast(f"array<{kind}>"), more)

    def carry(blocks: Column) -> Column:
        sums = scan(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return let(sums, lambda s: F.flatten(F.transform(blocks, lambda b, i: let(F.get(s, i - 1), lambda before: F.transform(b, lambda x: F.coalesce(add(before, x), x))))))

    def split(v: Column) -> Column:
        begins = F.sequence(F.lit(0), F.greatest(F.size(v), F.lit(1)) - 1, F.lit(RUNNING_BLOCK))
        return let(F.transform(begins, lambda i: scan(F.slice(v, i + 1, F.lit(RUNNING_BLOCK)))), carry)

    return let(values, split)
