"""Order-independent document fingerprints: sums of wide vectors hashed from paragraphs.

Each paragraph (a line, or a sentence of it) is hashed to a vector. A document's fingerprint
is the sum of its paragraphs' vectors, each lane modulo a power of two. So equal multisets of
paragraphs have equal fingerprints in any order, and a paragraph can be added or taken away
without reading the rest of the document.

A vector has two dense lanes, which decide equality, and LEVELS * CELLS sparse ones, of which
a paragraph fills one: a level k with probability 2**-(k+1), and a cell in it. The number of
differing sparse lanes estimates how many paragraphs two documents do not share. There are so
many levels that the last one stays sparse for the longest text a column can hold (2 GB).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_END = r"\n|(?<=[.!?])\x20"
WHOLE_BITS = 31
LEVELS, CELLS, CELL_BITS = 26, 16, 15
CROWDED = 12  # differing cells from which a level says too little


def _low(x: Column, bits: int) -> Column:
    return x.bitwiseAND(F.lit((1 << bits) - 1))


def _sum(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + of(x))


def _let(value: Column, body) -> Column:
    """`body(value)` with the value computed once a row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _code(h: Column) -> Column:
    """A paragraph's sparse lane and value: level, cell (4 bits), value (CELL_BITS)."""
    low = _low(h, LEVELS - 1).bitwiseOR(F.lit(1 << (LEVELS - 1)))
    level = F.bit_count(low.bitwiseAND(-low) - 1).cast("bigint")
    return F.shiftleft(level, CELL_BITS + 4) + _low(F.shiftright(h, LEVELS - 1), CELL_BITS + 4)


def _cells(codes: Column) -> Column:
    none = F.array_repeat(F.lit(0).cast("bigint"), CELLS)

    def of_level(level: Column) -> Column:
        own = F.filter(codes, lambda c: F.shiftright(c, CELL_BITS + 4) == level)
        value = lambda cell: lambda c: F.when(_low(F.shiftright(c, CELL_BITS), 4) == cell, _low(c, CELL_BITS)).otherwise(0)
        filled = lambda kept: F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda cell: _low(_sum(kept, value(cell)), CELL_BITS))
        return _let(own, lambda kept: F.when(F.size(kept) == 0, none).otherwise(filled(kept)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), of_level))


def fingerprint_of(paragraphs: Column) -> Column:
    """Fingerprint of an array of paragraphs: struct(n, whole, cells). Null gives null."""

    def of_hashes(h: Column) -> Column:
        dense = [_low(_sum(h, lambda x, s=s: _low(F.shiftrightunsigned(x, s), WHOLE_BITS)), WHOLE_BITS) for s in (0, 33)]
        return F.struct(
            F.size(h).alias("n"),
            F.array(*dense).cast("array<int>").alias("whole"),
            _let(F.transform(h, _code), _cells).cast("array<smallint>").alias("cells"),
        )

    return _let(F.transform(paragraphs, lambda p: F.xxhash64(p)), of_hashes)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; a null text counts as empty."""
    return fingerprint_of(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END, -1))


def _combined(a: Column, b: Column, sign: int) -> Column:
    lanes = lambda name, bits: F.zip_with(a[name], b[name], lambda x, y: _low(x.cast("bigint") + sign * y.cast("bigint"), bits))
    return F.struct(
        (a["n"] + sign * b["n"]).alias("n"),
        lanes("whole", WHOLE_BITS).cast("array<int>").alias("whole"),
        lanes("cells", CELL_BITS).cast("array<smallint>").alias("cells"),
    )


def with_paragraphs(a: Column, b: Column) -> Column:
    """Fingerprint of a document after the paragraphs behind `b` were added."""
    return _combined(a, b, 1)


def without_paragraphs(a: Column, b: Column) -> Column:
    """Fingerprint of a document after the paragraphs behind `b`, all in it, were deleted."""
    return _combined(a, b, -1)


def _unshared(differs) -> Column:
    """Estimated number of distinct paragraphs behind the cells for which `differs(i)` holds.

    Levels with too many such cells are skipped, and the sparser ones stand for them.
    """
    guesses = F.array(*[F.lit(-CELLS * math.log(1 - min(d, CELLS - 0.5) / CELLS)) for d in range(CELLS + 1)])
    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    cells = F.sequence(F.lit(1), F.lit(CELLS))
    counts = F.transform(levels, lambda level: F.size(F.filter(cells, lambda i: differs(level * CELLS + i))))

    def total(d: Column, since: Column) -> Column:
        guess = lambda level: F.element_at(guesses, F.element_at(d, level + 1) + 1)
        return F.aggregate(levels, F.lit(0.0), lambda s, level: s + F.when(level >= since, guess(level)).otherwise(0.0))

    def of(d: Column) -> Column:
        first = F.array_max(F.transform(levels, lambda level: F.when(F.element_at(d, level + 1) >= CROWDED, level + 1).otherwise(0)))
        first = F.least(first, F.lit(LEVELS - 1))
        return _let(first, lambda k: F.greatest(F.pow(F.lit(2.0), k) * total(d, k), total(d, F.lit(0))))

    return _let(counts, of)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of distinct paragraphs that two documents have in common, 0 to 1.

    Documents with equal fingerprints have likeness 1. The error is typically 0.1 for unrelated
    or half equal documents and less for more alike ones, however long they are.
    """
    at = lambda x, i: F.element_at(x["cells"], i)
    apart = _unshared(lambda i: at(a, i) != at(b, i))
    both = _unshared(lambda i: at(a, i) != 0) + _unshared(lambda i: at(b, i) != 0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - F.try_divide(apart, both)))


def as_text(fp: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits, equal only for equal fingerprints."""
    digits = lambda values, width: F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v.cast("bigint")), width, "0")), "")
    return F.lower(F.concat(F.lpad(F.hex(fp["n"].cast("bigint")), 8, "0"), digits(fp["whole"], 8), digits(fp["cells"], 4)))
