"""Document fingerprints that don't depend on the order of paragraphs.

Every paragraph, sentence by sentence, hashes to a wide vector, and a
document's fingerprint is the sum of these vectors modulo powers of two.
Adding or removing a passage therefore adds or subtracts its vector, without
the rest of the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where a text is cut: at line ends, and at white space after the end of a sentence.
CUTS = r"\n|(?<=[.!?])\s+"
#: The first number counts the sentences; the next ones sum a hash of each.
DENSE = 4
#: Then come two groups of numbers of which a sentence changes one: all sentences in the first, one in ``RARE`` in the second.
SPARSE, RARE = 128, 16
DENSE_MODULUS, SPARSE_MODULUS = 2**32, 2**16


def _modulus(position: Column) -> Column:
    return F.when(position <= DENSE, F.lit(DENSE_MODULUS)).otherwise(F.lit(SPARSE_MODULUS))


def _total(values: Column, modulus: int) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, v: F.pmod(a + v, F.lit(modulus)))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _sparse(hashes: Column) -> Column:
    """Sums of short hashes, dealt over ``SPARSE`` numbers by other bits of the hash."""
    return F.transform(F.sequence(F.lit(0), F.lit(SPARSE - 1)), lambda lane: _total(
        F.transform(F.filter(hashes, lambda h: F.pmod(h, F.lit(SPARSE)) == lane),
                    lambda h: F.pmod(F.shiftright(h, 16), F.lit(SPARSE_MODULUS - 1)) + 1), SPARSE_MODULUS))


def _dense(hashes: Column, lane: int) -> Column:
    return _total(F.transform(hashes, lambda h: F.pmod(F.xxhash64(h, F.lit(lane)), F.lit(DENSE_MODULUS))), DENSE_MODULUS)


def _vector(hashes: Column) -> Column:
    dense = [_dense(hashes, lane) for lane in range(DENSE)]
    rare = F.filter(hashes, lambda h: F.pmod(F.shiftright(h, 40), F.lit(RARE)) == 0)
    return F.concat(F.array(F.size(hashes).cast("long"), *dense), _sparse(hashes), _with(rare, _sparse))


def multiset_vector(text: Column) -> Column:
    """Fingerprint of a text as an array of numbers; a null text counts as an empty one."""
    return _with(F.transform(F.split(F.coalesce(text, F.lit("")), CUTS), lambda part: F.xxhash64(part)), _vector)


def add_vectors(a: Column, b: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return F.transform(F.zip_with(a, b, lambda x, y: x + y), lambda v, i: F.pmod(v, _modulus(i)))


def subtract_vectors(a: Column, b: Column) -> Column:
    """Fingerprint of what remains of ``a`` without the paragraphs of ``b``."""
    return F.transform(F.zip_with(a, b, lambda x, y: x - y), lambda v, i: F.pmod(v, _modulus(i)))


def vector_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(vector, lambda v, i: F.lpad(F.hex(v), F.when(i <= DENSE, 8).otherwise(4), F.lit("0"))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences that two fingerprints have in common, from 0 to 1; 1 if they are equal.

    The more sentences differ, the fewer of the sparse numbers agree.  Where
    almost none of the first group does, the second tells.
    """
    def agree(group: int) -> Column:
        first = DENSE + 2 + group * SPARSE
        return F.size(F.filter(F.zip_with(F.slice(a, first, SPARSE), F.slice(b, first, SPARSE), lambda x, y: x == y), lambda same: same))

    def differing(agreeing: Column) -> Column:
        return F.log(agreeing / SPARSE) / math.log(1 - 1 / SPARSE)

    number = F.when(agree(0) >= 4, differing(agree(0))).when(agree(1) > 0, RARE * differing(agree(1)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(F.greatest(F.lit(0.0), 1 - number / (a[0] + b[0])), F.lit(0.0)))
