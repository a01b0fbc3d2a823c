"""Bit signatures of term sets, with one hashed bit per term (Faloutsos and Christodoulakis, 1984).

As with a Bloom filter, false positives are possible but false negatives are not. A search can
therefore prune a book before fetching its other postings without losing any hits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
)

_N_LONGS = 4


def term_bit() -> Column:
    """Hash the ``term`` column to a bit index in the signature."""
    return pmod(F.hash("term"), lit(64 * _N_LONGS))


def signature_over_group(*partition_cols: str) -> Column:
    """Compute the signature of all terms in each window partition."""
    word_index = shiftright(term_bit(), 6)
    mask = _bit_mask(term_bit())
    words = (bit_or(when(word_index == n, mask).otherwise(0)) for n in range(_N_LONGS))
    return array(*(word.over(Window.partitionBy(*partition_cols)) for word in words))


def might_contain(signature: Column, bit_index: Column) -> Column:
    """Check whether a ``term_bit`` is set. False means the term is definitely absent."""
    return signature[shiftright(bit_index, 6)].bitwiseAND(_bit_mask(bit_index)) != 0


def might_contain_all(signature: Column, required: Column) -> Column:
    """Check whether all bits of ``required`` are set. False means at least one term is absent."""
    return reduce(
        and_,
        (signature[n].bitwiseAND(required[n]) == required[n] for n in range(_N_LONGS)),
    )


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63))
