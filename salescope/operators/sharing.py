"""Pseudonyms for people, deals and calls, so that exports can leave the company.

A pseudonym depends on the value, its field and a secret alone. Both tables
therefore fit together without a list of names, and no row is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ["manager", "contact"]
NUMBERS = ["deal_id", "call_id"]
# Numbers are made of two halves of this many bits; pseudonyms lie above all of them.
HALF_BITS = 31
FIRST_PSEUDONYM = 1 << 2 * HALF_BITS


def keyed_hash(value: Column, field: str, secret: str) -> Column:
    return F.sha2(F.concat_ws("\u0000", F.lit(secret), F.lit(field), value.cast("string")), 256)


def name_pseudonym(field: str, secret: str) -> Column:
    """The field's name and 32 hexadecimal digits."""
    name = F.col(field)
    return F.when(name.isNotNull(), F.concat(F.lit(f"{field} "), F.substring(keyed_hash(name, field, secret), 1, 32)))


def number_pseudonym(field: str, secret: str, rounds: int = 4) -> Column:
    """Another number for each, from ``FIRST_PSEUDONYM`` on.

    Each round mixes one half with a keyed hash of the other, which can be
    undone with the secret, so different numbers stay different. A number that
    is negative or as large as a pseudonym raises an error.
    """
    number, half = F.col(field), F.lit((1 << HALF_BITS) - 1)
    left, right = F.shiftright(number, HALF_BITS), number.bitwiseAND(half)
    for turn in range(rounds):
        mixed = F.conv(F.substring(keyed_hash(right, f"{field} {turn}", secret), 1, 8), 16, 10).cast("long")
        left, right = right, left.bitwiseXOR(mixed.bitwiseAND(half))
    other = F.lit(FIRST_PSEUDONYM) + F.shiftleft(left, HALF_BITS) + right
    wrong = F.raise_error(F.concat(F.lit(f"{field} has no pseudonym: "), number.cast("string"))).cast("long")
    return F.when(number.between(0, FIRST_PSEUDONYM - 1), other).when(number.isNotNull(), wrong)


def without_names(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with pseudonyms for managers, contacts, deals and calls; NULL stays NULL."""
    return table.withColumns(
        {name: name_pseudonym(name, secret) for name in NAMES if name in table.columns}
        | {name: number_pseudonym(name, secret) for name in NUMBERS if name in table.columns})
