"""Aliquot hashes: CRC-32 in hex and Hashids, as pure column expressions.

Hashids with the default alphabet and empty salt encodes one number as a
"lottery" character followed by the number in base 44, written with one of
44 fixed digit alphabets chosen by the lottery. The 44 alphabets are
constants (``vocab.HASHIDS_DIGIT_TABLES``), so both directions are plain
array/string expressions evaluated by the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from biocatalog.vocab import HASHIDS_ALPHABET, HASHIDS_DIGIT_TABLES

_BASE = len(HASHIDS_ALPHABET)
_MAX_LONG = (1 << 63) - 1
# Powers of the base that fit in a signed 64-bit integer.
_POWERS: list[int] = []
_p = 1
while _p <= _MAX_LONG:
    _POWERS.append(_p)
    _p *= _BASE


def crc32_hex(text: Column) -> Column:
    """CRC-32 (IEEE) of the UTF-8 text in lower-case hex, without leading zeros."""
    return F.lower(F.hex(F.crc32(text.cast("binary"))))


def crc32_hex_padded(text: Column) -> Column:
    """CRC-32 of the text in lower-case hex, left-padded with zeros to 8 digits."""
    return F.lpad(crc32_hex(text), 8, "0")


def cpt_number(name: Column) -> Column:
    """Number of a `CPT` aliquot name: the rest after `CPT`, without its first
    `_`, read as a decimal. Null when the rest is not all digits or overflows."""
    rest = F.regexp_replace(F.substring(name, 4, 1 << 30), "^([^_]*)_", "$1")
    return F.when(rest.rlike("^[0-9]+$"), rest.try_cast("bigint"))


def _digit_tables() -> Column:
    return F.array(*[F.lit(t) for t in HASHIDS_DIGIT_TABLES])


def hashids_encode(n: Column) -> Column:
    """Hashids encoding of a non-negative bigint (default alphabet, empty salt)."""
    powers = F.array(*[F.lit(p).cast("bigint") for p in _POWERS])
    n_powers = len(_POWERS)
    k = ((n % 100) % _BASE).cast("int")
    table = F.try_element_at(_digit_tables(), k + 1)
    n_digits = F.greatest(F.lit(1), F.size(F.filter(powers, lambda p: p <= n)))
    positions = F.sequence(n_digits - 1, F.lit(0), F.lit(-1))

    def digit_char(i: Column) -> Column:
        # digit_i * 44^i = (n mod 44^(i+1)) - (n mod 44^i); exact in double
        # because 44^i = 4^i * 11^i and digit * 11^i < 2^53.
        upper = F.when(i + 1 < n_powers, n % F.try_element_at(powers, F.least(i + 2, F.lit(n_powers)))).otherwise(n)
        lower = n % F.try_element_at(powers, i + 1)
        digit = ((upper - lower) / F.try_element_at(powers, i + 1)).cast("int")
        return F.substr(table, digit + 1, F.lit(1))

    chars = F.transform(positions, digit_char)
    return F.when(n.isNull() | (n < 0), F.lit(None).cast("string")).otherwise(
        F.concat(F.substr(F.lit(HASHIDS_ALPHABET), k + 1, F.lit(1)), F.array_join(chars, ""))
    )


def hashids_decode(code: Column) -> Column:
    """Inverse of :func:`hashids_encode`; null when the text is not a valid code."""
    lottery_pos = F.instr(F.lit(HASHIDS_ALPHABET), F.substring(code, 1, 1))
    table = F.try_element_at(_digit_tables(), F.when(lottery_pos > 0, lottery_pos))
    body = F.substring(code, 2, 1 << 30)
    chars = F.split(body, "")
    valid = (lottery_pos > 0) & (F.length(body) > 0) & F.forall(chars, lambda ch: F.instr(table, ch) > 0)
    value = F.aggregate(
        chars,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, ch: (acc * _BASE + (F.instr(table, ch) - 1)).cast("decimal(38,0)"),
    )
    number = F.when(valid & (value <= F.lit(_MAX_LONG).cast("decimal(38,0)")), value).cast("bigint")
    # A code decodes only if encoding the number gives the code back.
    return F.when(hashids_encode(number) == code, number)
