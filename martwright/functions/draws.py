"""Seeded random values derived from a row's key, independent of its partition or task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    from_json,
    lit,
    lpad,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

from martwright.schemas import INT, LONG, MONEY, TEXT

_FEISTEL_HALF_MODULUS = 10**8


class UniformSampler:
    """Deterministic uniform sampler keyed by ``key_columns``; different salts are independent."""

    def __init__(self, seed: int, *key_columns: Column | str):
        self._inputs = (lit(seed).cast(LONG), *key_columns)

    def integer(self, salt: str, low: int, high: int | Column) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return pmod(xxhash64(lit(salt), *self._inputs), high - low + 1) + low

    def chance(self, salt: str, probability: float) -> Column:
        return self.integer(salt, 0, 10**9 - 1) < int(probability * 10**9)

    def money(self, salt: str, low: int, high: int) -> Column:
        """Sample an amount with cent precision from ``low`` to ``high``, inclusive."""
        return (
            self.integer(salt, low * 100, high * 100).cast("decimal(18,0)") / 100
        ).cast(MONEY)

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Sample one of the options; an option listed twice is twice as likely."""
        options_array = from_json(lit(json.dumps(list(options))), "array<string>")
        return options_array[self.integer(salt, 0, len(options) - 1).cast(INT)]

    def uuid(self, salt: str) -> Column:
        """Generate a string formatted as a version 4 UUID."""
        digest = md5(concat_ws(":", lit(salt), *self._inputs))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )

    def ip_address(self, salt: str) -> Column:
        first_octet = self.integer(f"{salt}.0", 1, 223)
        return concat_ws(
            ".", first_octet, *(self.integer(f"{salt}.{n}", 0, 255) for n in (1, 2, 3))
        )


def permute_serial(seed: int, serial: Column) -> Column:
    """Map each serial below 10**16 to a unique pseudorandom 16-digit string.

    Uses a Feistel network over the number's two halves, which is a bijection for any hash function.
    """
    left = call_function("div", serial, lit(_FEISTEL_HALF_MODULUS))
    right = serial % _FEISTEL_HALF_MODULUS
    for round_num in range(3):
        mask = UniformSampler(seed, right).integer(
            f"digits.{round_num}", 0, _FEISTEL_HALF_MODULUS - 1
        )
        left, right = right, (left + mask) % _FEISTEL_HALF_MODULUS
    return lpad((left * _FEISTEL_HALF_MODULUS + right).cast(TEXT), 16, "0")
