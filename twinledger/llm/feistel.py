"""A keyed permutation of mixed-radix numbers, as a Feistel network of built-in functions."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from twinledger.llm.matches import let

_ROUNDS = 10


class FeistelCipher:
    """Permutes arrays in which the symbol at each position stays below that position's radix.

    The even and the odd positions are the two halves. Each pass adds to one half, modulo its
    radices, a SHA-256 of the key and the other half, and subtracting in reverse order undoes it.
    This needs no cycle walking, as the domain is exactly the product of the radices.

    A key derived from the secret is part of the query plan, so guard plans and event logs as well
    as the secret.
    """

    def __init__(self, secret: str, *, inverse: bool = False) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(self, symbols: Column, radices: Column, domain: str) -> Column:
        """The image of ``symbols``; each domain and list of radices has its own permutation."""

        def with_radices(radix: Column) -> Column:
            def one_pass(state: Column, number: Column) -> Column:
                fixed = F.filter(state, lambda _, at: (at + number) % 2 == 1)
                parts = (part.cast("string") for part in (radix, number, fixed))
                seed = sha2(concat_ws("|", lit(f"{self._key}|{domain}"), *parts), 256)

                def shift_half(digest: Column) -> Column:
                    def shifted(symbol: Column, at: Column) -> Column:
                        moved = pmod(
                            symbol + self._direction * _pseudorandom_bits(digest, at),
                            radix[at],
                        )
                        return when(
                            (at + number) % 2 == 0, moved.cast("int")
                        ).otherwise(symbol)

                    return transform(state, shifted)

                return let(seed, shift_half)

            numbers = lit(list(range(_ROUNDS))[:: self._direction])
            return aggregate(numbers, symbols.cast("array<int>"), one_pass)

        return let(radices, with_radices)


def _pseudorandom_bits(seed: Column, position: Column) -> Column:
    """Sixty pseudo-random bits, so that the bias of taking them modulo a radix is negligible."""
    digest = sha2(concat(seed, position.cast("string")), 256)
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint")
