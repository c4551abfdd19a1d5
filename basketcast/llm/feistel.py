"""An alternating Feistel network, implemented as a column expression, for keyed permutation of mixed-radix numbers."""

import dataclasses
import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

from basketcast.llm.expressions import let

ROUNDS = 10


@dataclasses.dataclass(frozen=True)
class Feistel:
    """A family of permutations determined by ``key``. Set ``inverse`` to apply the inverse permutations."""

    key: str = dataclasses.field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column | str) -> Column:
        """Map ``digits`` to a digit array with the same ``radices``. Each ``tweak`` selects a separate permutation.

        Each round leaves one half of the digits unchanged and adds offsets derived from its SHA-256 hash to the other
        half, so the round is invertible for any radices.
        """
        rounds = list(range(ROUNDS))[:: -1 if self.inverse else 1]
        key_hash = lit(hashlib.sha256(self.key.encode()).hexdigest())

        def apply_rounds(domain: Column) -> Column:
            context = concat_ws(
                "|", key_hash, domain["tweak"], _join_numbers(domain["radices"])
            )
            return aggregate(
                lit(rounds),
                digits.cast("array<long>"),
                lambda state, round_idx: self._round(
                    state, round_idx, domain["radices"], context
                ),
            )

        return let(
            struct(radices.alias("radices"), lit(tweak).alias("tweak")), apply_rounds
        )

    def _round(
        self, digits: Column, round_idx: Column, radices: Column, context: Column
    ) -> Column:
        def in_active_half(position: Column) -> Column:
            return (2 * position < size(digits)) == (round_idx % 2 == 0)

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            offset = conv(
                substring(sha2(concat_ws("|", seed, position), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = pmod(
                digit - offset if self.inverse else digit + offset, radices[position]
            )
            return when(in_active_half(position), shifted).otherwise(digit)

        fixed_half = F.filter(digits, lambda _, position: ~in_active_half(position))
        seed = sha2(concat_ws("|", context, round_idx, _join_numbers(fixed_half)), 256)
        return let(
            seed,
            lambda seed: transform(
                digits, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )


def _join_numbers(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")
