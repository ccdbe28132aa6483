"""Keyed pseudorandom permutations over integer ranges of any size."""

import hashlib
from collections.abc import Sequence
from math import isqrt, prod

_ROUNDS = 10


class FeistelCipher:
    """A Feistel network whose round function is keyed BLAKE2b.

    Each combination of ``tweak`` and domain size gives an independent permutation.
    """

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.blake2b(key).digest()

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Return the permuted value of ``value`` in ``range(domain_size)``.

        The network operates on the smallest square domain that contains the range. Out-of-range
        outputs are permuted again (cycle walking), which keeps the mapping bijective.
        """
        modulus = isqrt(domain_size - 1) + 1
        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                message = f"{tweak}/{domain_size}/{round_index}/{right}".encode()
                round_output = int.from_bytes(
                    hashlib.blake2b(message, key=self._key).digest()
                )
                left, right = right, (left + round_output) % modulus
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_digits(
        self, digits: Sequence[int], bases: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute the mixed-radix number given by ``digits`` and their ``bases``."""
        value = 0
        for digit, base in zip(digits, bases):
            value = value * base + digit
        value = self.permute(value, prod(bases), tweak)
        permuted_digits = []
        for base in reversed(bases):
            value, digit = divmod(value, base)
            permuted_digits.append(digit)
        return permuted_digits[::-1]
