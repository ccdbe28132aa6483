"""Multi-hop shuffle routing for partitioning blocks of hashed entries into many hash ranges.

Partitioning a shard directly into a million ranges would produce single-entry blocks, and a hot
key present in every shard would reach one task once per shard. Each sender's fan-out is therefore
capped. When more ranges are needed, blocks go through relays first. Each relay handles one coarse
range for a subset of the senders, merges duplicate entries, and repartitions into finer ranges.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

FAN_OUT = 4096


@dataclass(frozen=True)
class Route:
    """The number of equal-width hash ranges at each hop. Each count divides the next."""

    hops: tuple[int, ...]

    @classmethod
    def to(cls, min_ranges: int, fan_out: int = FAN_OUT) -> "Route":
        """Build the shortest route to at least ``min_ranges`` ranges.

        Each sender emits at most ``fan_out`` blocks.
        """
        if fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")
        num_hops = next(n for n in count(1) if fan_out**n >= min_ranges)
        hop_fan_out = min(math.ceil(min_ranges ** (1 / num_hops)), fan_out)
        return cls(tuple(hop_fan_out**hop for hop in range(1, num_hops + 1)))

    @property
    def ranges(self) -> int:
        """The number of hash ranges at the next hop."""
        return self.hops[0]

    @property
    def onward(self) -> "Route | None":
        """The remaining route, or None if the next hop is the last."""
        return Route(self.hops[1:]) if self.hops[1:] else None

    def relay(self) -> Column:
        """Return a block's relay ID, derived from its ``range`` and ``sender``.

        Each relay receives about the same share of the data as one final-hop range.
        """
        relays_per_range = self.hops[-1] // self.ranges
        return col("range") * relays_per_range + pmod(
            xxhash64("sender"), lit(relays_per_range)
        )
