"""The one-hash visitor bitmap's position function.

A visitor's position is a polynomial hash over the decimal text of its id:
``h`` starts at 0 and for each character ``c`` becomes ``h * seed + code(c)``,
kept modulo the bitmap size. With the defaults (seed 61, 2^29 bits) user
543462 lands on bit 398203944. Taking the modulus at every step keeps the
value small, and for a power-of-two size it equals wrapping and masking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 29
DEFAULT_SEED = 61
# Size used when a non-positive size is asked for.
FALLBACK_BITS = 1 << 27


def bitmap_size(bits: int) -> int:
    if bits <= 0:
        return FALLBACK_BITS
    if bits & (bits - 1):
        raise ValueError(f"bitmap size must be a power of two, got {bits}")
    return bits


def visitor_offset(user_id: Column | str, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> Column:
    """Bit position of a visitor id in the bitmap, from 0 to ``bits - 1``."""
    size = bitmap_size(bits)
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    chars = F.split(c.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(seed) + F.ascii(ch).cast("long"), F.lit(size).cast("long")),
    )
