"""Synthetic item attributes for shops without a catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of the synthetic values.
PRICE_DOLLARS = (10, 500)
MARGIN_PERCENT = (10, 40)
CATEGORIES = (0, 49)


def hashed_attributes(itemid: Column) -> dict[str, Column]:
    """Derive synthetic ``price``, ``margin`` and ``category_id`` columns from the item ID.

    Each uses a separate 32-bit word of the MD5 digest of the ID's decimal string, so the
    values are deterministic across runs and machines.
    """
    digest = F.md5(itemid.cast("string"))

    def hash_to_range(word_idx: int, min_value: int, max_value: int) -> Column:
        hash_value = F.conv(digest.substr(8 * word_idx + 1, 8), 16, 10).cast("long")
        return min_value + hash_value % (max_value - min_value + 1)

    price = hash_to_range(0, *PRICE_DOLLARS)
    return {
        "price": price,
        "margin": price * hash_to_range(1, *MARGIN_PERCENT) / 100,
        "category_id": hash_to_range(2, *CATEGORIES),
    }
