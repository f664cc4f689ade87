"""Candidate pruning filters for Jaccard similarity joins. None of them produces false negatives.

The prefix, length and positional filters are from Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection" (2008). The parity filter is from Sandes, Teodoro and Melo, "Bitmap filter" (2020).
"""

from __future__ import annotations

from fractions import Fraction
from math import log

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column name -> (hash mask, minimum set size). Each bitmap covers the elements whose hash has all mask bits set.
# Together they split the elements across one, two or four 64-bit bitmaps, since larger sets need more bits.
PARITIES = {
    "parity_0": (0, 0),
    "parity_1": (64, 64),
    "parity_2": (128, 150),
    "parity_3": (192, 150),
}


class JaccardFilters:
    """Filters for a Jaccard threshold. All sets must use the same global element order, ideally rarest first."""

    def __init__(self, threshold: float):
        if not 0.01 <= threshold <= 1:
            raise ValueError("similarity must be 0.01 to 1")
        # Use an integer ratio so that rounding errors cannot drop pairs exactly at the threshold.
        self._shared, self._all = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self._band_ratio = 1.001 * max(self._all / self._shared, 1.1)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check exactly whether two sets of these sizes with `overlap` common elements meet the threshold."""
        return (
            _as_double(overlap) * (self._shared + self._all)
            >= (_as_double(size) + other_size) * self._shared
        )

    def band(self, size: Column) -> Column:
        """Return the size band. Bands are wide enough that matching sets fall in the same or adjacent bands."""
        return F.floor(F.log(F.greatest(size, F.lit(1))) / log(self._band_ratio))

    def partner_bands(self, size: Column) -> Column:
        """Return the bands that can contain a matching set of equal or greater size."""
        return F.sequence(
            self.band(size),
            self.band(F.floor(size.cast("bigint") * self._all / self._shared)),
        )

    def probe_prefix(self, size: Column) -> Column:
        """Return the prefix length that guarantees overlap with any matching set."""
        return (size - F.ceil(size.cast("bigint") * self._shared / self._all) + 1).cast(
            "int"
        )

    def index_prefix(self, size: Column, band: Column) -> Column:
        """Return the prefix length that guarantees overlap with any matching set in `band` of equal or greater size."""
        min_candidate_size = F.greatest(size, F.floor(F.pow(self._band_ratio, band)))
        min_overlap = F.ceil(
            (size + min_candidate_size) * self._shared / (self._shared + self._all)
        )
        return F.greatest(size - min_overlap + 1, F.lit(0)).cast("int")

    def parities(self, hashes: Column) -> list[Column]:
        """Build the PARITIES bitmap columns. Each element toggles the bit indexed by the low six bits of its hash."""

        def build_bitmap(mask: int) -> Column:
            def toggle_bit(bitmap: Column, element: Column) -> Column:
                toggled = bitmap.bitwiseXOR(
                    F.call_function(
                        "shiftleft", one, element.bitwiseAND(63).cast("int")
                    )
                )
                return (
                    F.when(element.bitwiseAND(mask) == mask, toggled).otherwise(bitmap)
                    if mask
                    else toggled
                )

            return F.aggregate(hashes, one - 1, toggle_bit)

        one = F.lit(1).cast("bigint")
        return [
            F.when(F.size(hashes) >= min_size, build_bitmap(mask))
            .otherwise(0)
            .alias(name)
            for name, (mask, min_size) in PARITIES.items()
        ]

    def might_match(self, left_alias: str, right_alias: str) -> Column:
        """Build a predicate that applies the length, positional and parity filters to a candidate pair.

        Each side needs `size`, the PARITIES columns and the zero-based `position` of a common element. For matching
        sets, the predicate holds at their first common element. Each element of the symmetric difference can make one
        parity bit differ. The whole-set bitmap is checked first because it prunes most pairs at the lowest cost.
        """
        sizes = _as_double(F.col(f"{left_alias}.size")), _as_double(
            F.col(f"{right_alias}.size")
        )
        total_size = sizes[0] + sizes[1]
        max_overlap = F.least(
            sizes[0] - F.col(f"{left_alias}.position"),
            sizes[1] - F.col(f"{right_alias}.position"),
        )
        xor_all, xor_low, xor_high, xor_both = (
            F.col(f"{left_alias}.{name}").bitwiseXOR(F.col(f"{right_alias}.{name}"))
            for name in PARITIES
        )
        xor_not_low = xor_all.bitwiseXOR(xor_low)
        xor_only_high = xor_high.bitwiseXOR(xor_both)
        xor_quarters = (
            xor_both,
            xor_low.bitwiseXOR(xor_both),
            xor_only_high,
            xor_not_low.bitwiseXOR(xor_only_high),
        )
        hamming_distance = (
            F.when(F.least(*sizes) < PARITIES["parity_1"][1], F.bit_count(xor_all))
            .when(
                F.least(*sizes) < PARITIES["parity_3"][1],
                F.bit_count(xor_low) + F.bit_count(xor_not_low),
            )
            .otherwise(sum(map(F.bit_count, xor_quarters)))
        )
        passes_prefilter = _as_double(F.bit_count(xor_all)) * (
            self._all + self._shared
        ) <= total_size * (self._all - self._shared)
        passes_length = self.suffices(F.least(*sizes), *sizes)
        passes_position = self.suffices(max_overlap, *sizes)
        return (
            passes_prefilter
            & passes_length
            & passes_position
            & self.suffices(F.floor((total_size - hamming_distance) * 0.5), *sizes)
        )


def _as_double(count: Column) -> Column:
    """Cast to double to skip Spark's overflow checks. All products here are below 2 ** 53, so they remain exact."""
    return count.cast("double")
