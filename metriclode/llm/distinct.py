"""Mergeable k-minimum-values (KMV) sketches for counting distinct hashes (Beyer et al., 2007).

A sketch is a plain set containing at least the k smallest 32-bit hashes added to it. Their density
gives a cardinality estimate that is independent of insertion and merge order.
"""

from __future__ import annotations

# Counts below this are exact. Larger ones have a standard error of 1.6%.
_SKETCH_SIZE = 4_096


def add(sketch: set[int], other: set[int]) -> None:
    """Merge ``other`` into ``sketch`` in place."""
    sketch |= other
    if len(sketch) > 2 * _SKETCH_SIZE:
        sketch.intersection_update(get_min_hashes(sketch))


def get_min_hashes(sketch: set[int]) -> list[int]:
    """Return the k smallest hashes, which determine the estimate, in ascending order."""
    return sorted(sketch)[:_SKETCH_SIZE]


def count(sketch: set[int]) -> int:
    """Estimate the number of distinct hashes added to the sketch."""
    if len(sketch) < _SKETCH_SIZE:
        return len(sketch)
    return max(((_SKETCH_SIZE - 1) << 32) // get_min_hashes(sketch)[-1], _SKETCH_SIZE)
