"""Hashed character n-grams of a text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

STEP = np.uint32(0x01000193)
MIX = np.uint32(0x9E3779B1)


def hashed_ngrams(text: str, orders: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each order, the bucket (0 to 2**bits - 1) of every n-gram of the whole text.

    Letters are lower-cased, white space counts as one blank each, and a blank
    stands before and after the text, so n-grams also mark word ends. A text
    shorter than an order has none of that order.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 33, np.uint32(32), codes)
    grams = codes
    for order in range(1, max(orders) + 1):
        if order > 1:
            grams = grams[:-1] * STEP + codes[order - 1:]
        if not len(grams):
            return
        if order in orders:
            mixed = (grams ^ (grams >> np.uint32(15))) * MIX
            yield (mixed ^ (mixed >> np.uint32(13))) * MIX >> np.uint32(32 - bits)
