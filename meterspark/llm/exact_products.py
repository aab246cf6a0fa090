"""Exact integer matrix multiplication at floating-point speed.

Doubles add integers exactly as long as every sum stays below 2 ** 53. The inputs are therefore split into
limbs small enough to stay under that limit, each pair of limbs is multiplied with BLAS, and the partial
products are shifted and summed as integers.
"""

import math

import numpy as np

_EXACT_BITS = 53


def split_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split integers into base ``2 ** limb_bits`` limbs, least significant first, each with the original sign."""
    magnitudes = np.abs(values)
    signs = np.sign(values)
    n_limbs = math.ceil(int(magnitudes.max(initial=1)).bit_length() / limb_bits)
    return [
        (signs * (magnitudes >> limb_bits * index & 2**limb_bits - 1)).astype(np.int64)
        for index in range(n_limbs)
    ]


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of each row of ``left`` with each row of ``right``.

    Both inputs must hold either 64-bit integers, in which case the results must also fit in 64 bits, or
    arbitrary-precision Python integers.
    """
    limb_bits = (_EXACT_BITS - (left.shape[1] - 1).bit_length()) // 2
    right_limbs = [limb.T.astype(np.float64) for limb in split_limbs(right, limb_bits)]
    products = np.zeros((len(left), len(right)), left.dtype)
    for left_index, left_limb in enumerate(split_limbs(left, limb_bits)):
        for right_index, right_limb in enumerate(right_limbs):
            partial = (left_limb.astype(np.float64) @ right_limb).astype(np.int64)
            products += partial.astype(left.dtype, copy=False) << limb_bits * (
                left_index + right_index
            )
    return products


def nearest_rows(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and the squared distance to it. Ties go to the first entry."""
    relative_distances = (entries * entries).sum(axis=1) - 2 * exact_dot_products(
        points, entries
    )
    nearest = relative_distances.argmin(axis=1)
    return nearest, relative_distances[np.arange(len(points)), nearest] + (
        points * points
    ).sum(axis=1)
