"""Windows of prices for many companies at once.

A company's prices are too few to fill a NumPy call, so those of many companies lie
in one array, with gaps between them that keep each window within its company.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Windows formed at once, which bounds the memory that they take.
BLOCK = 8192


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """For all values of ``lists`` the number of the list that each came from, and the values themselves."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(counts)), counts), lists.flatten()


def spread_groups(values: np.ndarray, groups: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """``values`` with ``gap`` times NaN around each group, and the place of each value.

    ``groups`` numbers the groups from 0 in ascending order.
    """
    places = np.arange(len(values)) + gap * (groups + 1)
    spaced = np.full(len(values) + gap * (groups.max(initial=-1) + 2), np.nan)
    spaced[places] = values
    return spaced, places


def windows(values: np.ndarray, places: np.ndarray, before: int, after: int = 0) -> np.ndarray:
    """For each of ``places`` a row of the value there, the ``before`` ones before it and the ``after`` ones after it."""
    return values[places[:, None] + np.arange(-before, after + 1)]
