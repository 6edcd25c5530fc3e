"""Whole groups from a stream of batches that is sorted by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut a sorted stream only between groups; at most one unfinished group is held back."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        keys = batch[key].to_numpy()
        other = np.flatnonzero(keys != keys[-1]) if len(keys) else keys
        cut = other[-1] + 1 if len(other) else 0
        if cut:
            yield batch.iloc[:cut]
        held = batch.iloc[cut:]
    if held is not None and len(held):
        yield held
