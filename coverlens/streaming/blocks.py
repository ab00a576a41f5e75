"""Streaming state that holds one version of each mark, many marks to an entry."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

# The held versions of a block, one row of whole numbers after the other.
HELD = "versions binary"


def with_held(arrived: Iterator[pd.DataFrame], state: GroupState, fields: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The versions that a block's state holds and those that arrived, and which rows are held ones."""
    new = np.concatenate([np.column_stack([part[c].to_numpy("int64") for c in fields]) for part in arrived])
    old = np.frombuffer(state.get[0] if state.exists else b"", "int64").reshape(-1, len(fields))
    return np.arange(len(old) + len(new)) < len(old), np.concatenate([old, new])
