"""Cut batches of rows into parts of bounded text, so that memory does not follow the batch."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: Characters of text that are worked on at a time; a longer text is a part of its own.
MOST_CHARS = 1_000_000


def parts(batches: Iterator[pd.DataFrame], column: str = "text", most: int = MOST_CHARS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in order, in parts whose texts hold about ``most`` characters."""
    for batch in batches:
        ends = batch[column].str.len().fillna(0).astype(int).cumsum() // most
        for _, part in batch.groupby(ends.to_numpy(), sort=False):
            yield part
