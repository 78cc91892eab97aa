"""Words of whole texts in bulk, for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir

#: Every byte below 0x80 that is no ASCII letter or digit becomes a space; A-Z become a-z.
LETTERS_AND_DIGITS = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Compute the frame once and keep it in the shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def text_udf(function: Callable, schema: str) -> Callable:
    """A pandas UDF over whole texts. Holds the session's Arrow batches to 2 MB: a number of rows would not bound them."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return F.pandas_udf(function, schema)


def text_blocks(texts: Sequence[str | None], limit: int = 4_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``limit`` characters; null becomes empty.

    A block holds at least one whole text, so memory follows the longest text
    and not the number of rows in an Arrow batch.
    """
    block, size = [], 0
    for text in texts:
        text = text or ""
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def coded_words(split: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct words of many texts.

    Returns the word number at each position of all texts in a row, the
    distinct words, and the number of words of each text.
    """
    split = list(split)
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.fromiter(chain.from_iterable(split), object, int(lengths.sum()))
    codes, words = pd.factorize(flat)
    return codes, words, lengths
