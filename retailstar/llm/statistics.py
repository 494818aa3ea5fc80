"""Counts over whole texts that quality models read: repetition, symbols, case, lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retailstar.llm.words import Slice, mix, slices, words

#: Of every text: the counts that :func:`text_statistics` returns, all long.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_lines", "n_upper", "n_digits", "n_points")

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
POINTS = np.isin(np.arange(256), list(b"!?.,;:"))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def count_slice(part: Slice) -> np.ndarray:
    """The counts of a slice's texts, one row per text."""
    n, data = len(part), part.data

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[part.bounds])

    hashes, owner, first = words(part)
    text = mix(np.arange(1, n + 1, dtype=np.uint64))  # tells equal words of two texts apart

    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        three = mix(mix(hashes[:-2]) + hashes[1:-1]) ^ (hashes[2:] * np.uint64(3)) ^ text[owner[2:]]
        again = owner[:-2] == owner[2:]  # windows that run into the next text don't count
        again[again] = repeated(three[again])
        for shift in range(3):
            covered[shift:len(hashes) - 2 + shift] |= again
    in_order = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.ones(len(hashes), bool)
    new[1:] = in_order[1:] != in_order[:-1]
    distinct = np.bincount((in_order[new] >> np.uint64(44)).astype(np.int64), minlength=n)

    visible = data > 0x20
    visible[(data < 9) | ((data > 13) & (data < 0x20))] = True  # other control characters are word characters
    starts, ends = part.spans(data != 0x0A)
    seen = np.concatenate([[0], np.cumsum(visible)])
    full = seen[ends] > seen[starts]
    lines = part.hashes(starts[full], ends[full])
    of_line = part.owners(starts[full])[0]
    _, firsts = np.unique(lines ^ text[of_line], return_index=True)
    n_lines = np.bincount(of_line, minlength=n)

    return np.stack([
        np.diff(first), total(visible & ((data & 0xC0) != 0x80)), total(SYMBOLS[data]),
        n_lines - np.bincount(of_line[firsts], minlength=n),
        np.diff(np.concatenate([[0], np.cumsum(covered)])[first]),
        distinct, n_lines, total((data > 64) & (data < 91)), total((data > 47) & (data < 58)), total(POINTS[data]),
    ], axis=1)


def count_texts(texts: pa.Array) -> np.ndarray:
    """The counts of all texts of an Arrow array; a null text counts as empty."""
    found = [count_slice(part) for part in slices(texts)]
    return np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)


def count_columns(counts: np.ndarray) -> list[pa.Array]:
    """The counts as one Arrow array each."""
    return [pa.array(c.astype(np.int64)) for c in counts.T]


COUNTED = StructType([StructField(name, LongType()) for name in COUNTS])


@F.arrow_udf(COUNTED)
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The counts as a struct."""
    for texts in batches:
        yield pa.StructArray.from_arrays(count_columns(count_texts(texts)), names=list(COUNTS))


#: What quality models read, derived from the counts so that length alone decides little.
FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
            "distinct_share", "line_words", "upper_share", "digit_share", "point_share")


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios of the counts, one row per text; an empty text gives zeros."""
    c = counts.astype(np.float64)
    n, chars, lines = np.maximum(c[:, 0], 1), np.maximum(c[:, 1], 1), np.maximum(c[:, 6], 1)
    return np.stack([np.log1p(c[:, 0]), c[:, 1] / n, c[:, 2] / chars, c[:, 3] / lines, c[:, 4] / n,
                     c[:, 5] / n, np.log1p(c[:, 0] / lines), c[:, 7] / chars, c[:, 8] / chars, c[:, 9] / chars], axis=1)
