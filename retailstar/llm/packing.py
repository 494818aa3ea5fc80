"""Packing tokenised documents into training sequences of bounded length.

Documents are tokenised, longer ones cut, and the pieces counted by length. There
are at most ``capacity`` different lengths, so the packing itself is a small search
over counts: bin completion fills the sequence around the longest remaining piece
with undominated choices, prunes branches that already waste more than the best
packing known, and starts from the best-fit packing. Its result, a list of
fillings with their repetitions, then places every piece in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import positions, salts, stored, table
from retailstar.llm.tokens import default_vocabulary, shared_tokenizer

Filling = tuple[int, ...]  # the lengths of the pieces of one sequence


def cut_documents(docs: DataFrame, capacity: int, vocabulary: str, end: int = 2, key: str = "doc_id") -> DataFrame:
    """Rows (key, piece, start, length, ids): each document's tokens in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit token ids. A null or empty text is
    the end id alone. Longer documents give full pieces after a first one that
    holds the remainder. Repeated rows are cut once each.
    """
    kind = dict(docs.dtypes)[key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(vocabulary, end)
        for batch in batches:
            for first, ids, bounds in tokenizer.batch(batch.column(1)):
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                rest = (sizes - (pieces - 1) * capacity)[owner]
                start = np.where(piece == 0, 0, rest + (piece - 1) * capacity)
                length = np.where(piece == 0, rest, capacity)
                offsets = np.append(bounds[owner] + start, bounds[-1]).astype(np.int64) * 4
                blob = pa.Array.from_buffers(pa.large_binary(), len(owner), [
                    None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + first)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), blob], ["key", "piece", "start", "length", "ids"])

    return docs.select(key, "text").mapInArrow(
        run, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Best-fit decreasing over counts: each piece goes where the least room is left for it."""
    room: dict[int, Counter[Filling]] = {capacity: Counter()}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            fits = [r for r, group in room.items() if r >= size and group]
            if fits:
                r = min(fits)
                filling, n = next(iter(room[r].items()))
                room[r][filling] -= (many := min(n, left))
                room[r] += Counter()
                times = 1
            else:  # open sequences, each with as many pieces of this length as it holds
                r, filling, times = capacity, (), min(capacity // size, left)
                many = left // times
            room.setdefault(r - times * size, Counter())[filling + (size,) * times] += many
            left -= many * times
    return sum(room.values(), Counter())


def fewest(counts: dict[int, int], capacity: int) -> int:
    """A lower bound of the number of sequences: by total length, and by pieces that can't share one."""
    best = -(-sum(s * n for s, n in counts.items()) // capacity)
    for small in {0, *(s for s in counts if 2 * s <= capacity)}:
        large = sum(n for s, n in counts.items() if s > capacity - small)
        middle = [(s, n) for s, n in counts.items() if capacity < 2 * s <= 2 * (capacity - small)]
        halves = sum(n for _, n in middle)
        spare = halves * capacity - sum(s * n for s, n in middle)
        rest = sum(s * n for s, n in counts.items() if small <= s and 2 * s <= capacity)
        best = max(best, large + halves + max(0, -(-(rest - spare) // capacity)))
    return best


def dominated(filling: Filling, waste: int, counts: dict[int, int]) -> bool:
    """Whether a piece left out could take the place of smaller ones: what they leave over packs no worse."""
    sums, used = 1, Counter(filling)
    for size in filling:
        sums |= sums << size
    for size, n in counts.items():
        if n > used[size]:
            near = sums >> max(0, size - waste) & ((1 << min(size, waste) + 1) - 1)
            if used[size]:
                near &= ~(1 << min(size, waste))  # a piece doesn't replace its equal
            if size <= waste or near:
                return True
    return False


def completions(counts: dict[int, int], room: int, most_waste: int) -> Iterator[Filling]:
    """All undominated ways to fill ``room`` with up to ``most_waste`` left over, least waste and largest pieces first."""
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    whole = (1 << room + 1) - 1
    reached = [1]  # bit n: some of the sizes from here on add up to n
    for size in reversed(sizes):
        sums, left, step = reached[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            sums |= sums << step * size & whole
            left -= step
            step *= 2
        reached.append(sums)
    reached.reverse()

    def fill(i: int, left: int) -> Iterator[Filling]:
        if not left:
            yield ()
            return
        while i < len(sizes) and reached[i] >> left & 1:
            size = sizes[i]
            i += 1
            for n in range(min(counts[size], left // size), 0, -1):
                if reached[i] >> left - n * size & 1:
                    for rest in fill(i, left - n * size):
                        yield (size,) * n + rest

    for waste in range(min(most_waste, room) + 1):
        for filling in fill(0, room - waste):
            if not dominated(filling, waste, counts):
                yield filling


def pack_lengths(counts: dict[int, int], capacity: int, nodes: int = 4000) -> Counter[Filling]:
    """Fillings and their repetitions for ``counts`` pieces of each length.

    The search stops when it meets the lower bound or after ``nodes`` fillings,
    whichever is first, and returns the best packing found until then.
    """
    counts = {int(s): int(n) for s, n in counts.items() if n}
    if not counts:
        return Counter()
    best = best_fit(counts, capacity)
    total, bound = sum(s * n for s, n in counts.items()), fewest(counts, capacity)
    # Each level: counts left, sequences and waste so far, choices open, fillings taken.
    stack = [(counts, 0, None, ())]
    path_waste = [0]
    while stack and nodes > 0 and best.total() > bound:
        left, made, choices, taken = stack[-1]
        allowed = (best.total() - 1) * capacity - total - path_waste[-1]
        if not left:
            if made < best.total():
                best = Counter()
                for filling, n in (t[3] for t in stack if t[3]):
                    best[filling] += n
            stack.pop(), path_waste.pop()
            continue
        if choices is None:
            largest = max(left)
            choices = completions(left | {largest: left[largest] - 1}, capacity - largest, allowed)
            stack[-1] = (left, made, choices, taken)
        completion = next(choices, None) if allowed >= 0 else None
        if completion is None:
            stack.pop(), path_waste.pop()
            continue
        filling = (max(left), *completion)
        need = Counter(filling)
        many = min(left[s] // n for s, n in need.items())
        waste = capacity - sum(filling)
        many = min(many, allowed // waste) if waste else many
        nodes -= 1
        if many:
            rest = {s: n - many * need[s] for s, n in left.items() if n > many * need[s]}
            stack.append((rest, made + many, None, (filling, many)))
            path_waste.append(path_waste[-1] + many * waste)
    return best


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies, gapless from 0 in its sequence.

    Takes any rows with a length from 1 to ``capacity``; longer or shorter ones
    raise an error. Only the count per length reaches the driver. ``pieces`` is
    read twice, so pass a stored table.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().limit(capacity + 2).collect()}
    if any(s is None or not 0 < s <= capacity for s in counts):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")
    # Per length, runs of ranks that fall to the same filling.
    runs, ranks, sequence = [], Counter(), 0
    for filling, many in sorted(pack_lengths(counts, capacity).items(), reverse=True):
        offset = 0
        for size, times in sorted(Counter(filling).items(), reverse=True):
            runs.append((size, ranks[size], times, sequence, offset))
            ranks[size] += times * many
            offset += size * times
        sequence += many
    runs.sort()
    size, first, times, sequence, offset = np.array(runs, np.int64).reshape(-1, 5).T
    keys = size * 2 ** 48 + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, rank = lengths.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(keys, lengths * 2 ** 48 + rank, "right") - 1
        along = rank - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + along // times[at],
                             "offset": offset[at] + along % times[at] * lengths})

    order = [c for c, t in pieces.dtypes if t != "binary" and "map" not in t]
    salted = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(salts(spark))))
    ranked = positions(salted, [length], ["_part"], order, "_rank").drop("_part")
    return ranked.withColumn("_place", place(F.col(length), F.col("_rank"))) \
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """The documents' pieces with their token ids, sequence and offset."""
    pieces = cut_documents(docs, capacity, vocabulary or default_vocabulary())
    return pack_pieces(stored(pieces, "pieces"), capacity)


def packing_report(spark: SparkSession, folder: str, capacity: int = 1024) -> DataFrame:
    """Every document's pieces with a checksum of their ids, and their place in the sequences."""
    pieces = cut_documents(table(spark, folder, "documents"), capacity, default_vocabulary())
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(slim, "pieces"), capacity)
