"""Token ids of documents, in Parquet files that can be read in parts.

Each document is one row: its key, its place in the stream of all tokens, and a list
column of token ids. Ids are dictionary-encoded, as few of them make up most text;
keys, places and lengths are delta-encoded. Rows are sorted by key, and pages are
small and indexed, so a reader fetches the lengths without the tokens, or the
tokens of a few documents without the others.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from retailstar.llm.common import table
from retailstar.llm.words import slices
from retailstar.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
#: Tokens of known words that a worker keeps, and bytes of text it tokenises at once.
CACHED_TOKENS = 1_000_000
TOKENISED_BYTES = 1 << 20
#: New words encoded as one text: long texts take longer by the byte, and so do single words.
JOINED = 100

#: Bytes of a row group, and rows and bytes of a page. A reader of one document decodes one page per column.
ROW_GROUP_BYTES, PAGE_ROWS, PAGE_BYTES = 32 << 20, 256, 256 << 10


class SegmentTokenizer:
    """Token ids of whole batches by a byte-level vocabulary; each different word is encoded once per worker.

    Byte-level vocabularies never join text across a space that precedes a visible
    character, so texts are cut there and the parts' ids are put together again. The
    vocabulary's special tokens get their own ids where a text holds them.
    """

    def __init__(self, vocabulary: str, end: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.end = end
        known = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(known.values()) + 1, np.int64)  # bytes of each token; one character stands for one
        self.widths[list(known.values())] = [len(token) for token in known]
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        for token, i in special.items():
            self.widths[i] = len(token.encode())
        self.special = re.compile(b"|".join(re.escape(t.encode()) for t in special)) if special else None
        self.reset()
        # A segment may start at a space before these bytes; the leads of Unicode spaces are left out.
        self.visible = np.arange(256) > 0x20
        self.visible[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

    def reset(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.full(1 << 16, self.end, np.uint32)
        self.ends, self.used = [np.array([0, 1])], 1

    def learn(self, segments: list[bytes]) -> None:
        """Encode new segments, many to a text; the ids' byte lengths tell where each segment's ids end."""
        texts = [b"".join(segments[i:i + JOINED]).decode("utf-8", "replace") for i in range(0, len(segments), JOINED)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        if len(segments) == 1:
            ends = np.array([len(ids)])
        else:
            ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(s) for s in segments])) + 1
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.ends.append(self.used + ends)
        self.used += len(ids)

    def batch(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(index of the first text, all ids, bounds of each text's ids), each text closed by the end id."""
        for part in slices(texts, TOKENISED_BYTES):
            if self.used > CACHED_TOKENS:
                self.reset()
            data, n, raw = part.data, len(part.data), part.data.tobytes()
            cut = np.zeros(n, bool)  # a space and then a visible character
            cut[:-1] = (data[:-1] == 0x20) & self.visible[data[1:]]
            if self.special:  # the spaces before a special token stay together
                cut[[m.start() - 1 for m in self.special.finditer(raw) if m.start()]] = False
            spaced = cut.copy()
            cut[part.bounds[:-1][part.bounds[:-1] < n]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], n)
            distinct, where, back = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
            found = np.fromiter(map(self.known.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
            new = np.flatnonzero(found < 0)
            # Those that start with a space can be encoded side by side, a text's first word can't.
            side = spaced[starts[where[new]]]
            for group in (new[side], *new[~side, None]):
                if len(group):
                    found[group] = len(self.known) + 1 + np.arange(len(group))
                    self.known.update(zip(distinct[group].tolist(), found[group].tolist()))
                    self.learn([raw[s:e] for s, e in zip(starts[where[group]].tolist(), ends[where[group]].tolist())])
            first = np.searchsorted(starts, part.bounds)
            order = np.insert(found[back], first[1:], 0)  # entry 0 holds the end id
            self.ends = [np.concatenate(self.ends)]
            begins = self.ends[0]
            lengths = (begins[1:] - begins[:-1])[order]
            stops = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(begins[order] - stops[:-1], lengths) + np.arange(stops[-1])]
            yield part.first, ids, stops[first + np.arange(len(first))]


@lru_cache(1)
def shared_tokenizer(vocabulary: str, end: int) -> SegmentTokenizer:
    """One tokenizer per Python worker, so that its words serve the worker's next tasks too."""
    return SegmentTokenizer(vocabulary, end)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end: int = 0, key: str = "doc_id",
                 metadata: Sequence[str] = ()) -> None:
    """Write one row per document to ``path``: key, metadata, part, part_start, n_tokens, ids.

    Files follow each other in ascending order of ``key`` (null first; documents that
    repeat a key in an order given by their text), each closed by the id ``end``. A null or
    empty text is the end id alone. ``part`` numbers the files, ``part_start`` counts the
    tokens before the document in its file. ``metadata`` names columns to carry along.
    """
    for name in ("part", "part_start", "n_tokens", "ids"):
        if name in (key, *metadata):
            raise ValueError(f"the files have a column {name} of their own")
    vocabulary = vocabulary or default_vocabulary()
    kept = docs.select(F.col(key), *[F.col(c) for c in metadata])
    names = [f"c{i}" for i in range(len(kept.columns))]
    fields = ", ".join(f"{n} {kind}" for n, (_, kind) in zip(names, kept.dtypes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before, part = shared_tokenizer(vocabulary, end), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first, ids, bounds in tokenizer.batch(batch.column("text")):
                n = len(bounds) - 1
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, n) for c in names), pa.array(np.full(n, part, np.int32)),
                     pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), lists],
                    [*names, "part", "part_start", "n_tokens", "ids"])
                before += int(bounds[-1])

    # Rows that agree in everything else are told apart by their place, so that no range can be hot.
    order = ["c0", "hash", "row"]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(kept.columns, names)], "text") \
        .withColumn("hash", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
    encoded = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(*names, "text") \
        .mapInArrow(run, f"{fields}, part int, part_start long, n_tokens long, ids array<int>")
    encoded.select(*[F.col(n).alias(c) for c, n in zip(kept.columns, names)], "part", "part_start", "n_tokens", "ids") \
        .write.options(**{
            "parquet.writer.version": "v2",  # numbers without a dictionary are delta-encoded
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "parquet.block.size": str(ROW_GROUP_BYTES),
            "parquet.page.size": str(PAGE_BYTES),
            "parquet.page.row.count.limit": str(PAGE_ROWS),
        }).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path`` with ``start``: the number of tokens of all documents before each.

    Select only columns other than ``ids`` to leave the tokens unread; filter by key to
    read only the pages that can hold it.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: small enough for one window and a broadcast.
    starts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("tokens")) \
        .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("part_start")) \
        .drop("part", "part_start", "before")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
    bounds = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the folder's documents as token ids and reads them back: place, length and checksum of each."""
    path = scratch_path(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
