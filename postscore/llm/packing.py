"""Best-fit packing of documents into training sequences of a fixed length, under conflicts.

A sequence should not show a model the same thing twice, so each open bin keeps
bitmaps of what it holds: one for duplicate clusters, and some for sources, of
which the first has a bit for each source present, the second for each present
twice, and so on. Bins are ordered by the room left. A piece starts at the
tightest bin with enough room and goes on to the next until one is compatible.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
PER_SOURCE = 4
# Documents and bytes of text packed together by one task.
SHARD_ROWS, SHARD_BYTES = 4096, 32 << 20
WORD = re.compile(r"\S+")


class Bins:
    """Open bins of one shard."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.order: list[tuple[int, int]] = []  # (room left, bin)
        self.sources: list[list[int]] = []
        self.clusters: list[int] = []
        self.pieces: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Bin and place within it for a piece; ``source`` and ``cluster`` are one-bit masks, or 0 without conflicts."""
        at = bisect_left(self.order, (size, -1))
        while at < len(self.order):
            room, b = self.order[at]
            if not (self.sources[b][-1] & source or self.clusters[b] & cluster):
                del self.order[at]
                break
            at += 1
        else:
            room, b = self.capacity, len(self.sources)
            self.sources.append([0] * self.per_source)
            self.clusters.append(0)
            self.pieces.append(0)
        for k, present in enumerate(self.sources[b]):
            if not present & source:
                self.sources[b][k] = present | source
                break
        self.clusters[b] |= cluster
        self.pieces[b] += 1
        if room > size:
            insort(self.order, (room - size, b))
        return b, self.pieces[b] - 1


def cut_text(text: str, capacity: int) -> Iterator[tuple[int, str]]:
    """(words, text) of the pieces of a text, each of at most ``capacity`` words; joined, they are the text."""
    words = len(text.split())
    if words <= capacity:
        yield words, text
        return
    starts = [m.start() for i, m in enumerate(WORD.finditer(text)) if i % capacity == 0]
    starts[0] = 0
    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(text)], strict=True)):
        yield min(capacity, words - i * capacity), text[a:b]


def masks(values: pd.Series) -> list[int]:
    """A one-bit mask for each value that occurs more than once, 0 for others: these can't be in conflict."""
    codes, _ = pd.factorize(values.where(values.duplicated(keep=False)))
    return [1 << c if c >= 0 else 0 for c in codes.tolist()]


def pack(
    docs: DataFrame, source: str, cluster: Column, capacity: int = CAPACITY, per_source: int = PER_SOURCE
) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) into sequences: (bin_id, slot, doc_id, piece, n_words, text).

    A sequence has at most ``capacity`` words, at most ``per_source`` pieces of
    one source and one member of each duplicate cluster; ``cluster`` says what
    cluster a row is in. A longer document is cut into pieces between words,
    and its pieces are numbered: joined in order they are the whole text. Rows
    without words take no room: they are returned once, without a bin. A null
    source or cluster is in conflict with nothing.

    Rows are dealt evenly to shards, each packed by one task, whatever their
    sources. So a hot source or cluster spreads over all shards, at the price
    of a few part-filled sequences in each shard.
    """
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(1, -(-rows // SHARD_ROWS), -(-size // SHARD_BYTES))

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = []
        for row, (text, source_bit, cluster_bit) in enumerate(
            zip(rows.text, masks(rows.source), masks(rows.cluster), strict=True)
        ):
            for k, (words, part) in enumerate(cut_text(text or "", capacity)):
                pieces.append((words, row, k, part, source_bit, cluster_bit))
        pieces.sort(key=lambda p: (-p[0], p[1], p[2]))  # large pieces first, so that small ones fill the gaps
        bins, first = Bins(capacity, per_source), int(rows.shard.iloc[0]) << 32
        placed = [bins.place(p[0], p[4], p[5]) if p[0] else (None, None) for p in pieces]
        return pd.DataFrame(
            {
                "bin_id": pd.array([None if b is None else first + b for b, _ in placed], dtype="Int64"),
                "slot": pd.array([s for _, s in placed], dtype="Int32"),
                "doc_id": rows.doc_id.iloc[[p[1] for p in pieces]].array,
                "piece": [p[2] for p in pieces],
                "n_words": [p[0] for p in pieces],
                "text": [p[3] for p in pieces],
            }
        )

    dealt = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"),  # pandas has no whole numbers beside nulls
        "text",
        F.col(source).alias("source"),
        cluster.alias("cluster"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("shard"),
    )
    schema = "bin_id long, slot int, doc_id string, piece int, n_words int, text string"
    packed = dealt.groupBy("shard").applyInPandas(pack_shard, schema)
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
