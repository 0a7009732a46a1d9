"""Exact duplicates by owners in compressed radix tries.

Texts are dealt out by length and content hash, so that all copies of a text meet
in one task. There the whole byte strings go into a radix trie: strings
end at the same node only if they are equal byte for byte, and the node keeps
the row that owns the text. No hash decides that two texts are equal.

Copies within a batch of rows are joined to one before anything is shuffled. A
text that makes up a third of all rows then reaches its trie once for each batch.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_folder

# Bytes of text that a trie holds before its finished subtrees are written out.
TRIE_BYTES = 64 << 20


class Node:
    """End of a byte string or of a prefix that several strings share."""

    __slots__ = ("below", "edge", "rows")

    def __init__(self, edge: bytes):
        self.edge, self.below, self.rows = edge, {}, []


def shared_length(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``edge`` stand in ``text`` from place ``at`` on."""
    if text.startswith(edge, at):
        return len(edge)
    same, step = 0, 16
    while text.startswith(edge[same : same + step], at + same):
        same, step = same + step, 2 * step
    # They part within the next ``step`` bytes.
    while step > 1:
        step //= 2
        if text.startswith(edge[same : same + step], at + same):
            same += step
    return same


class Trie:
    """Byte strings by their common prefixes. ``rows`` of the node where a string ends are the caller's."""

    def __init__(self):
        self.root, self.ends, self.size = Node(b""), [], 0

    def end_of(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if there is none."""
        node, at = self.root, 0
        while at < len(text):
            below = node.below.get(text[at])
            if below is None:
                below = node.below[text[at]] = Node(text[at:])
                self.size += len(below.edge)
                return below
            same = shared_length(below.edge, text, at)
            if same < len(below.edge):
                upper = node.below[text[at]] = Node(below.edge[:same])
                below.edge = below.edge[same:]
                upper.below[below.edge[0]] = below
                below = upper
            node, at = below, at + same
        return node

    def add(self, text: bytes, row: tuple) -> None:
        node = self.end_of(text)
        if not node.rows:
            self.ends.append(node)
        node.rows.append(row)


def owners(docs: DataFrame, largest: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Rows with the same text form a group. The row with the smallest ``doc_id`` owns it
    and is kept; with ``largest``, the row with the largest. A null text counts as
    empty, a null ``doc_id`` comes after all others, and of rows that repeat an id and a text
    one is kept. Other columns are ignored; no rows give no rows.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    best = max if largest else min

    def place(row: tuple) -> tuple:
        doc_id, number = row[:2]
        return (doc_id is None) != largest, doc_id, number

    def joined_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Point each row to the owner of its text within the batch; only owners keep the text."""
        for batch in batches:
            trie, n = Trie(), batch.num_rows
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)):
                trie.add(text, (doc_id, i))
            owner, copies = [0] * n, [0] * n
            for node in trie.ends:
                first = best(node.rows, key=place)[1]
                copies[first] = len(node.rows)
                for _, i in node.rows:
                    owner[i] = first
            copies = pa.array(copies, pa.int64())
            text = pc.if_else(pc.greater(copies, 0), batch["text"], pa.scalar(None, batch["text"].type))
            columns = [batch["doc_id"], batch["row"], batch["row"].take(pa.array(owner, pa.int32())), copies, text]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "owner", "copies", "text"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the owner of each text among the owners of all batches."""
        trie, last = Trie(), None
        id_field = None

        def found() -> pa.RecordBatch:
            out = []
            for node in trie.ends:
                keep_id, keep_row = best(node.rows, key=place)[:2]
                size = sum(r[2] for r in node.rows)
                out += [(r[1], keep_id, keep_row, size, r[3]) for r in node.rows]
            types = [pa.int64(), id_field, pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["owner", "keep_id", "keep_row", "group_size", "text_sha256"])

        for batch in batches:
            id_field = batch["doc_id"].type
            rows = zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "copies", "digest", "text")), strict=True)
            for *row, text in rows:
                # Rows arrive by length and hash: when these change, all subtrees so far are finished.
                key = (len(text), row[3])
                if trie.size > TRIE_BYTES and key != last:
                    yield found()
                    trie = Trie()
                trie.add(text, tuple(row))
                last = key
        if trie.ends:
            yield found()

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    path = new_folder(spark, "text-owners")
    rows.mapInArrow(joined_in_batch, f"doc_id {id_type}, row long, owner long, copies long, text binary").write.parquet(path)
    members = spark.read.parquet(path)
    texts = members.filter("copies > 0").select("doc_id", "row", "copies", "text", F.sha2("text", 256).alias("digest"), F.length("text").alias("n"))
    dealt = texts.repartition("n", "digest").sortWithinPartitions("n", "digest").drop("n")
    found = dealt.mapInArrow(joined, f"owner long, keep_id {id_type}, keep_row long, group_size long, text_sha256 string")
    kept = (F.col("row") == F.col("keep_row")).alias("kept")
    return members.select("doc_id", "row", "owner").join(found, "owner").select("doc_id", "keep_id", "group_size", kept, "text_sha256")
