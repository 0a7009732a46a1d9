"""Ranked lexical search, reversed: the documents are streamed past an index of the queries.

A search engine indexes its documents. Here the queries are few and known, and
the documents are many and read once, so the queries ("items") are indexed: for each
term, the items that hold it. The index is small enough for every task. A task
counts the terms of each document, adds up scores for the items that share them, and
keeps the best documents of each item in a bounded heap. The heaps of all tasks are merged.

More items than fit into one index are searched block by block.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import new_folder

# Text of the items that one index holds.
INDEX_BYTES = 16 << 20
# Scores kept in memory at once.
CELLS = 1 << 20
# Heaps are first merged among so many groups of tasks.
MERGE_GROUPS = 64

# Letters and digits of ASCII and all other characters form terms; A to Z are lower-cased.
IN_TERM = [48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)]
FOLDED = bytes((b + 32 if 65 <= b <= 90 else b) if IN_TERM[b] else 32 for b in range(256))


def terms_of(text: str | bytes | None) -> list[bytes]:
    """Terms of a text in order, repeats included, as UTF-8."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(FOLDED).split()


def counted_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): for each document its number of terms, and how often it has those in ``numbers``."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch["text"].to_pylist():
                found = terms_of(text)
                used = Counter(map(number, found))
                used.pop(None, None)
                lengths.append(len(found))
                terms += used.keys()
                counts += used.values()
                ends.append(len(terms))
            at = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Postings:
    """For each term its weight and the items that hold it."""

    def __init__(self, terms_by_item: list[list[int]], weights: np.ndarray):
        terms = np.array([t for terms in terms_by_item for t in terms], np.int64)
        items = np.repeat(np.arange(len(terms_by_item)), [len(t) for t in terms_by_item])
        self.items = items[np.argsort(terms, kind="stable")]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(weights)))))
        self.weights, self.n = weights, len(terms_by_item)

    def scores(self, rows: np.ndarray, n_rows: int, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Score of each document for each item; document ``rows[i]`` holds ``terms[i]`` ``counts[i]`` times.

        Scores are sums of whole numbers, exact as doubles up to 2**53: some 300,000 shared terms of the largest weight.
        """
        part = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[rows]))
        first, n = self.first[terms], np.diff(self.first)[terms]
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        cells = np.repeat(rows, n) * self.n + self.items[at]
        return np.bincount(cells, np.repeat(part, n), n_rows * self.n).reshape(n_rows, self.n).astype(np.int64)


def best_documents(counted: DataFrame, postings: Postings, k: int) -> DataFrame:
    """(item, doc_id, score, heap): the ``k`` best documents of each item within each task. ``counted`` has (doc_id, norm, terms, counts)."""
    shared = counted.sparkSession.sparkContext.broadcast(postings)
    last = -(1 << 64)  # a null id comes after all others

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.n)]
        least = np.ones(index.n, np.int64)  # score that a document needs to enter the item's heap
        step = max(1, CELLS // max(index.n, 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                ids = some["doc_id"].to_pylist()
                terms, counts = (some[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
                lengths = some["terms"].value_lengths().to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(len(ids)), lengths)
                scores = index.scores(rows, len(ids), terms, counts, some["norm"].to_numpy(zero_copy_only=False))
                for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= least)), strict=True):
                    entry = (int(scores[row, item]), last if ids[row] is None else -ids[row])
                    if len(heaps[item]) < k:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                    if len(heaps[item]) == k:
                        least[item] = heaps[item][0][0]
        found = [(i, None if d == last else -d, s) for i, heap in enumerate(heaps) for s, d in heap]
        columns = [pa.array([f[c] for f in found], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    found = counted.mapInArrow(search, "item int, doc_id long, score long")
    return found.withColumn("heap", F.spark_partition_id() % MERGE_GROUPS)


def search_block(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    """(item, rank, doc_id, score) of the items (item_id, texts) of one block, which are numbered by their place."""
    spark = docs.sparkSession
    held = [sorted({t for text in texts for t in terms_of(text)}) for _, texts in items]
    numbers = {t: i for i, t in enumerate(sorted({t for terms in held for t in terms}))}
    path = new_folder(spark, "term-counts")
    counted_terms(docs, numbers).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_terms or not numbers:
        return None
    holding = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of this block
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    norm = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L").alias("norm")
    postings = Postings([[numbers[t] for t in terms] for terms in held], weights)
    found = best_documents(counted.filter("size(terms) > 0").select("doc_id", norm, "terms", "counts"), postings, k)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for group in (["item", "heap"], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= k)
    return found.select("item", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best rows of ``docs`` (doc_id long, text) for each item of ``items`` (item_id, text).

    A term weighs more the fewer documents hold it, counts less each time it is
    repeated, and counts less in long documents (see ``Postings.scores``). Only documents that
    share a term with the item are ranked; equal scores are ranked by ``doc_id``, null last.

    Rows with the same ``item_id`` form one item with the terms of all of them. A null text has no
    terms. Repeated documents are ranked each. Without items or documents there are no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // index_bytes) or 1
    out = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        some = some.groupBy("item_id").agg(F.collect_set("text").alias("texts")).collect()  # about index_bytes
        found = search_block(docs, some, k)
        if found is not None:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(some)], f"item int, item_id {item_type}")
            out = out.unionByName(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out
