"""Near-duplicate groups by SimHash, found with the generalised pigeonhole principle.

A document's fingerprint has a bit for each of 64 hash positions: set if it is
set in over half of the hashes of the document's word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Finding all pairs of fingerprints within distance r:

1. Bits are dealt into m parts, correlated bits together, so that what they
   repeat is paid for in one part only.
2. Part i gets a threshold t_i, where the t_i add up to r - m + 1. Two
   fingerprints within r must then differ in at most t_i bits in some part i,
   else the distances would add up to more than r. -1 leaves a part unused.
   Dynamic programming picks the t_i, and the best m, by the number of
   candidate pairs expected from how often each bit is set.
3. Each fingerprint sends itself to one bucket for each part value near its
   own, such that fingerprints within t_i in part i meet in a bucket.
4. Each bucket verifies its members and returns a star for each group of
   linked ones, never all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .shared import cut_lineage, id_text, text_hash

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Members of a bucket verified in one task; larger buckets are dealt out as pairs of blocks.
BLOCK = 8192
# Cost of sending a fingerprint to a bucket, in verified pairs.
SEND_COST = 60
ONE_BIT = np.uint64(1) << np.arange(BITS, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as a signed integer.

    Words are runs without ASCII white space, A to Z lower-cased. A text with fewer words
    than a shingle is one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, 1 << 16):  # bounds the memory that a very long text takes
        hashes = [digest(line[a:b], 42) for a, b in zip(starts[i : min(n, i + (1 << 16))].tolist(), ends[i : i + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(ONE_BIT[2 * ones > n].sum(dtype=np.uint64).astype(np.int64))


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row of ``docs`` (doc_id, text)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", text_hash(F.col("text")).alias("text_key"), simhash("text").alias("fingerprint"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set, over all of them."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = ((batch.fingerprint.to_numpy().view(np.uint64)[:, None] & ONE_BIT) != 0).astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"i": np.arange(BITS**2 + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    rows = prints.select("fingerprint").mapInPandas(sums, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BITS**2 + 1)
    for row in rows:
        counts[row.i] = row.n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, n: int, m: int) -> list[list[int]]:
    """Deal the bits into m parts of about equal size, each grown from the bits most correlated with it."""
    share = both / max(n, 1)
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    strength = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    free, parts = list(range(BITS)), []
    for k in range(m):
        part = [max(free, key=lambda b: strength[b, free].sum())]
        free.remove(part[0])
        while len(part) < BITS // m + (k < BITS % m):
            part.append(max(free, key=lambda b: strength[b, part].sum()))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _sent(bits: int, threshold: int) -> float:
    """Mean number of buckets for each fingerprint in a part; see ``bucket_keys``."""
    ball = [1, 1 + bits, 1 + bits + bits * (bits - 1) / 2]
    return 0 if threshold < 0 else (ball[threshold // 2] + ball[(threshold + 1) // 2]) / 2


def allocate(parts: list[list[int]], differ: np.ndarray, n: int, max_distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds that add up to max_distance - parts + 1, and their expected cost.

    ``differ`` holds, for each bit, how likely two fingerprints differ in it.
    """
    best = {0: (0.0, [])}
    for part in parts:
        near = np.array([1.0])  # chance of each distance within the part
        for b in part:
            near = np.convolve(near, [1 - differ[b], differ[b]])
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_distance + 1):
                pairs = n * n / 2 * near[: t + 1].sum()
                total = cost + pairs + SEND_COST * n * _sent(len(part), t)
                if total < step.get(used + t, (np.inf,))[0]:
                    step[used + t] = (total, [*chosen, t])
        best = step
    return best[max_distance - len(parts) + 1]


def plan_parts(n: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """The parts in use and their thresholds, over all numbers of parts."""
    p = both.diagonal() / max(n, 1)
    plans = []
    for m in range(max(1, max_distance // 2), max_distance + 2):
        parts = correlated_parts(both, n, m)
        cost, thresholds = allocate(parts, 2 * p * (1 - p), n, max_distance)
        plans.append((cost, m, [x for x in zip(parts, thresholds, strict=True) if x[1] >= 0]))
    return min(plans)[2]


def bucket_keys(prints: np.ndarray, bits: list[int], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) such that fingerprints within ``threshold`` in these bits share a key.

    A fingerprint goes to all part values within half the threshold of its own.
    For an odd threshold, only those with an odd number of set bits go one step
    further: two values at an odd distance always differ in that parity.
    """
    own = prints & ONE_BIT[bits].sum(dtype=np.uint64)
    rows, keys = np.arange(len(prints)), own
    out = [(rows, keys)]
    odd = rows[np.bitwise_count(own) % 2 == 1]
    masks = {1: ONE_BIT[bits], 2: np.array([ONE_BIT[a] | ONE_BIT[b] for i, a in enumerate(bits) for b in bits[:i]], np.uint64)}
    for step in range(1, (threshold + 1) // 2 + 1):
        who = rows if step <= threshold // 2 else odd
        out.append((np.repeat(who, len(masks[step])), (own[who][:, None] ^ masks[step]).ravel()))
    return np.concatenate([r for r, _ in out]), np.concatenate([k for _, k in out])


def stars(key: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verify all pairs within each run of equal keys; return linked groups as (centre, member) fingerprints."""
    root = np.arange(len(key))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    lag, left = 1, np.flatnonzero(key[1:] == key[:-1])
    while left.size:
        a, b = root[left], root[left + lag]
        near = (a != b) & (np.bitwise_count(prints[left] ^ prints[left + lag]) <= max_distance)
        for x, y in zip(a[near].tolist(), b[near].tolist(), strict=True):
            x, y = find(x), find(y)
            root[max(x, y)] = min(x, y)
        if near.any():
            root = root[root]
        lag += 1
        left = left[left + lag < len(key)]
        left = left[key[left + lag] == key[left]]
    while (root != root[root]).any():
        root = root[root]
    member = np.flatnonzero((root != np.arange(len(key))) & (prints[root] != prints))
    return prints[root[member]], prints[member]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance``; ``prints`` holds distinct ones.

    The links span the same groups as all near pairs would, with at most one
    link for each member of a bucket.
    """
    n, both = bit_statistics(prints)
    plan = plan_parts(n, both, max_distance)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.fingerprint.to_numpy().view(np.uint64)
            for i, (bits, threshold) in enumerate(plan):
                rows, keys = bucket_keys(own, bits, threshold)
                # Parts share the key space: if two keys are equal by chance, verification tells them apart.
                keys = (keys + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)
                yield pd.DataFrame({"key": keys.view(np.int64), "fingerprint": own[rows].view(np.int64)})

    def linked(key: np.ndarray, own: np.ndarray) -> pd.DataFrame:
        a, b = stars(key, own.view(np.uint64), max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64), "block": -1})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links with block -1; members of buckets too large for one task come back with their key and block.

        Holds one batch and at most a block of the bucket that the next batch may go on with.
        """
        key = own = np.zeros(0, np.int64)
        crowded, dealt = 0, 0  # key of a bucket that is being dealt out, and its members so far
        for batch in batches:
            key, own = np.concatenate((key, batch.key.to_numpy())), np.concatenate((own, batch.fingerprint.to_numpy()))
            if dealt:
                end = np.searchsorted(key, crowded, "right")
                yield pd.DataFrame({"a": key[:end], "b": own[:end], "block": np.arange(dealt, dealt + end) // BLOCK})
                key, own, dealt = key[end:], own[end:], 0 if end < len(key) else dealt + end
            if not len(key):
                continue
            last = np.searchsorted(key, key[-1], "left")
            yield linked(key[:last], own[:last])
            key, own = key[last:], own[last:]
            if len(key) > BLOCK:
                yield pd.DataFrame({"a": key, "b": own, "block": np.arange(len(key)) // BLOCK})
                crowded, dealt = key[0], len(key)
                key = own = key[:0]
        yield linked(key, own)

    def verify_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(rows.b.to_numpy())
        a, b = stars(np.zeros(len(own)), own.view(np.uint64), max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = prints.select("fingerprint").mapInPandas(send, "key long, fingerprint long")
    found = sent.repartition("key").sortWithinPartitions("key").mapInPandas(verify, "a long, b long, block int")
    found = cut_lineage(found)
    links, crowded = found.filter("block < 0").select("a", "b"), found.filter("block >= 0")
    if not crowded.isEmpty():
        blocks = crowded.groupBy("a").agg((F.max("block") + 1).alias("blocks"))
        met = crowded.join(blocks, "a").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        met = met.select("a", "b", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        links = links.unionByName(met.groupBy("a", "low", "high").applyInPandas(verify_blocks, "a long, b long"))
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_distance`` differing bits, the document itself included.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows
    that repeat a text or an id each get a row. A null doc_id counts only if no
    other id is in its group. Other columns are ignored; an empty table gives no rows.
    """
    rows = cut_lineage(with_fingerprint(docs, shingle_words))
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    nodes = connected_components(near_links(prints, max_distance))
    joined = prints.join(nodes, prints.fingerprint == nodes.node, "left")
    joined = joined.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    # Written out, so that Spark can split a group with many of the fingerprints over several tasks.
    least = cut_lineage(joined.groupBy("component").agg(F.min("first_id").alias("component_id")))
    return rows.join(joined.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, one row with the smallest doc_id stays.

    All columns are returned, whatever their names.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    kept = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("k"))
    kept = kept.select(id_text(F.col("k.doc_id")).alias("_id"), F.col("k.text_key").alias("_key"))
    rows = docs.select(
        F.struct("*").alias("_row"), id_text(F.col("doc_id")).alias("_id"), text_hash(F.col("text")).alias("_key")
    )
    # Rows that repeat both id and text are still together after the join; one of them stays.
    return rows.join(kept, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"]).select("_row.*")
