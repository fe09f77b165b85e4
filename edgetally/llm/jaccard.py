"""Exact Jaccard join of documents on word shingles, by prefixes with token combinations.

Sets are sorted so that shingles of rare classes come first.  Two sets that are similar enough share
a shingle in their prefixes.  A shingle of a rare class is a key by itself.  Where a prefix reaches
into frequent classes, it is extended and pairs of frequent shingles are keys: frequent shingles fall
into as many groups as the prefix is longer, so one group holds two shared ones.  Copies of a set are
one node.  Nodes under a key are compared with the first of them; where this leaves several components,
all nodes that share such keys with the same first node are compared with each other.  Parity sketches,
which bound how much two sets differ, leave few pairs; these are verified on complete sets.  A task that
compares all nodes under a key verifies them itself, so it passes on a link for each two components it
joins, not for each pair of similar nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm import hash_counts
from edgetally.llm.components import components
from edgetally.llm.shingles import mix, shingle_sets
from edgetally.llm.texts import blocks, id_and_text, ids, real_id, utf8
from edgetally.session import scratch_dir

CLASS_BITS = hash_counts.BITS
FILTER_BITS = 26
#: Pairs whose texts are unpacked at once.
_TOGETHER = 32
#: Nodes of a frequent key that are compared with each other in one go.
_BLOCK = 512


def node_of(hashes: np.ndarray) -> int:
    """Names a set by its content."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(batches: Iterator[pa.RecordBatch]):
    for block in blocks(batches, 1 << 20):
        yield block, shingle_sets(*utf8(block.column("text")))


def keys(hashes: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set; any two sets with the wanted similarity share one."""
    n = len(hashes)
    prefix = n - -(-percent * n // 100) + 1
    is_frequent = frequent[hashes >> np.uint64(64 - CLASS_BITS)]
    rare, often = hashes[~is_frequent], hashes[is_frequent]
    found = [rare[:prefix]]
    if len(rare) < prefix:
        # Linked sets lie in the same or the next band of sizes.
        ratio = 100.5 / percent
        band = int(math.log(n) / math.log(ratio))
        for size in (ratio**band, ratio ** (band + 1)):
            groups = int(size / 16)
            if not groups:
                found.append(often[: prefix - len(rare)])
                continue
            taken = often[: prefix + groups - len(rare)]
            group = taken % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            taken, group = taken[order], group[order]
            for step in range(1, len(taken)):
                same = np.flatnonzero(group[:-step] == group[step:])
                if not len(same):
                    break
                found.append(mix(taken[same] * np.uint64(3) + mix(taken[same + step] + np.uint64(groups))))
    return np.unique(np.concatenate(found))


def sketch(hashes: np.ndarray) -> bytes:
    """For each of 2 to 4 times as many places as the set has shingles, whether an odd number fall there."""
    places = 2 << max(5, len(hashes).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1).tobytes()


def may_link(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """For each pair of sketches (one a row), whether two linked sets of these sizes can have them.

    Sketches differ in no more places than their sets have other shingles.
    """
    size = min(a.shape[1], b.shape[1])
    a, b = (np.bitwise_xor.reduce(x.reshape(len(x), -1, size), 1) for x in (a, b))
    differing = np.bitwise_count((a ^ b).view(np.uint64)).sum(1, dtype=np.int64)
    return differing <= n_a + n_b - 2 * -(-percent * (n_a + n_b) // (100 + percent))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with set size and node; then how many sets have a shingle of each class."""
    classes, seen = np.zeros(1 << CLASS_BITS, np.int32), set()
    for block, sets in _sets(batches):
        nodes = [node_of(s) if len(s) else None for s in sets]
        for node, hashes in zip(nodes, sets):
            if node is not None and node not in seen:
                seen.add(node)
                np.add.at(classes, hashes >> np.uint64(64 - CLASS_BITS), 1)
        yield _member_rows(block.column("doc_id"), [len(s) for s in sets], nodes, [sketch(s) for s in sets], [None] * len(sets))
    counted = hash_counts.slices(classes)
    empty = [None] * len(counted)
    yield _member_rows(empty, counted.column("slice"), empty, empty, counted.column("counts"))


def _member_rows(doc_ids, sizes, nodes, sketches, classes) -> pa.RecordBatch:
    return pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(sizes).cast(pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(classes, pa.binary())], ["doc_id", "n_shingles", "node", "sketch", "classes"])


def _frequent_classes(counts: np.ndarray) -> np.ndarray:
    """Classes that hold more sets than even spreading explains."""
    usual = float(np.median(counts))
    return counts > usual + 8 * math.sqrt(usual) + 16


def _joined(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) with the columns of both nodes, as ``a_...`` and ``b_...``."""
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in nodes.columns if c != "node")), end)
    return pairs


def _plausible(pairs: DataFrame, sized: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches don't rule out a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = [pc.binary_length(batch.column(f"{end}_sketch")).to_numpy().astype(np.int64) for end in "ab"]
            shape = widths[0] << 32 | widths[1]
            for same in np.unique(shape):
                part = batch.filter(pa.array(shape == same))
                a, b = (np.frombuffer(b"".join(part.column(f"{end}_sketch").to_pylist()), np.uint8).reshape(part.num_rows, -1) for end in "ab")
                n_a, n_b = (part.column(f"{end}_size").to_numpy() for end in "ab")
                yield part.select(["a", "b"]).filter(pa.array(may_link(a, b, n_a, n_b, percent)))

    return _joined(pairs, sized.select("node", "size", "sketch")).mapInArrow(run, "a long, b long")


def _unpacked(packed: list[bytes]) -> list[np.ndarray]:
    """Complete sets of compressed texts."""
    texts = [zstandard.decompress(text) for text in packed]
    return shingle_sets(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _linked(pairs: DataFrame, packed: DataFrame, percent: int) -> DataFrame:
    """The pairs whose complete sets are similar enough; nodes come with a compressed text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for at in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                sets = _unpacked([text for end in "ab" for text in part.column(f"{end}_packed").to_pylist()])
                linked += [_similar(a, b, percent) for a, b in zip(sets, sets[part.num_rows :])]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _joined(pairs, packed).mapInArrow(run, "a long, b long")


def _rooted(frame: DataFrame, roots: DataFrame, column: str, root: str) -> DataFrame:
    """``frame`` with the component of the node in ``column``."""
    return frame.join(roots.select(F.col("node").alias(column), F.col("root").alias(root)), column, "left").withColumn(root, F.coalesce(root, column))


def _close(rows: pa.RecordBatch, root: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one group whose nodes may link by their sketches and have another ``root``; groups are in order."""
    group, own, inner, size = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("group", "own", "inner", "size"))
    width = pc.binary_length(rows.column("sketch")).to_numpy()
    sketches, place = {}, np.zeros(len(width), np.int64)
    for one in np.unique(width).tolist():
        same = width == one
        place[same] = np.arange(same.sum())
        sketches[one] = np.frombuffer(b"".join(rows.column("sketch").filter(pa.array(same)).to_pylist()), np.uint8).reshape(-1, one)
    left = np.arange(len(group))
    for step in range(1, len(group)):
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        right = left + step
        fits = (root[left] != root[right]) & (inner[left] | (own[left] != own[right]))
        fits &= np.minimum(size[left], size[right]) * 100 >= np.maximum(size[left], size[right]) * percent
        a, b = left[fits], right[fits]
        for one, other in {*zip(width[a].tolist(), width[b].tolist())}:
            these = (width[a] == one) & (width[b] == other)
            x, y = a[these], b[these]
            close = may_link(sketches[one][place[x]], sketches[other][place[y]], size[x], size[y], percent)
            yield x[close], y[close]


def _paired(rows: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """The rows whose node may link with another one of its group."""
    some = np.zeros(rows.num_rows, bool)
    for x, y in _close(rows, rows.column("root").to_numpy(), percent):
        some[x] = some[y] = True
    return rows.filter(pa.array(some))


def _compared(rows: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Links that join all components with similar nodes in one group; groups are in order."""
    node, root = rows.column("node").to_numpy(), rows.column("root").to_numpy().copy()
    sets: dict[int, np.ndarray] = {}
    found = []
    for x, y in _close(rows, root, percent):
        new = {n: i for i in (*x.tolist(), *y.tolist()) if (n := int(node[i])) not in sets}
        for at in range(0, len(new), _TOGETHER):
            some = dict(list(new.items())[at : at + _TOGETHER])
            sets.update(zip(some, _unpacked(rows.column("packed").take(pa.array(some.values())).to_pylist())))
        for i, j in zip(x.tolist(), y.tolist()):
            if root[i] != root[j] and _similar(sets[int(node[i])], sets[int(node[j])], percent):
                found.append(sorted((int(node[i]), int(node[j]))))
                root[root == root[j]] = root[i]
    return pa.record_batch([pa.array([pair[end] for pair in found], pa.int64()) for end in (0, 1)], ["a", "b"])


def _in_groups(rows: DataFrame, compare: Callable[[pa.RecordBatch, int], pa.RecordBatch], percent: int, schema: str) -> DataFrame:
    """What ``compare`` gives for rows that hold whole groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            group = batch.column("group").to_numpy()
            last = int(np.searchsorted(group, group[-1])) if len(group) else 0
            yield compare(batch.slice(0, last), percent)
            held = batch.slice(last)
        if held is not None:
            yield compare(held, percent)

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def _crossing(under: DataFrame, sized: DataFrame, packed: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links that join all components with similar nodes under one key.

    ``packed`` gives compressed texts of nodes; only those that may link by their sketches are sent.

    Of keys with the same nodes, one will do.  Nodes under a frequent key are split into blocks, and each
    task compares two blocks.
    """
    alike = under.groupBy("key").agg(F.count("*").alias("rows"), F.bit_xor("node").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("hashes"))
    chosen = alike.groupBy("rows", "nodes", "hashes").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("rows") / _BLOCK).alias("blocks"))
    dealt = under.join(chosen, "key").withColumn("own", F.pmod("node", "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("node", "root", "own", (F.col("own") == F.col("other")).alias("inner"), F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    dealt = dealt.join(sized.select("node", "size", "sketch"), "node").select("group", "node", "root", "own", "inner", "size", "sketch")
    paired = _in_groups(dealt, _paired, percent, "group long, node long, root long, own long, inner boolean, size long, sketch binary").checkpoint()
    return _in_groups(paired.join(packed(paired.select("node").distinct()), "node"), _compared, percent, "a long, b long").distinct()


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of 5-word shingles have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest ``doc_id`` reachable by links.  Texts that are null or
    without words have no shingle and stay alone.  Repeated rows link like any copies; an empty
    table gives no rows; other columns are ignored.
    """
    spark, texts = docs.sparkSession, id_and_text(docs)
    folder = scratch_dir(spark, "jaccard")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    passed = stored(texts.mapInArrow(_members, "doc_id long, n_shingles long, node long, sketch binary, classes binary"), "members")
    members = passed.where("classes is null").drop("classes")
    counted = passed.where("classes is not null").select(F.col("n_shingles").cast("int").alias("slice"), F.col("classes").alias("counts"))
    frequent = spark.sparkContext.broadcast(_frequent_classes(hash_counts.total(counted)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _sets(batches):
            found = {node: keys(s, frequent.value, percent) for s in sets if len(s) and (node := node_of(s)) not in seen}
            seen |= found.keys()
            if found:
                nodes = np.repeat(np.fromiter(found, np.int64), [len(k) for k in found.values()])
                yield pa.record_batch([pa.array(np.concatenate(list(found.values())).view(np.int64)), pa.array(nodes)], ["key", "node"])

    under_key = Window.partitionBy("key").orderBy("node")
    last = F.lag("node").over(under_key)
    indexed = texts.mapInArrow(index, "key long, node long").select("key", "node", F.first("node").over(under_key).alias("pivot"), last.alias("last"))
    shared = stored(indexed.where("node <> last").drop("last"), "shared")

    def wanted(nodes: DataFrame):
        """A bitmap of one document for each node; of fixed size, so that it may hold others too."""
        bit = F.pmod("first_id", F.lit(1 << FILTER_BITS)) + 1
        maps = sized.join(nodes, "node", "left_semi").groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        full = np.zeros(((1 << FILTER_BITS) // 32768, 4096), np.uint8)
        for row in maps.collect():
            full[row["at"] - 1] = np.frombuffer(row.bits, np.uint8)
        return spark.sparkContext.broadcast(full.reshape(-1))

    def packed(nodes: DataFrame) -> DataFrame:
        """A compressed text of each of these nodes, and of some others."""
        needed = wanted(nodes)

        def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for block, sets in _sets(batches):
                bits = ids(block) % (1 << FILTER_BITS)
                chosen = np.flatnonzero(needed.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
                data, starts = utf8(block.column("text"))
                found = {node: zstandard.compress(data[starts[i] : starts[i + 1]]) for i in chosen.tolist() if len(sets[i]) and (node := node_of(sets[i])) not in seen}
                seen |= found.keys()
                yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["node", "packed"])

        return texts.mapInArrow(complete, "node long, packed binary").dropDuplicates(["node"])

    sized = members.where("node is not null").groupBy("node").agg(F.max("n_shingles").alias("size"), F.min("doc_id").alias("first_id"), F.max("sketch").alias("sketch"))
    # Each node against the first node under most of its keys.
    couples = shared.groupBy("node", "pivot").count().checkpoint()
    tried = couples.groupBy("node").agg(F.max_by("pivot", "count").alias("a")).select("a", F.col("node").alias("b"))
    likely = _plausible(tried, sized, percent).checkpoint()
    links = _linked(likely, packed(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()), percent).checkpoint()
    roots = components(links).checkpoint()
    # Where the nodes of a key are in several components, all pairs between these.  Similar nodes share many
    # keys but few pivots, so nodes meet under the pivots of such keys.
    parted = _rooted(_rooted(couples, roots, "node", "root"), roots, "pivot", "pivot_root").where("root <> pivot_root").select("node", "pivot")
    open_keys = shared.join(parted, ["node", "pivot"], "left_semi").select("key").distinct()
    under = shared.join(open_keys, "key", "left_semi").select(F.col("pivot").alias("key"), F.explode(F.array("node", "pivot")).alias("node")).distinct()
    under = _rooted(under, roots, "node", "root").checkpoint()
    roots = components(links.union(_crossing(under, sized, packed, percent)))
    named = sized.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("node", "component_id")
    return members.join(named, "node", "left").select(real_id(), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).select("doc_id", "n_shingles", real_id("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The document with the smallest id of every component, with all its columns.

    Documents without an id stay, and so do all rows of an id if one of them does.
    """
    groups = similar_groups(docs, percent).where("doc_id is not null").groupBy("doc_id").agg(F.max("component_id").alias("component_id"))
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
