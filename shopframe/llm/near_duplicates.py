"""Near-duplicate documents by b-bit MinHash over word shingles.

1. Every document's distinct word shingles are hashed; 128 minima give 32 band keys and a packed
   signature that keeps only the low 4 bits of each minimum.
2. Documents with an equal set are one node. Nodes that share a band key are candidates. Each is
   compared with the bucket's smallest node first, so a bucket of n copies gives n - 1 pairs.
3. The signatures estimate a pair's similarity from their equal 4-bit lanes, corrected for lanes that
   collide by chance. Pairs far below the limit go; all others are confirmed on the full sets.
4. Links join into components. Nodes of a bucket that still lie in different components are then
   compared too, so no link between two components is missed; pairs within one add nothing. Where one
   component has many members in the bucket, or many small ones meet there, they are compared part by
   part and only links are written: texts that share a template make many pairs, but few links.

A pair at the similarity limit of 0.8 shares no band with a probability of 5e-8. Sets are told apart by
a 64-bit hash, so n different sets hold about n^2 / 2^65 pairs taken for equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import map_batches, read
from shopframe.llm.components import connected_components
from shopframe.sources.sinks import stage

#: Words in a shingle and least similarity, in percent, for general use.
SHINGLE_WORDS, MIN_PERCENT = 5, 80
BANDS, BAND_ROWS, LANE_BITS = 32, 4, 4
HASHES = BANDS * BAND_ROWS
_LANES = 64 // LANE_BITS  # of one long
#: An estimate from 128 lanes has a standard deviation of about 4 points.
ESTIMATE_MARGIN = 20
#: Partners of one node that are confirmed by one task.
PARTNERS_PER_TASK = 500
#: Nodes that ask one part of a group in one task.
ASKERS_PER_TASK = 2000
#: Members of one component in a bucket from which on others ask the component, not each member.
CROWD = 4
#: Members of small components in a bucket up to which they are compared pair by pair.
PAIRED = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingle_hashes(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; the whole sequence if it is shorter."""
    tokens = (text or b"").lower().split()  # of bytes: A-Z only, and the six ASCII white-space characters
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_word_hashes.__getitem__, tokens), np.uint64, len(tokens))
    n = max(1, len(h) - words + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(words, len(h))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD + h[i : i + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


@lru_cache(1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.integers(0, 2**31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 2**32, (HASHES, 1), np.uint32)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys and the packed low bits of the minima."""
    a, b = _permutations()
    short = shingles.astype(np.uint32)
    least = np.full(HASHES, np.uint32(2**32 - 1))
    for start in range(0, len(short), 512):
        block = a * short[start : start + 512]
        block += b
        np.minimum(least, block.min(axis=1), out=least)
    minima = least.astype(np.uint64)
    minima ^= minima >> np.uint64(16)
    rows = minima.reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = (keys ^ (keys >> np.uint64(30))) * _ODD + rows[:, i]
    lanes = (minima & np.uint64(2**LANE_BITS - 1)).reshape(-1, _LANES) << (np.arange(_LANES, dtype=np.uint64) * np.uint64(LANE_BITS))
    return keys.view(np.int64), np.bitwise_or.reduce(lanes, axis=1).view(np.int64)


def _node(shingles: np.ndarray) -> int | None:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())))) if len(shingles) else None


def _signatures(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` has doc_id, key and text as bytes."""

    def sign(batch: pa.RecordBatch) -> dict:
        out: dict = {"doc_id": batch.column("doc_id"), "key": batch.column("key"), "node": [], "n_shingles": [], "bands": [], "lanes": []}
        for text in batch.column("text"):
            shingles = shingle_hashes(text.as_py(), words)
            bands, lanes = signature(shingles) if len(shingles) else (None, None)
            for name, value in (("node", _node(shingles)), ("n_shingles", len(shingles)), ("bands", bands), ("lanes", lanes)):
                out[name].append(value)
        return out | {n: pa.array(out[n], pa.list_(pa.int64())) for n in ("bands", "lanes")} | {"node": pa.array(out["node"], pa.int64())}

    return map_batches(rows, sign, "doc_id bigint, key bigint, node bigint, n_shingles bigint, bands array<bigint>, lanes array<bigint>")


def _estimate(a: Column, b: Column) -> Column:
    """Similarity in percent from two packed signatures: equal lanes, less those equal by chance."""
    unlike = F.lit(0)
    for i in range(HASHES // _LANES):
        x = a.getItem(i).bitwiseXOR(b.getItem(i))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        unlike = unlike + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 1 / 2**LANE_BITS
    return ((1 - unlike / HASHES) - chance) / (1 - chance) * 100


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _shingle_sets(wanted: DataFrame, documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the ``wanted`` nodes, from one text of each."""
    keys = stage(wanted.distinct().join(nodes.select("node", "key"), "node").select("key"), "similarity_keys")
    texts = documents.withColumn("key", _row_key()).join(keys, "key").select(F.col("text").cast("binary").alias("text"))

    def to_set(batch: pa.RecordBatch) -> dict:
        sets = [shingle_hashes(text.as_py(), words) for text in batch.column("text")]
        return {"node": [_node(x) for x in sets], "shingles": [x.tobytes() for x in sets]}

    # Rows that repeat an id and text give the same set again; one of them is enough.
    return stage(map_batches(texts, to_set, "node bigint, shingles binary").dropDuplicates(["node"]), "similarity_sets")


def _links_to_groups(groups: DataFrame, asked: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """(hub, node) rows that join each asking node with all members of the group it asks that are similar enough.

    ``groups`` has group and node, ``asked`` group and node; a node may ask its own group. Members and askers are split
    into parts of bounded size. A task holds the sets of one part, indexed by shingle, and its askers pass by one at a
    time; pairs are counted in place and never become rows. Members that are joined already need one link together, so a
    task returns no more links than it reads rows.
    """
    parts = lambda rows, name, size: rows.groupBy("group").agg(F.ceil(F.count("*") / size).alias(name))
    sizes = stage(parts(groups, "parts", PARTNERS_PER_TASK).join(parts(asked, "turns", ASKERS_PER_TASK), "group"), "group_sizes")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    one = lambda count: F.pmod(F.xxhash64("node"), count)
    members = groups.join(sizes, "group").select("group", one("parts").alias("part"), every("turns").alias("turn"), "node", F.lit(0).alias("role"))
    askers = asked.join(sizes, "group").select("group", every("parts").alias("part"), one("turns").alias("turn"), "node", F.lit(1).alias("role"))
    dealt = (
        members.union(askers).join(sets, "node").select("group", "part", "turn", "role", "node", "shingles")
        .repartition("group", "part", "turn").sortWithinPartitions("group", "part", "turn", "role")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, index = None, [], None
        for batch in batches:
            found: list[tuple[int, int]] = []
            for *place, role, node, shingles in zip(*(batch.column(n) for n in ("group", "part", "turn", "role", "node", "shingles")), strict=True):
                if at != (place := [p.as_py() for p in place]):
                    at, held, index = place, [], None
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if role.as_py() == 0:
                    held.append((node.as_py(), own.copy()))
                    continue
                if not held:
                    continue
                if index is None:
                    sizes = np.array([len(x) for _, x in held])
                    every = np.concatenate([x for _, x in held])
                    order = np.argsort(every, kind="stable")
                    index = every[order], np.repeat(np.arange(len(held)), sizes)[order], sizes, np.arange(len(held))
                every, owners, sizes, joined = index
                first, last = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
                lengths = last - first
                places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                common = np.bincount(owners[places], minlength=len(held))
                linked = np.flatnonzero(100 * common >= min_percent * (sizes + len(own) - common))
                if len(linked):
                    groups_met, one_of_each = np.unique(joined[linked], return_index=True)
                    found += [(held[i][0], node.as_py()) for i in linked[one_of_each].tolist() if held[i][0] != node.as_py()]
                    joined[np.isin(joined, groups_met)] = groups_met[0]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["hub", "node"])

    return dealt.mapInArrow(search, "hub bigint, node bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The (hub, node) rows of ``pairs`` whose full sets are similar enough.

    A hub's set meets its partners' sets in tasks of bounded size, one partner at a time.
    """
    parts = F.ceil(F.count("*") / PARTNERS_PER_TASK)
    hubs = stage(pairs.groupBy("hub").agg(parts.alias("parts")), "similarity_hubs")
    first = hubs.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("hub").alias("node"), F.lit(0).alias("role"))
    others = pairs.join(hubs, "hub").select("hub", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node", F.lit(1).alias("role"))
    dealt = (
        first.union(others).join(sets, "node").select("hub", "part", "role", "node", "shingles")
        .repartition("hub", "part").sortWithinPartitions("hub", "part", "role")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = np.empty(0, np.uint64)
        for batch in batches:
            found: list[tuple[int, int]] = []
            for hub, role, node, shingles in zip(*(batch.column(n) for n in ("hub", "role", "node", "shingles")), strict=True):
                theirs = np.frombuffer(shingles.as_buffer(), np.uint64)
                if role.as_py() == 0:
                    mine = theirs.copy()
                    continue
                at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
                common = int((mine[at] == theirs).sum())
                if 100 * common >= min_percent * (len(mine) + len(theirs) - common):
                    found.append((hub.as_py(), node.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["hub", "node"])

    return dealt.mapInArrow(confirm, "hub bigint, node bigint")


def _links(documents: DataFrame, sets: DataFrame, words: int, min_percent: int) -> DataFrame:
    """(node, component) of every node that is linked with another."""
    least = min_percent - ESTIMATE_MARGIN
    nodes = stage(
        sets.filter("node is not null").groupBy("node").agg(F.min(F.struct("key", "bands", "lanes")).alias("s")).select("node", "s.*"), "shingle_nodes")
    lanes = nodes.select("node", "lanes")
    banded = nodes.select(F.explode("bands").alias("band"), "node")
    hubs = stage(
        banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").select("band", "hub"), "band_hubs")
    members = stage(banded.join(hubs, "band"), "band_members")

    tried = stage(
        members.filter("node != hub").select("hub", "node").distinct()
        .join(lanes, "node").join(lanes.select(F.col("node").alias("hub"), F.col("lanes").alias("hub_lanes")), "hub")
        .filter(_estimate(F.col("lanes"), F.col("hub_lanes")) >= least).select("hub", "node"), "hub_pairs")
    both_ends = lambda pairs: pairs.select(F.col("hub").alias("node")).union(pairs.select("node"))
    links = stage(_confirmed(tried, _shingle_sets(both_ends(tried), documents, nodes, words), min_percent), "hub_links")

    # What is left: pairs of a bucket that lie in different components.
    parts = connected_components(links)
    placed = members.join(parts, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    placed = stage(placed, "placed_members")
    shares = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    open_buckets = shares.groupBy("band").agg(F.count("*").alias("parts")).filter("parts > 1").select("band")
    shares = stage(shares.join(open_buckets, "band"), "open_shares")
    open_ = stage(placed.join(shares, ["band", "component"]), "open_members")

    # A node that meets many members of a component asks the whole component at once; the smaller side asks.
    crowds = shares.filter(F.col("n") >= CROWD).select("band", F.col("component").alias("group"), F.col("n").alias("others"))
    smaller = (F.col("n") < F.col("others")) | ((F.col("n") == F.col("others")) & (F.col("component") < F.col("group")))
    asked = stage(open_.join(crowds, "band").filter((F.col("component") != F.col("group")) & smaller).select("group", "node").distinct(), "asked_groups")
    groups = stage(parts.select(F.col("component").alias("group"), "node").join(asked.select("group").distinct(), "group"), "crowded_groups")

    # A bucket of many small components is a group that its own members ask: most of its pairs may be no links.
    few = open_.filter(F.col("n") < CROWD)
    wide = stage(few.groupBy("band").count().filter(F.col("count") > PAIRED).select("band"), "wide_buckets")
    neighbours = stage(few.join(wide, "band").select(F.col("band").alias("group"), "node"), "wide_members")
    groups, asked = groups.union(neighbours), asked.union(neighbours)

    # Few against few: single pairs.
    few = few.join(wide, "band", "left_anti").join(nodes.select("node", "lanes", "bands"), "node")
    a, b = few.alias("a"), few.alias("b")
    across = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
                    & (_estimate(F.col("a.lanes"), F.col("b.lanes")) >= least)
                    & (F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.band")))  # once, in the first band they share
    pairs = across.select(F.col("a.node").alias("hub"), F.col("b.node").alias("node")).join(tried, ["hub", "node"], "left_anti")
    pairs = stage(pairs, "open_pairs")

    sets = _shingle_sets(both_ends(pairs).union(asked.select("node")).union(groups.select("node")), documents, nodes, words)
    return connected_components(
        links.union(_confirmed(pairs, sets, min_percent)).union(_links_to_groups(groups, asked, sets, min_percent)))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: doc_id, key (a hash of id and text), n_shingles, component_id and ``leader``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``min_percent`` or more; a component holds all documents reachable over links, and its id is their
    smallest doc_id. The component's leader is the row with that id (of several, the one with the
    smallest key). Words are lower-cased (A-Z) and separated by ASCII white space. A shorter text is one
    shingle. Null and blank texts have no shingles and are linked with nothing. Documents without an id
    are compared like others, and only lead a component that has no id at all.
    """
    texts = documents.select("doc_id", _row_key().alias("key"), F.col("text").cast("binary").alias("text"))
    sets = stage(_signatures(texts, words), "shingle_sets")
    components = stage(_links(documents.select("doc_id", "text"), sets, words, min_percent), "near_duplicate_components")
    placed = sets.select("doc_id", "key", "node", "n_shingles").join(components, "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    placed = stage(placed.select("doc_id", "key", "n_shingles", "group"), "placed_documents")
    order = F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "key")
    leaders = stage(
        placed.filter("group is not null").groupBy("group").agg(F.min(order).alias("first"), F.max(order).alias("last"))
        .filter("first != last").select("group", F.col("first.doc_id").alias("first_id"), F.col("first.key").alias("first_key")), "group_leaders")
    alone = F.col("first_key").isNull()
    return placed.join(leaders, "group", "left").select(
        "doc_id", "key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
        (alone | (F.col("key") == F.col("first_key"))).alias("leader"))


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each component, with all its columns; rows that repeat an id and text count once."""
    found = stage(near_duplicates(documents, words, min_percent), "near_duplicates")
    known = found.filter("n_shingles > 0").groupBy("key").agg(F.bool_or("leader").alias("leader"), F.count("*").alias("n"))
    special = stage(known.filter("not leader or n > 1"), "repeated_documents")
    rows = documents.select(F.struct("*").alias("row"), _row_key().alias("key")).join(special, "key", "left")
    once = rows.filter("leader is null").select("row.*")
    if special.filter("leader").isEmpty():
        return once
    return once.union(rows.filter("leader").dropDuplicates(["key"]).select("row.*"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, over two-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), words=2).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
