"""Near-duplicate documents: sets of word n-grams with a high Jaccard index.

1. Every text becomes the set of hashes of its distinct n-grams.  Texts with
   equal sets are one node from here on.
2. The range of hashes is cut into regions, more than there are n-grams in which
   similar sets may differ.  So similar sets have the same n-grams in some region.
   Sets that agree with no other in any region are done; the rest fall into groups.
   Texts with passages in common may chain up to large groups.  These are grouped
   again by the n-grams that are rarest in them, of which similar sets share one.
3. Within a group, sets are stored in a prefix tree, most frequent n-gram
   first, so that similar sets share their path.  A search for one set counts
   shared n-grams along each path once, and leaves a subtree when the lengths
   that remain can't reach the threshold, or when all its sets are already in
   the same component.
4. A group with more than ``block`` n-grams is first cut by size of set, then
   into blocks, each searched in a task of its own together with one set that
   all blocks share, the leader.  Sets that links connect with the leader need
   no comparison among each other; all the rest are compared with every block.

No link between components is missed, apart from 64-bit hash collisions.  Null
texts and texts without words have an empty set and no links; shorter ones than
an n-gram count as one n-gram.  Rows are told apart by their sets: repeated rows
give repeated results, and different texts under one id don't mix.  An empty
table gives an empty result; columns other than ``doc_id`` and ``text`` play no
part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import ensure_importable
from .components import connected_components, temporary_tables, written

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_STEP = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
_CHUNK = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word of ``data``, from running sums of weighted bytes."""
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], _SPACES[raw], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    powers = np.full(len(raw), _STEP, np.uint64)
    powers[:1] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * powers, dtype=np.uint64)])
    inverse = np.full(len(raw), pow(_STEP, -1, 2**64), np.uint64)
    inverse[:1] = 1
    return _mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(inverse)[starts] + (ends - starts).astype(np.uint64))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of ``text``."""
    data = (text or "").encode().translate(_LOWER)
    words = []
    while data:
        # Long texts go piece by piece, cut at white space.
        cut = len(data)
        if cut > _CHUNK:
            found = [p for p in (data.find(c, _CHUNK) for c in b" \t\n\v\f\r") if p >= 0]
            cut = min(found, default=cut)
        words.append(_word_hashes(data[:cut]))
        data = data[cut:]
    hashes = np.concatenate(words) if words else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(n, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined * np.uint64(_STEP) + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(joined)


class _Node:
    __slots__ = ("part", "below", "sets", "least", "most", "owner")

    def __init__(self, part: np.ndarray, size: int, owner: int):
        self.part = part  # the n-grams between the parent and this node
        self.below: dict[int, _Node] = {}
        self.sets: list[int] = []  # sets that end here
        self.least = self.most = size  # sizes of the sets at and below it
        self.owner = owner  # a set of the only component below, or -1


class PrefixTree:
    """Sets of ranked n-grams and the components that their links form."""

    def __init__(self, universe: int, percent: int):
        self.root = _Node(np.empty(0, "i8"), 0, -2)
        self.parent: dict[int, int] = {}
        self.known: dict[int, int] = {}  # a set of each component known before
        self.percent = percent
        self._member = np.zeros(universe, bool)

    def component(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def add(self, i: int, ranks: np.ndarray, component: int) -> list[int]:
        """Links set ``i`` with the components of similar sets, then stores
        it.  Returns one similar set from each component joined, but for sets of
        the same ``component`` as told."""
        self.parent[i] = self.known.setdefault(component, i)
        self._member[ranks] = True
        found = self._search(i, ranks)
        self._member[ranks] = False
        self._store(i, ranks)
        return found

    def _search(self, i: int, ranks: np.ndarray) -> list[int]:
        size, percent, found = len(ranks), self.percent, []
        todo = [(child, 0, 0) for child in self.root.below.values()]
        own = self.root.below.get(int(ranks[0]))
        if own:
            todo.append((own, 0, 0))
        while todo:
            node, shared, depth = todo.pop()
            if node.owner >= 0 and self.component(node.owner) == self.component(i):
                continue
            shared += int(np.count_nonzero(self._member[node.part]))
            depth += len(node.part)
            ahead = size - int(np.searchsorted(ranks, node.part[-1], "right"))
            most = shared + min(ahead, node.most - depth)
            if (100 + percent) * most < percent * (size + node.least):
                continue
            if node.sets and (100 + percent) * shared >= percent * (size + depth):
                other = self.component(node.sets[0])
                if other != self.component(i):
                    found.append(node.sets[0])
                    self.parent[self.component(i)] = other
            following = node.below.get(int(ranks[size - ahead])) if ahead else None
            todo += [(child, shared, depth) for child in node.below.values() if child is not following]
            if following:
                todo.append((following, shared, depth))  # the likeliest path first
        return found

    def _store(self, i: int, ranks: np.ndarray) -> None:
        node, at, size = self.root, 0, len(ranks)
        while at < size:
            child = node.below.get(int(ranks[at]))
            if child is None:
                child = node.below[int(ranks[at])] = _Node(ranks[at:], size, i)
                node, at = child, size
                break
            length = min(len(child.part), size - at)
            differ = np.flatnonzero(child.part[:length] != ranks[at : at + length])
            same = int(differ[0]) if len(differ) else length
            if same < len(child.part):
                upper = _Node(child.part[:same], child.least, child.owner)
                upper.most = child.most
                child.part = child.part[same:]
                upper.below[int(child.part[0])] = child
                node.below[int(ranks[at])] = child = upper
            child.least, child.most = min(child.least, size), max(child.most, size)
            if child.owner >= 0 and self.component(child.owner) != self.component(i):
                child.owner = -1
            node, at = child, at + same
        node.sets.append(i)


def _lacking(size: int, percent: int) -> int:
    """How many n-grams of a set may be missing from a similar one."""
    return size * (100 - percent) // 100


def link_sets(sets: list[np.ndarray], percent: int, known: list[int] | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect each component (by position); sets of
    equal ``known`` component are connected already."""
    known = known or list(range(len(sets)))
    if len(sets) < 2:
        return []
    ends = np.cumsum([0, *map(len, sets)])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), "i8")
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    shared = int((counts > 1).sum())  # ranks below are in two sets or more
    ranked = [np.sort(rank[codes[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
    # Similar sets share one of their rarest n-grams: only sets that such
    # n-grams connect go into a tree together.
    near = PrefixTree(0, percent)
    near.parent = {i: i for i in range(len(sets))}
    holder: dict[int, int] = {}
    for i, r in enumerate(ranked):
        rarest = r[len(r) - _lacking(len(r), percent) - 1 :]
        for gram in rarest[rarest < shared].tolist():
            near.parent[near.component(i)] = near.component(holder.setdefault(gram, i))
    groups: dict[int, list[int]] = {}
    for i in range(len(sets)):
        groups.setdefault(near.component(i), []).append(i)
    links = []
    for members in groups.values():
        if len(members) > 1:
            tree = PrefixTree(len(counts), percent)
            links += [(i, j) for i in members for j in tree.add(i, ranked[i], known[i])]
    return links


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([_mixed(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64).view("i8")


def size_bands(percent: int) -> np.ndarray:
    """The size at which each band of sizes starts.  Similar sets lie in the same
    band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def region_keys(grams: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, at least one of which every similar set has, too.

    The range of hashes is cut into more regions than there are n-grams in which
    similar sets may differ, so they agree on the rest, ``spare`` regions or more.
    The smallest ``spare`` - 1 regions can be left out: what remains of the others
    is still in both sets, and whole groups of n-grams rarely agree by chance."""
    found = [np.empty(0, np.uint64)]
    mixed = _mixed(grams + np.uint64(1))
    band = int(np.searchsorted(bands, len(grams), "right"))
    # Two sets meet in the band of the smaller one.
    for side in (band - 1, band) if len(grams) else ():
        differing = int(bands[side] - 1) * (100 - percent) // percent
        if not differing:
            continue  # only equal sets are similar
        spare = differing // 4 + 1
        regions = differing + spare
        at = ((grams >> np.uint64(32)) * np.uint64(regions)) >> np.uint64(32)
        sizes = np.bincount(at.astype("i8"), minlength=regions)
        used = np.flatnonzero(sizes)
        sums = np.add.reduceat(mixed, np.cumsum(sizes[used]) - sizes[used])
        least = np.partition(sizes, spare - 1)[spare - 1]
        salt = _mixed(np.array([side], np.uint64) * np.uint64(_STEP))
        found.append(_mixed(sums + used.astype(np.uint64) * np.uint64(_STEP) + salt)[sizes[used] >= least])
        if not least:
            found.append(salt)  # similar sets may agree on empty regions alone
    return np.concatenate(found)


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (a hash of the whole
    set) and ``keys`` (see ``region_keys``)."""
    percent = min(percent, 99)
    bands = size_bands(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py(), n) for t in batch.column("text")]
            keys = [region_keys(s, bands, percent).view("i8") for s in sets]
            ends = np.cumsum([0, *map(len, keys)])
            wholes = _set_keys(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(wholes),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                ],
                names=["doc_id", "n_shingles", "set_key", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key long, keys array<long>")


#: Keys are compared in so many passes, each over its share of the hash range,
#: which divides the disk that their shuffles take at once.
KEY_PASSES = 4


def _shared(keys: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``keys`` (``set_key``, ``key`` and more) whose key several sets
    have, with the ``first`` of these sets and the number ``n`` of rows; in passes."""
    for i in range(KEY_PASSES):
        some = keys.where(F.pmod("key", F.lit(KEY_PASSES)) == i)
        counts = some.groupBy("key").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last"), F.count("*").alias("n"))
        yield some.join(counts.where("first <> last").drop("last"), "key")


def _groups(signed: DataFrame) -> DataFrame:
    """``set_key`` and ``group`` of all sets that may be similar to another: sets
    with a common key are in one group."""
    found = []
    for shared in _shared(signed.select("set_key", F.explode("keys").alias("key"))):
        links = shared.select(F.col("set_key").alias("a"), F.col("first").alias("b"))
        found.append(written(links.where("a <> b").distinct(), "shared-keys"))
    links = reduce(DataFrame.unionByName, found)
    return connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("group"))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``set_key`` and ``keys``, hashes of the rarest n-grams, of ``sets`` (``set_key``,
    ``group``, ``n_shingles``, ``grams``).  N-grams are counted within their group.

    Each set leaves out as many of its more frequent n-grams as it can, so that any
    similar set still has one of the others.  N-grams of one set alone count as the
    rarest, but link nothing and need no row."""
    keys = sets.select("set_key", "n_shingles", "group", F.explode("grams").alias("gram"))
    keys = keys.select("set_key", F.col("n_shingles").cast("int").alias("size"), F.xxhash64("group", "gram").alias("key"))
    found = [written(shared.select("set_key", "size", "n", "key"), "shared-grams") for shared in _shared(keys)]
    # As a set, since repeated rows of a text repeat its n-grams.
    ranked = reduce(DataFrame.unionByName, found).groupBy("set_key", "size").agg(F.array_sort(F.collect_set(F.struct("n", "key"))).alias("ranked"))
    lacking = F.expr(f"int(size * {100 - percent}L div 100)")
    ranked = ranked.withColumn("rarest", lacking + 1 - (F.col("size") - F.size("ranked"))).where("rarest > 0")
    return written(ranked.select("set_key", F.slice("ranked", F.lit(1), F.col("rarest"))["key"].alias("keys")), "rarest-grams")


def _band(percent: int) -> Column:
    """Similar sets lie in the same or in neighbouring size bands."""
    return F.floor(F.log(F.col("n_shingles")) / F.lit(-np.log(percent / 100)))


def _parts(members: DataFrame, percent: int, block: int) -> DataFrame:
    """``members`` (``set_key``, ``group``, ``n_shingles`` and more) with the
    ``part`` of the group that each is compared in, the number of ``blocks`` of the
    part, and its ``leader``.  Members of large groups are in two parts."""
    total = members.groupBy("group").agg(F.sum("n_shingles").alias("total"))
    sides = F.when(F.col("total") > block, F.array(_band(percent), _band(percent) + 1)).otherwise(F.array(F.lit(-1).cast("long")))
    sided = members.join(total, "group").withColumn("side", F.explode(sides)).withColumn("part", F.xxhash64("group", "side"))
    parts = sided.groupBy("part").agg(
        F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"), F.min("set_key").alias("leader"), F.count("*").alias("n")
    )
    return sided.join(parts.where("n > 1").drop("n"), "part").drop("group", "total", "side")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_key"), F.col(blocks)).cast("int")


def _numbers(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _link_cells(cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the sets of each cell (``part``, ``low``, ``high``)."""

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("set_key")
        keys = cell["set_key"].to_numpy()
        pairs = link_sets([g.view(np.uint64) for g in cell["grams"]], percent, cell["known"].tolist())
        return pd.DataFrame([(keys[i], keys[j]) for i, j in pairs], columns=["a", "b"], dtype="i8")

    return written(cells.groupBy("part", "low", "high").applyInPandas(link, "a long, b long"), "set-links")


def _links(stored: DataFrame, percent: int, block: int) -> DataFrame:
    """Links that connect the components of ``stored``, the members of all parts
    with their n-grams."""
    everywhere = F.when(F.col("set_key") == F.col("leader"), _numbers("blocks")).otherwise(F.array(_block("blocks")))
    first = stored.select("part", "set_key", "grams", F.col("set_key").alias("known"), F.explode(everywhere).alias("low"), F.lit(0).alias("high"))
    links = _link_cells(first, percent)
    cut = stored.where("blocks > 1")
    if cut.isEmpty():
        return links
    # What the leader's component leaves over meets every block of its part.
    names = connected_components(links).withColumnRenamed("node", "set_key")
    known = cut.select("part", "set_key", "leader", "n_shingles").join(names, "set_key", "left")
    known = known.withColumn("known", F.coalesce("component", "set_key")).drop("component")
    leaders = known.where("set_key = leader").select("part", F.col("known").alias("led")).distinct()
    known = written(known.join(leaders, "part").withColumn("is_rest", F.col("known") != F.col("led")), "known-links")
    rests = known.where("is_rest").groupBy("part").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("rests"))
    left = cut.join(known.select("part", "set_key", "known", "is_rest").distinct(), ["part", "set_key"]).join(rests, "part")
    columns = ["part", "set_key", "grams", "known"]
    blocks = left.select(*columns, _block("blocks").alias("low"), F.explode(_numbers("rests")).alias("high"))
    rest = left.where("is_rest").select(*columns, _block("rests").alias("high"), F.explode(_numbers("blocks")).alias("low"))
    return links.unionByName(_link_cells(blocks.unionByName(rest), percent))


#: Size of the bitmap of document ids that all tasks get.
ID_BITS = 1 << 24


def _likely_in(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` isn't among ``members``: those
    that have no bit in a bitmap of hashed ids.  Their texts need no shuffle."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    placed = members.select(slot.alias("slot")).select(F.expr("slot div 64").alias("word"), F.expr("shiftleft(1L, int(slot % 64))").alias("bit"))
    words = placed.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    near = docs.withColumn("slot", slot).withColumn("word", F.expr("slot div 64")).join(F.broadcast(words), "word")
    return near.where("getbit(bits, int(slot % 64)) = 1").select(*docs.columns)


def _with_grams(docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """``members`` (``doc_id``, ``set_key`` and more) with the n-grams of their
    texts, ``grams``, in place of ``doc_id``."""
    likely = _likely_in(docs, members)
    others = [f for f in members.schema if f.name != "doc_id"]
    texts = likely.join(members, likely["doc_id"].eqNullSafe(members["doc_id"])).select(*[f.name for f in others], "text")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_set(t.as_py(), n) for t in batch.column("text")]
            # Another text may have the same document id.
            own = pa.array(_set_keys(found) == batch.column("set_key").to_numpy(zero_copy_only=False))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            grams = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, "u8"), *found]).view("i8")))
            yield batch.drop_columns(["text"]).append_column("grams", grams).filter(own)

    return texts.mapInArrow(with_sets, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in others], "grams array<long>"]))


def _regrouped(docs: DataFrame, members: DataFrame, n: int, percent: int, block: int) -> DataFrame:
    """``members`` with groups of more than ``block`` n-grams grouped again."""
    totals = members.groupBy("group").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > block).select("group")
    large = written(totals, "large-groups")
    if large.isEmpty():
        return members
    chained = written(members.join(large, "group"), "large-group-members")
    grams = written(_with_grams(docs, chained, n), "large-group-sets")
    again = chained.drop("group").join(_groups(_rarest(grams, percent)), "set_key")
    return members.join(large, "group", "left_anti").unionByName(again)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, block: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of the n-gram set), ``component_id``
    (smallest document id that links reach) and ``set_key`` (equal for equal
    sets) for every row of ``docs``; two documents link when
    100 * shared >= ``percent`` * all.  A task compares two blocks of about
    ``block`` n-grams at most."""
    ensure_importable(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with temporary_tables() as result:
        with temporary_tables() as keep:
            signed = written(_signatures(docs, n, percent), "signatures")
            sizes = keep(signed.drop("keys"), "set-sizes")
            full = sizes.where("n_shingles > 0")
            sets = keep(full.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "sets")
            members = keep(sets.join(_groups(signed), "set_key"), "groups")
        with temporary_tables() as keep:
            parts = keep(_parts(keep(_regrouped(docs, members, n, percent, block), "final-groups"), percent, block), "parts")
        stored = written(_with_grams(docs, parts, n), "ngram-sets")
        linked = connected_components(_links(stored, percent, block)).withColumnRenamed("node", "set_key")
        least = sets.select("set_key", "doc_id").join(linked, "set_key")
        names = least.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        by_set = sets.select("set_key", "doc_id").join(linked, "set_key", "left").join(names, "component", "left")
        by_set = by_set.select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
        component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
        return result(sizes.join(by_set, "set_key", "left").select("doc_id", "n_shingles", component, "set_key"), "near-duplicates")
