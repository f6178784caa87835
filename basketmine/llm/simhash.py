"""SimHash fingerprints and exact near-duplicate groups through vantage-point trees.

Two fingerprints link when they differ in at most ``max_bits`` of 64 bits;
groups are the connected components of the links.

The search never compares everything with everything. Links at ``max_bits``
split over two halves of the fingerprint leave at most ``max_bits // 2``
differing bits in one half, so one vantage-point tree per half routes
fingerprints by their Hamming distance to vantage fingerprints. By the
triangle inequality only fingerprints within that small radius of a boundary
belong to the shards on both sides. A tree is fitted on a sample of bounded
size, so its shards grow with the input; each shard that is still too large gets a
tree of its own, level by level. Inside a shard of the right size the same
splitting goes on over all 64 bits until the pieces are small enough to compare
directly.

Exact copies share one fingerprint, which is searched once. A shard emits links
that span each group it sees, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.groups import connect
from basketmine.session import written

SEED = 42
#: Masks of the two halves that have a routing tree each.
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
#: Fingerprints a shard should hold.
SHARD_SIZE = 2000
#: A routing tree is fitted on about this many distinct fingerprints at most; all fingerprints are routed.
SAMPLE_SIZE = 20_000
#: Fewer sampled fingerprints than this can't tell how to split a shard.
FEWEST_SAMPLED = 16
#: Fingerprints of an oversized shard that one task routes on.
ROUTED_AT_ONCE = 1_000_000
#: Pieces up to this size are compared directly.
DIRECT = 512
#: A split whose two sides together hold more than this share of the whole separates too little to go on.
MOST_OVERLAP = 1.4
#: A fingerprint that more than one in this many rows share is frequent, so fewer than this many can be.
FREQUENT = 1000
#: Shingles whose bits are counted at once, which bounds the memory a very long text needs.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs of other characters than ASCII white space, with A-Z
    lower-cased. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(k)))
    ones, n = np.zeros(64, np.int64), len(words) - k + 1
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, np.dtype(">u8"), min(SHINGLES_AT_ONCE, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(df: DataFrame, text: str, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of column ``text`` as a signed 64-bit integer."""
    @F.pandas_udf("bigint")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in part], np.uint64).view(np.int64))

    return df.withColumn(name, prints(F.col(text)))


@dataclass
class Split:
    """A vantage fingerprint; ``near`` takes distances up to ``cut + radius``, ``far`` those above ``cut``."""
    vantage: np.uint64
    cut: int
    near: Split | Leaf
    far: Split | Leaf


@dataclass
class Leaf:
    """A shard. ``parts`` above 1 says that it is dense and is searched in pairs of parts; 0 that it needs a tree of its own."""
    number: int
    parts: int


def halving(points: np.ndarray, mask: np.uint64, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and cut that separate ``points`` well, or None if none tried does."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        d = np.bitwise_count((points ^ vantage) & mask)
        for cut in {int(np.median(d)), int(np.median(d)) - 1}:
            near, far = np.count_nonzero(d <= cut + radius), np.count_nonzero(d > cut)
            cost = (near**2 + far**2) / len(points) ** 2
            if near + far <= MOST_OVERLAP * len(points) and max(near, far) < len(points) and (not best or cost < best[0]):
                best = cost, vantage, cut
    return best and best[1:]


def grow_tree(sample: np.ndarray, mask: np.uint64, radius: int, each: float, numbers: Iterator[int], size: int = SHARD_SIZE) -> Split | Leaf:
    """A routing tree over ``sample``, each point of which stands for ``each`` fingerprints, down to shards of ``size``."""
    expected = len(sample) * each
    if expected > size:
        if len(sample) < FEWEST_SAMPLED and each > 1:
            return Leaf(next(numbers), 0)
        if found := halving(sample, mask, radius):
            vantage, cut = found
            d = np.bitwise_count((sample ^ vantage) & mask)
            return Split(vantage, cut, grow_tree(sample[d <= cut + radius], mask, radius, each, numbers, size),
                         grow_tree(sample[d > cut], mask, radius, each, numbers, size))
    return Leaf(next(numbers), max(1, round(expected / (2 * size))))


def route(node: Split | Leaf, points: np.ndarray, mask: np.uint64, radius: int) -> Iterator[tuple[Leaf, np.ndarray]]:
    """The shards that each of ``points`` belongs to."""
    if not len(points):
        return
    if isinstance(node, Leaf):
        yield node, points
        return
    d = np.bitwise_count((points ^ node.vantage) & mask)
    yield from route(node.near, points[d <= node.cut + radius], mask, radius)
    yield from route(node.far, points[d > node.cut], mask, radius)


def components(points: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``points`` the smallest index in its group, by direct comparison in blocks of rows."""
    label = np.arange(len(points), dtype=np.int32)
    while True:
        new = label.copy()
        for i in range(0, len(points), DIRECT):
            near = np.bitwise_count(points[i:i + DIRECT, None] ^ points[None, :]) <= radius
            new[i:i + DIRECT] = np.where(near, new[None, :], np.int32(len(points))).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that span every group of ``points`` within ``radius`` bits, found by splitting further."""
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    if len(points) > DIRECT and (found := halving(points, every, radius)):
        vantage, cut = found
        d = np.bitwise_count(points ^ vantage)
        yield from links(points[d <= cut + radius], radius)
        yield from links(points[d > cut], radius)
        return
    label = components(points, radius)
    linked = label != np.arange(len(points))
    yield points[linked], points[label[linked]]


def needs_trees(node: Split | Leaf) -> bool:
    """Whether some shard of a tree needs a tree of its own."""
    return node.parts == 0 if isinstance(node, Leaf) else needs_trees(node.near) or needs_trees(node.far)


def to_shards(points: np.ndarray, tree: Split | Leaf, half: int, radius: int, above: str) -> pd.DataFrame:
    """Rows (half, shard, i, j, fp) that send ``points`` to their shards below the shard ``above``; i is -1 if a shard needs a tree."""
    names, ones, others, prints = [above], [np.empty(0, np.int32)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for leaf, found in route(tree, points, HALVES[half], radius):
        own = (found % np.uint64(1_000_003) % np.uint64(max(1, leaf.parts))).astype(np.int32)
        for other in range(leaf.parts) or [-1]:
            names.append(f"{above}.{leaf.number}")
            ones.append(np.minimum(own, np.int32(other)))
            others.append(np.maximum(own, np.int32(other)))
            prints.append(found.view(np.int64))
    return pd.DataFrame({"half": half, "shard": np.repeat(np.array(names, object), list(map(len, prints))),
                         "i": np.concatenate(ones), "j": np.concatenate(others), "fp": np.concatenate(prints)})


ROUTED = "half int, shard string, i int, j int, fp bigint"


def split_further(large: DataFrame, radius: int, shard_size: int, sample_size: int, at_once: int) -> DataFrame:
    """Route the fingerprints of shards that need a tree of their own.

    Every task that routes a part of a shard fits the same tree on the same
    sample of it, so neither a shard nor all trees have to fit into one place.
    """
    sizes = large.groupBy("half", "shard").agg(F.count("*").alias("total"))
    known = large.select("half", "shard", "fp").join(sizes, ["half", "shard"])
    parts = F.ceil(F.col("total") / at_once)
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "shard", "fp"), 11) / F.lit(float(1 << 53))
    # Under names of its own, since both sides come from one table.
    sampled = known.where(place * F.col("total") < sample_size).select(
        F.col("half").alias("of_half"), F.col("shard").alias("of_shard"), F.col("fp").alias("sampled"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("of_part"))

    def route_part(part: pd.DataFrame, sample: pd.DataFrame) -> pd.DataFrame:
        if part.empty:  # This part of the shard has no rows, only its copy of the sample.
            return pd.DataFrame(columns=["half", "shard", "i", "j", "fp"])
        half, shard, total = int(part["half"].iloc[0]), part["shard"].iloc[0], int(part["total"].iloc[0])
        points = np.sort(sample["sampled"].to_numpy(np.int64)).view(np.uint64)
        tree = grow_tree(points, HALVES[half], radius, total / max(1, len(points)), iter(range(1 << 30)), shard_size)
        return to_shards(part["fp"].to_numpy(np.int64).view(np.uint64), tree, half, radius, shard)

    dealt = known.withColumn("part", F.pmod(F.xxhash64("fp"), parts))
    return dealt.groupBy("half", "shard", "part").cogroup(
        sampled.groupBy("of_half", "of_shard", "of_part")).applyInPandas(route_part, ROUTED)


def near_links(prints: DataFrame, max_bits: int, *, shard_size: int = SHARD_SIZE, sample_size: int = SAMPLE_SIZE,
               at_once: int = ROUTED_AT_ONCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that span all groups; ``prints`` has one column ``fp`` without repeats."""
    spark = prints.sparkSession
    total = prints.count()
    sample = np.array([r.fp for r in prints.orderBy(F.xxhash64("fp")).limit(sample_size).collect()], np.int64).view(np.uint64)
    radius = max_bits // 2
    grown = [grow_tree(sample, mask, radius, total / max(1, len(sample)), iter(range(1 << 30)), shard_size) for mask in HALVES]
    trees = spark.sparkContext.broadcast(grown)

    def first_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for half, tree in enumerate(trees.value):
                yield to_shards(points, tree, half, radius, "")

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.unique(shard["fp"].to_numpy(np.int64)).view(np.uint64)
        found = [np.concatenate(x).view(np.int64) for x in zip(*links(points, max_bits))]
        return pd.DataFrame({"a": found[0], "b": found[1]})

    routed = ready = prints.mapInPandas(first_level, ROUTED)
    if any(map(needs_trees, grown)):
        routed = written(routed, "routed-fingerprints")
        ready = routed.where("i >= 0")
        while not (large := routed.where("i < 0")).isEmpty():
            routed = written(split_further(large, radius, shard_size, sample_size, at_once), "routed-fingerprints")
            ready = ready.union(routed.where("i >= 0"))
    return ready.groupBy("half", "shard", "i", "j").applyInPandas(search, "a bigint, b bigint")


def near_duplicates(df: DataFrame, *, key: str, text: str, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) of every row; the component is the smallest key its fingerprint reaches.

    Null and blank texts have fingerprint 0 and link like any other. Repeated
    rows stay repeated. Null keys get a component, but never name one unless
    all its keys are null. An empty table gives an empty result. Other columns
    are ignored.
    """
    prints = written(with_fingerprint(df.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", shingle_words, "fp")
                     .select("id", "fp"), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    roots = connect(near_links(distinct.select("fp"), max_bits))
    roots = roots.union(roots.select(F.col("root"), F.col("root")).distinct())
    members = distinct.join(roots, F.col("fp") == F.col("node")).select("fp", "root", "first")
    lowest = members.groupBy("root").agg(F.min("first").alias("component"))
    groups = distinct.join(members.select("fp", "root").join(lowest, "root").select("fp", "component"), "fp", "left")
    groups = written(groups.select("fp", F.coalesce("component", "first").alias("component_id"), "copies"), "fingerprint-groups")
    # Copies of a frequent fingerprint find their group where they are; a shuffle would gather them in one task.
    frequent = F.col("copies") > prints.count() / FREQUENT
    hot = F.broadcast(groups.where(frequent).drop("copies"))
    rest = prints.join(hot, "fp", "left_anti").join(groups.where(~frequent).drop("copies"), "fp")
    return prints.join(hot, "fp").unionByName(rest).select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")
