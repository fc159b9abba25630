"""Documents with nearly the same word shingles, found exactly, and their groups.

Shingles are hashed into a few groups, and each document is a point: its number
of shingles in each group. Two documents share at most the sum of the smaller
counts, so a tree over the points (an R-tree: each box keeps the largest count
of each group) finds all documents that can be alike enough, and only those
pairs are compared shingle by shingle.

A tree holds the documents that share one of their rarest shingles. Alike
documents always do: of the shingles in a common order, rare ones first, a
document needs to file only as many as may be missing from its partner, and one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import texts
from feeledger.session import scratch_path
from feeledger.sources.tables import read_table

GROUPS = 32
# Groups of the finer counts that tell apart documents which are nearly alike enough.
FINE = 512
# Points in a box of the tree.
BOX = 32
# Widespread shingles that are filed last; this bounds what every task is sent.
COMMON = 500_000
# Shingles that a task counts at once to find those.
COUNTED = 4_000_000
# Documents that one task compares; more that share a shingle are dealt into blocks of about this many.
BLOCK = 4096
# First filed shingles a point carries, so a pair that shares several is found once.
CARRIED = 8


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` words in a row for each text, and their offsets.

    A text of fewer words has one shingle of them all, one without words has none.
    """
    data, offsets = texts.utf8(column)
    data = texts.LOWER[data]
    starts, ends, at = texts.words(data, offsets)
    grams = texts.Rolling(texts.word_hashes(data, starts, ends), texts.WORD_BASE)
    owner, count = texts.owners(at), np.diff(at)
    first = np.arange(len(starts))
    length = np.minimum(count, size)[owner]
    first = first[first + length <= at[owner + 1]]
    hashes, owner = grams.of(first, first + length[first]), owner[first]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def set_names(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal ones."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(texts.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return texts.mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def filed(hashes: np.ndarray, at: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, as many as two alike sets need to meet, and their sets."""
    owner, size = texts.owners(at), np.diff(at)
    place = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
    widespread = common[place] == hashes if len(common) else np.zeros(len(hashes), bool)
    order = np.lexsort((hashes, widespread, owner))
    rank = np.arange(len(hashes)) - at[owner]
    first = rank < (size - -(-size * percent // 100) + 1)[owner]
    return hashes[order][first], owner[first]


class CountTree:
    """Points packed into boxes by size and counts, searched by the bound on the overlap."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.order = np.lexsort((*counts.T[:3], sizes))
        self.counts, self.sizes, self.percent = counts[self.order], sizes[self.order], percent
        heads = np.arange(0, len(sizes), BOX)
        self.most = np.maximum.reduceat(self.counts, heads, axis=0)
        self.least_size = np.minimum.reduceat(self.sizes, heads)

    def reach(self, counts: np.ndarray, sizes: np.ndarray, one: np.ndarray, size: int) -> np.ndarray:
        shared = np.minimum(counts, one).sum(axis=1, dtype=np.int64)
        return shared * (100 + self.percent) >= self.percent * (sizes + size)

    def pairs(self, groups: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Each point with the points before it that may be alike: those of other ``groups``,
        or without groups only the likeliest. Groups may be joined during the search."""
        for i in range(1, len(self.sizes)):
            one, size = self.counts[i], self.sizes[i]
            boxes = np.arange(i // BOX + 1)
            if len(boxes) > 2:
                boxes = boxes[self.reach(self.most[boxes], self.least_size[boxes], one, size)]
            near = (boxes[:, None] * BOX + np.arange(BOX)).ravel()
            near = near[near < i]
            if groups is not None:
                near = near[groups[self.order[near]] != groups[self.order[i]]]
            near = near[self.reach(self.counts[near], self.sizes[near], one, size)]
            if groups is None and len(near):
                near = near[[np.argmax(np.minimum(self.counts[near], one).sum(axis=1) / (self.sizes[near] + size))]]
            if len(near):
                yield self.order[i], self.order[near]


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that stand in a thousandth or more of some thousand documents, ``COMMON`` at most.

    They only set the order of filing, which speeds up the search and does not
    change its result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def often() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            many = times >= max(4, rows // 1000)
            return pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(times[many])], names=["shingle", "times"])

        for batch in batches:
            for part in texts.slices(batch, 0):
                held.append(shingle_sets(part.column(0), size)[0])
                rows += part.num_rows
                if sum(map(len, held)) >= COUNTED:
                    yield often()
                    held, rows = [], 0
        if held:
            yield often()

    rows = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle") \
        .agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(COMMON).select("shingle").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def group_counts(hashes: np.ndarray, most: int) -> bytes:
    """Counts of one set by group; a byte each, 255 for more.

    There are about as many groups as shingles, up to ``most``; a very large set has groups of up to 64 on average.
    """
    groups = max(GROUPS, min(most, 1 << len(hashes).bit_length()), 1 << (len(hashes) // 64).bit_length())
    return np.minimum(np.bincount((hashes % np.uint64(groups)).astype(np.int64), minlength=groups), 255).astype(np.uint8).tobytes()


class Counts:
    """Counts of many sets; long sets have more groups, which are folded to compare them with others."""

    def __init__(self, stored: list[bytes]):
        self.groups, self.place = np.array([len(x) for x in stored], np.int64), np.empty(len(stored), np.int64)
        self.coarse, self.of = np.empty((len(stored), GROUPS), np.int32), {}
        for groups in np.unique(self.groups).tolist():
            at = np.flatnonzero(self.groups == groups)
            counts = np.frombuffer(b"".join([stored[i] for i in at]), np.uint8).reshape(-1, groups).astype(np.int32)
            counts[counts == 255] = 1 << 16
            self.place[at], self.of[groups] = np.arange(len(at)), counts
            self.coarse[at] = counts.reshape(len(at), -1, GROUPS).sum(axis=1)

    def reach(self, i: np.ndarray, j: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
        """False for pairs of long sets whose own counts show that they are not alike."""
        near = np.ones(len(i), bool)
        least = np.minimum(self.groups[i], self.groups[j])
        for groups in np.unique(least[least > GROUPS]).tolist():
            of_both = np.flatnonzero(least == groups)
            for at in range(0, len(of_both), 1 + (1 << 22) // groups):
                pair = of_both[at:at + 1 + (1 << 22) // groups]
                shared = np.minimum(self.folded(i[pair], groups), self.folded(j[pair], groups)).sum(axis=1, dtype=np.int64)
                near[pair] = shared * (100 + percent) >= percent * (sizes[i[pair]] + sizes[j[pair]])
        return near

    def folded(self, rows: np.ndarray, groups: int) -> np.ndarray:
        out = np.empty((len(rows), groups), np.int32)
        for own in np.unique(self.groups[rows]).tolist():
            at = self.groups[rows] == own
            out[at] = self.of[own][self.place[rows[at]]].reshape(-1, own // groups, groups).sum(axis=1)
        return out


def may_be_alike(left: bytes, right: bytes, sizes: int, percent: int) -> bool:
    """The bound on the overlap over fine counts; the longer list is folded to the shorter one."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (left, right))
    if max(a.max(), b.max()) == 255:
        return True
    groups = min(len(a), len(b))
    shared = np.minimum(a.reshape(-1, groups).sum(axis=0), b.reshape(-1, groups).sum(axis=0)).sum()
    return (100 + percent) * shared >= percent * sizes


def carried_lists(column: pa.Array) -> np.ndarray:
    """The first filed shingles of each point in rows of one length, with fillers that meet no other."""
    length = column.value_lengths().to_numpy()
    carried = np.arange(len(column) * CARRIED).reshape(-1, CARRIED)
    carried[np.arange(CARRIED) < length[:, None]] = column.flatten().to_numpy()
    return carried


def key_ranges(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return zip(heads.tolist(), np.append(heads[1:], len(keys)).tolist())


def unsettled(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Members of a key whose counts allow that they are alike to a member of another group (``top``).

    Each member comes once for a key, however many such partners it has.
    """
    for batch in texts.whole_groups(batches, "key"):
        keys, shingle, sizes, top = (batch.column(c).to_numpy() for c in ("key", "shingle", "n_shingles", "top"))
        stored, carried = Counts(batch.column("counts").to_pylist()), carried_lists(batch.column("carried"))
        marked, held, pairs = np.zeros(len(keys), bool), [], 0

        def mark() -> None:
            a, b = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            for at in range(0, len(a), 100_000):
                i, j = a[at:at + 100_000], b[at:at + 100_000]
                both = (carried[i][:, :, None] == carried[j][:, None, :]).any(axis=2)
                here = ~both.any(axis=1) | (carried[i, both.argmax(axis=1)] == shingle[i])  # else the pair meets under another shingle
                i, j = i[here], j[here]
                near = stored.reach(i, j, sizes, percent)
                marked[i[near]] = marked[j[near]] = True

        for head, end in key_ranges(keys):
            for i, near in CountTree(stored.coarse[head:end], sizes[head:end], percent).pairs(top[head:end]):
                near = near + head
                if marked[head + i]:
                    near = near[~marked[near]]
                held.append((np.full(len(near), head + i), near))
                pairs += len(near)
                if pairs >= 100_000:
                    mark()
                    held, pairs = [], 0
        if held:
            mark()
        yield batch.select(["key", "set", "top"]).filter(pa.array(marked))


def joining_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join all groups (``top``) of a key with alike members.

    Members are compared by their shingles. Two groups that a link has joined are
    one from then on, so a key has fewer links than members.
    """
    for batch in texts.whole_groups(batches, "key"):
        names, top, lists = batch.column("set").to_numpy(), batch.column("top").to_numpy().copy(), batch.column("shingles")
        sizes, hashes = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy().view(np.uint64)
        at = np.concatenate([[0], np.cumsum(sizes)])
        links = []
        for head, end in key_ranges(batch.column("key").to_numpy()):
            size, first = sizes[head:end], at[head:end] - at[head]
            different, code = np.unique(hashes[at[head]:at[end]], return_inverse=True)
            owner = np.repeat(np.arange(end - head), size)
            counts = np.bincount(owner * GROUPS + (different[code] % np.uint64(GROUPS)).astype(np.int64), minlength=(end - head) * GROUPS)
            group, has = top[head:end], np.zeros(len(different), bool)
            for i, near in CountTree(counts.reshape(-1, GROUPS), size, percent).pairs(group):
                own = code[first[i]:first[i] + size[i]]
                has[own] = True
                starts = np.cumsum(size[near]) - size[near]
                theirs = np.repeat(first[near] - starts, size[near]) + np.arange(size[near].sum())
                shared = np.add.reduceat(has[code[theirs]].astype(np.int64), starts)
                has[own] = False
                alike = near[(100 + percent) * shared >= percent * (size[near] + size[i])]
                others, one_of = np.unique(group[alike], return_index=True)
                group[np.isin(group, others)] = group[i]
                links += [(names[head + i], names[head + j]) for j in alike[one_of]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def alike_pairs(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sets of the documents, and links between sets that are alike.

    ``docs`` has ``doc`` and ``text``. Returns (doc, set, n_shingles) for each
    document with shingles, and pairs (a, b) of linked sets, enough of them to connect every set with all that it reaches.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_shingles(docs, size))
    folder = scratch_path(spark, "near-copies")

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 1):
                hashes, at = shingle_sets(part.column(1), size)
                count = np.diff(at)
                shingle, owner = filed(hashes, at, common.value, percent)
                lists = np.searchsorted(owner, np.arange(len(count) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(set_names(hashes, at)), pa.array(count),
                     *(pa.array([group_counts(hashes[a:b], most) for a, b in zip(at[:-1], at[1:])], pa.binary()) for most in (GROUPS, FINE)),
                     pa.ListArray.from_arrays(pa.array(lists), pa.array(shingle.view(np.int64)))],
                    names=["doc", "set", "n_shingles", "counts", "fine", "filed"])

    docs.mapInArrow(points, "doc long, set long, n_shingles long, counts binary, fine binary, filed array<long>") \
        .where("n_shingles > 0").write.parquet(f"{folder}/points")
    points_ = spark.read.parquet(f"{folder}/points")
    points_.dropDuplicates(["set"]).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    entries = distinct.select("set", F.explode("filed").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("members")).where("members > 1")
    entries.join(shared, "shingle").write.parquet(f"{folder}/meeting")
    meeting = spark.read.parquet(f"{folder}/meeting")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block = F.pmod(F.hash("set"), blocks)

    def key(*block: Column) -> Column:
        return F.when(F.col("members") > BLOCK, F.xxhash64("shingle", *block)).otherwise(F.col("shingle"))

    def placed(members: DataFrame, counts: str, *more: str) -> DataFrame:
        """The members of each key beside each other, with their counts."""
        return members.join(distinct.select("set", "n_shingles", F.col(counts).alias("counts"), F.slice("filed", 1, CARRIED).alias("carried")), "set") \
            .select("key", "shingle", "set", "n_shingles", "counts", "carried", *more).repartition("key").sortWithinPartitions("key", "shingle")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.whole_groups(batches, "key"):
            keys, shingle, names, sizes = (batch.column(c).to_numpy() for c in ("key", "shingle", "set", "n_shingles"))
            stored, carried = Counts(batch.column("counts").to_pylist()), carried_lists(batch.column("carried"))
            counts = stored.coarse
            heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            ends = np.append(heads[1:], len(shingle))
            end_of = np.repeat(ends, ends - heads)
            small = np.repeat(ends - heads <= BOX, ends - heads)
            found = []
            for step in range(1, BOX):  # groups that fit in one box: neighbours at each distance
                i = np.flatnonzero(small & (np.arange(len(shingle)) + step < end_of))
                if not len(i):
                    break
                shared = np.minimum(counts[i], counts[i + step]).sum(axis=1)
                found.append((near := i[shared * (100 + percent) >= percent * (sizes[i] + sizes[i + step])], near + step))
            for head, end in zip(heads, ends):
                if end - head > BOX:
                    found += [(np.full(len(near), head + i), head + near) for i, near in
                              CountTree(counts[head:end], sizes[head:end], percent).pairs()]
            i, j = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1))
            for at in range(0, len(i), 100_000):
                a, b = i[at:at + 100_000], j[at:at + 100_000]
                both = (carried[a][:, :, None] == carried[b][:, None, :]).any(axis=2)
                first = carried[a, both.argmax(axis=1)]
                once = ~both.any(axis=1) | (first == shingle[a])  # else another common shingle reports the pair
                once |= end_of[a] - a > BOX
                once[once] = stored.reach(a[once], b[once], sizes, percent)
                a, b = names[a[once]], names[b[once]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 1):
                hashes, at = shingle_sets(part.column(1), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_names(hashes, at)), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    names=["set", "shingles"])

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, sizes = (batch.column(c).to_pylist() for c in ("left", "right", "sizes"))
            near = [may_be_alike(*x, percent) for x in zip(left, right, sizes)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def shingles_of(sets: DataFrame, step: str) -> DataFrame:
        """The shingles of each of the sets, made anew from one document that has it."""
        wanted = sets.distinct().join(distinct.select("set", "doc"), "set")
        docs.join(wanted.select("doc"), "doc", "left_semi").mapInArrow(contents, "set long, shingles array<long>") \
            .write.parquet(f"{folder}/sets-{step}")
        return spark.read.parquet(f"{folder}/sets-{step}")

    def verified(rough: DataFrame) -> DataFrame:
        """Those of the pairs that are alike, first by fine counts and then by their shingles."""
        rough.join(fine.toDF("a", "size", "left"), "a").join(fine.toDF("b", "other", "right"), "b") \
            .select("a", "b", "left", "right", (F.col("size") + F.col("other")).alias("sizes")) \
            .mapInArrow(narrow, "a long, b long").write.parquet(f"{folder}/pairs")
        pairs = spark.read.parquet(f"{folder}/pairs")
        sets = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("set")), "pairs")
        common = F.size(F.array_intersect("left", "right"))
        pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b") \
            .where((100 + percent) * common >= percent * (F.size("left") + F.size("right"))).select("a", "b") \
            .write.parquet(f"{folder}/links")
        return spark.read.parquet(f"{folder}/links")

    fine = distinct.select("set", "n_shingles", "fine")
    rough = placed(meeting.withColumn("key", key(block)), "counts").mapInArrow(search, "a long, b long")
    # The blocks of a very large group are tied together by its first and last member.
    huge = meeting.where(F.col("members") > BLOCK)
    ends = huge.groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high"))
    tied = huge.join(ends, "shingle").select("set", F.explode(F.array("low", "high")).alias("end")).where("set <> end") \
        .select(F.least("set", "end").alias("a"), F.greatest("set", "end").alias("b"))
    links = verified(rough.union(tied).distinct())
    # In a large tree every document has been compared with its likeliest partner only. Now that
    # most of it is grouped, members of different groups are compared. Many of a family are almost alike
    # enough; finer counts leave out most of those, and the shingles of the others decide where they meet.
    large = meeting.where(F.col("members") > BOX)
    if large.isEmpty():
        return points_.select("doc", "set", "n_shingles"), links
    large.join(components(links).withColumnRenamed("member", "set"), "set", "left").withColumn("top", F.coalesce("top", "set")) \
        .write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")
    several = large.groupBy("shingle").agg(F.min("top").alias("low"), F.max("top").alias("high")).where("low < high")
    # Every two blocks of a group meet under a key of their own.
    other = F.explode(F.when(F.col("members") > BLOCK, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.lit(0))))
    rest = large.join(several.select("shingle"), "shingle", "left_semi").withColumn("other", other) \
        .withColumn("key", key(F.least(block, "other"), F.greatest(block, "other")))
    placed(rest, "fine", "top").mapInArrow(lambda batches: unsettled(batches, percent), "key long, set long, top long") \
        .write.parquet(f"{folder}/unsettled")
    open_ = spark.read.parquet(f"{folder}/unsettled")
    # Documents that share an id can give one set twice.
    sets = shingles_of(open_.select("set"), "unsettled").dropDuplicates(["set"])
    open_.join(sets, "set").repartition("key").sortWithinPartitions("key") \
        .mapInArrow(lambda batches: joining_links(batches, percent), "a long, b long").write.parquet(f"{folder}/more")
    return points_.select("doc", "set", "n_shingles"), links.union(spark.read.parquet(f"{folder}/more"))


def components(links: DataFrame) -> DataFrame:
    """Smallest member (``top``) of the group of linked members for each ``member`` of ``links`` (a, b).

    Every round, each member takes the smallest top around it and then that
    one's own top, so long chains close in a few rounds.
    """
    spark, folder = links.sparkSession, scratch_path(links.sparkSession, "groups")
    both = links.select("a", "b").union(links.select("b", "a"))
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("member"), F.least("a", "b").alias("top")) \
        .write.parquet(f"{folder}/0")
    step = 0
    while True:
        tops = spark.read.parquet(f"{folder}/{step}")
        around = both.join(tops, both["b"] == tops["member"]).groupBy("a").agg(F.min("top").alias("near"))
        nearer = tops.join(around, tops["member"] == around["a"]).select("member", F.col("top").alias("old"), F.least("top", "near").alias("top"))
        jump = tops.select(F.col("member").alias("top"), F.col("top").alias("beyond"))
        nearer.join(jump, "top", "left").select("member", F.least("top", "beyond").alias("top"), "old") \
            .write.parquet(f"{folder}/{step + 1}")
        step += 1
        if spark.read.parquet(f"{folder}/{step}").where("top < old").isEmpty():
            return spark.read.parquet(f"{folder}/{step}").select("member", "top")


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                      keep: list[str] | None = None) -> DataFrame:
    """Return ``row`` (the kept columns), ``n_shingles`` and ``component_id`` for each document.

    Two documents link when they share ``percent`` of all their distinct
    shingles of ``size`` words or more; ``component_id`` is the smallest id that
    a document reaches over links. Null and empty texts have no shingles and
    link with nothing. Rows without an id stay alone and have no group; rows
    that share an id are one document. No pair is left out, however large a group is.
    """
    rows = docs.select(F.struct(*[texts.quoted(c) for c in (docs.columns if keep is None else keep)]).alias("row"),
                       texts.quoted(doc_id).cast("long").alias("doc"))
    named, links = alike_pairs(docs.select(texts.quoted(doc_id).cast("long").alias("doc"), texts.quoted(text).alias("text"))
                               .where("doc IS NOT NULL"), size, percent)
    smallest = named.groupBy("set").agg(F.min("doc").alias("doc"))
    linked = components(links)
    # Sets are grouped by name; a group's id is the smallest document of any of its sets.
    of_set = smallest.join(linked.withColumnRenamed("member", "set"), "set", "left").withColumn("top", F.coalesce("top", "set"))
    of_top = of_set.groupBy("top").agg(F.min("doc").alias("component_id"))
    answer = named.join(of_set.select("set", "top"), "set").join(of_top, "top") \
        .groupBy("doc").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
    return rows.join(answer, "doc", "left").select(
        "row", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def run_group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document whose 3-word shingles are nine tenths alike."""
    return group_near_copies(read_table(spark, sf_dir, "documents"), size=3, percent=90, keep=["doc_id"]) \
        .select("row.doc_id", "n_shingles", "component_id")
