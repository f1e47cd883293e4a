"""Link documents whose word n-grams overlap, exactly, and group what is linked.

A text's set is its distinct runs of ``WIDTH`` words (fewer words make one run).  Two documents
link when their sets' Jaccard similarity is at least ``PERCENT`` per cent.

1. Documents with equal sets form a class, which is compared once.
2. Every n-gram's classes are counted.  Those of one class can be in no overlap, so a class
   without enough shared n-grams has no partner and leaves.
3. Sets are ordered by rising count.  Linked sets share an n-gram near their start (their prefix);
   what such n-grams connect is a cluster, and no link leaves one.
4. Each cluster is stored as a prefix tree: its sets in dictionary order, with the length that
   neighbours share.  A set is compared with the tree path by path.  Overlap counted on a shared
   path is kept, and a path ends where the rest cannot reach the required overlap.  Sets already
   connected are not compared again.
5. Clusters too large for one task are dealt into blocks.  Afterwards one set of each block's
   largest group, then every set outside the cluster's largest group, is compared with all sets
   that share an n-gram of its prefix.  These asking sets are dealt into parts, and a task holds one
   part and one block.  Only pairs already connected are left out, so no link between groups is lost.

NULL and empty texts have empty sets and link with nothing.  Documents need distinct ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerworks.llm.components import components
from layerworks.llm.lineage import checkpointed
from layerworks.llm.words import SPACED_LOWER, Words, mix, shingles, text_chunks

WIDTH = 5
PERCENT = 80
#: N-grams that a task packs, counts or compares at once.
PACK = 1 << 21
BUCKET = 1 << 17
BLOCK = 1 << 22


def text_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes."""
    words = Words(texts, SPACED_LOWER)
    runs = shingles(words.hashes, WIDTH)
    out = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= WIDTH:
            out.append(np.unique(runs[start : end - WIDTH + 1]))
        elif end > start:
            out.append(shingles(words.hashes[start:end], end - start))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out


def _class_of(grams: np.ndarray) -> int:
    return int(mix(np.array([grams.sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].view(np.int64))


def set_classes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and class, which equal sets share."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            sets = text_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_class_of, sets), pa.int64())],
                ["doc_id", "n_shingles", "class"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_shingles bigint, class bigint")


# Packed rows hold many n-grams: ``pack`` names the documents they come from, ``owners`` tells which
# of these each belongs to.  A pack's own row (bucket -1) lists its documents' classes and set sizes.
_PACKED = "bucket int, pack bigint, grams binary, owners binary, counts binary"
_NAMES = [c.split()[0] for c in _PACKED.split(", ")]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _NAMES)


def _sets_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    for _, texts in text_chunks(batches, "text"):
        yield [(_class_of(grams), grams) for grams in text_sets(texts)]


def _stored_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    for batch in batches:
        grams = [np.asarray(x.values).view(np.uint64) for x in batch.column("grams")]
        yield list(zip(batch.column("class").to_pylist(), grams))


def _pack_sets(bits: int, read: Callable):
    """Deal every class's n-grams into 2**bits buckets by hash; a task sends a class once."""

    def flush(pack: int, classes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(sets)
        sizes = np.fromiter(map(len, sets), dtype=np.uint32, count=len(sets))
        owners = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
        bucket = (grams >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        grams, owners = grams[order], owners[order]
        cuts = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
        rows = [
            (b, pack, grams[a:z].tobytes(), owners[a:z].tobytes(), None)
            for b, (a, z) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
            if z > a
        ]
        return _packed([(-1, pack, np.array(classes).tobytes(), sizes.tobytes(), None), *rows])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = TaskContext.get().partitionId() << 24
        seen: set[int] = set()
        classes, sets, held = [], [], 0
        for found in read(batches):
            for own, grams in found:
                if len(grams) and own not in seen:
                    seen.add(own)
                    classes.append(own)
                    sets.append(grams)
                    held += len(grams)
                if held >= PACK:
                    yield flush(pack, classes, sets)
                    classes, sets, held, pack = [], [], 0, pack + 1
        if held:
            yield flush(pack, classes, sets)

    return scan


def rows_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each key, from batches sorted by it."""
    held, last = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row[key] != last and held:
                yield last, held
                held = []
            last = row[key]
            held.append(row)
    if held:
        yield last, held


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send n-grams that several sets hold back to their packs, with their counts."""
    for bucket, rows in rows_by_key(batches, "bucket"):
        if bucket < 0:
            for row in rows:
                yield _packed([tuple(row[n] for n in _NAMES)])
            continue
        grams = np.concatenate([np.frombuffer(r["grams"], np.uint64) for r in rows])
        order = np.argsort(grams, kind="stable")
        ordered = grams[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.empty(len(grams), dtype=np.uint32)
        times = np.diff(np.append(first, len(grams)))
        counts[order] = np.repeat(times, times)
        out, at = [], 0
        for row in rows:
            size = len(row["grams"]) // 8
            own = counts[at : at + size]
            shared = own > 1
            if shared.any():
                owners = np.frombuffer(row["owners"], np.uint32)[shared]
                out.append((bucket, row["pack"], grams[at : at + size][shared].tobytes(), owners.tobytes(), own[shared].tobytes()))
            at += size
        if out:
            yield _packed(out)


def _collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classes with enough shared n-grams for a partner, rarest n-grams first."""
    for _, rows in rows_by_key(batches, "pack"):
        head = next(r for r in rows if r["bucket"] < 0)
        classes, sizes = np.frombuffer(head["grams"], np.int64), np.frombuffer(head["owners"], np.uint32)
        rows = [r for r in rows if r["bucket"] >= 0]
        if not rows:
            continue
        grams = np.concatenate([np.frombuffer(r["grams"], np.uint64) for r in rows])
        owners = np.concatenate([np.frombuffer(r["owners"], np.uint32) for r in rows])
        counts = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in rows])
        shared = np.bincount(owners, minlength=len(classes))
        able = (shared > 0) & (100 * shared >= PERCENT * sizes.astype(np.int64))
        chosen = able[owners]
        grams, owners, counts = grams[chosen], owners[chosen], counts[chosen]
        order = np.lexsort((grams, counts, owners))
        ends = np.cumsum(np.where(able, shared, 0))[able]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(classes[able]),
                pa.array(sizes[able].astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(grams[order].view(np.int64))),
            ],
            ["class", "size", "grams"],
        )


def comparable_sets(rows: DataFrame, total: int, read: Callable = _sets_of_texts) -> DataFrame:
    """One row per class that can have a partner: class, size, and its shared n-grams, rarest first.

    ``total`` is the number of n-grams of all rows; it sets the number of buckets.  ``read`` turns
    batches of rows into lists of classes with their n-grams.
    """
    bits = max(4, (total // BUCKET).bit_length())
    packed = rows.mapInArrow(_pack_sets(bits, read), _PACKED)
    counted = packed.repartition("bucket", F.when(F.col("bucket") < 0, F.col("pack"))).sortWithinPartitions("bucket")
    returned = counted.mapInArrow(_count_grams, _PACKED).repartition("pack").sortWithinPartitions("pack")
    sets = returned.mapInArrow(_collect_sets, "class bigint, size bigint, grams array<bigint>")
    # Copies in different tasks raised each other's counts alike; the rarest-first order of one will do.
    return sets.dropDuplicates(["class"])


def _prefixes(sets: DataFrame, *more: str) -> DataFrame:
    """The n-grams of which linked sets share one: class, gram."""
    size = F.col("size")
    prefix = size - F.ceil(size * PERCENT / 100) + 1 - (size - F.size("grams"))
    return sets.select("class", *more, F.explode(F.slice("grams", F.lit(1), F.greatest(prefix, F.lit(0)).cast("int"))).alias("gram"))


def _clusters(sets: DataFrame) -> DataFrame:
    """Clusters that no link leaves: class, cluster."""
    starts = _prefixes(sets)
    first = starts.groupBy("gram").agg(F.min("class").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = starts.join(first, "gram").select(F.col("class").alias("a"), "b").distinct()
    found = checkpointed(components(edges))
    roots = found.select(F.col("root").alias("class"), F.col("root").alias("cluster")).distinct()
    return found.select(F.col("node").alias("class"), F.col("root").alias("cluster")).unionByName(roots)


def compare(classes: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets of different groups, enough to connect every pair of groups that link.

    Only sets marked in ``asks`` are compared with the others.  ``groups`` is updated.
    """
    m = len(sets)
    order = sorted(range(m), key=lambda i: sets[i].astype(">i8").tobytes())
    tree = [sets[i] for i in order]
    lists = [s.tolist() for s in tree]
    sizes, classes, asks = sizes[order], classes[order], asks[order]
    group = groups[order]
    shared = np.zeros(m, dtype=np.int64)  # length of the path shared with the set before
    for i in range(1, m):
        k = min(len(tree[i]), len(tree[i - 1]))
        differ = tree[i][:k] != tree[i - 1][:k]
        shared[i] = differ.argmax() if differ.any() else k

    begins: dict[int, list[int]] = {}
    heads = []
    for i, grams in enumerate(lists):
        size = int(sizes[i])
        heads.append(grams[: max(0, len(grams) - -(-size * PERCENT // 100) + 1)])
        for gram in heads[-1]:
            begins.setdefault(gram, []).append(i)
    postings = {g: np.array(p) for g, p in begins.items() if len(p) > 1}

    links = []
    overlap = [0] * (max(map(len, lists), default=0) + 1)
    for q in np.flatnonzero(asks).tolist():
        near = np.zeros(m, dtype=bool)
        for gram in heads[q]:
            if gram in postings:
                near[postings[gram]] = True
        near &= group != group[q]
        near &= ~asks | (np.arange(m) > q)  # two asking sets meet once
        near &= (100 * sizes >= PERCENT * sizes[q]) & (100 * sizes[q] >= PERCENT * sizes)
        others = np.flatnonzero(near)
        if not len(others):
            continue
        common = np.minimum.reduceat(shared, np.stack([np.append(0, others[:-1] + 1), others + 1], 1).ravel()[:-1])[::2]
        own, size, depth = set(lists[q]), int(sizes[q]), 0
        for i, kept in zip(others.tolist(), common.tolist()):
            depth = min(depth, kept)
            if group[i] == group[q]:
                continue
            grams = lists[i]
            need = -(-PERCENT * (size + int(sizes[i])) // (100 + PERCENT))
            met, length = overlap[depth], len(grams)
            while met < need and met + length - depth >= need:
                met += grams[depth] in own
                depth += 1
                overlap[depth] = met
            if met >= need:
                links.append((int(classes[q]), int(classes[i])))
                group[group == group[i]] = group[q]
    groups[order] = group
    return links


_MEMBER = "cluster bigint, block int, class bigint, size bigint, grams array<bigint>, grp bigint, asks boolean"


def _arrays(table: pa.Table) -> tuple:
    table = table.combine_chunks()
    sets = [np.asarray(x.values) for x in table.column("grams").combine_chunks()] if table.num_rows else []
    column = lambda name: table.column(name).to_numpy()
    return column("class"), column("size"), sets, column("grp").copy(), column("asks").copy()


def _group_block(table: pa.Table) -> pa.Table:
    classes, sizes, sets, groups, asks = _arrays(table)
    compare(classes, sizes, sets, groups, asks)
    names, place = np.unique(groups, return_inverse=True)
    least = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(least, place, classes)
    return pa.table({"cluster": table.column("cluster"), "block": table.column("block"), "class": classes, "grp": least[place]})


def _link_blocks(table: pa.Table) -> pa.Table:
    links = compare(*_arrays(table))
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _meetings(members: DataFrame, asking: DataFrame) -> DataFrame:
    """The classes in ``asking`` by part, with the members they may link to by block; each (part, block) fits a task."""
    chosen = members.join(asking.select("class"), "class", "left_semi")
    parts = chosen.groupBy("cluster").agg(F.ceil(F.sum(F.size("grams")) / BLOCK).cast("int").alias("parts"))
    chosen = chosen.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")).drop("parts")
    asked, held = _prefixes(chosen, "part"), _prefixes(members, "block")
    blocks = asked.join(held.select("gram", "block").distinct(), "gram").select("class", "block").distinct()
    met = held.join(asked.select("gram", "part").distinct(), "gram").select("class", "part").distinct()
    queries = chosen.drop("block").join(blocks, "class").withColumn("asks", F.lit(True))
    return queries.unionByName(members.join(met, "class").withColumn("asks", F.lit(False)))


def _regroup(members: DataFrame, asking: DataFrame) -> DataFrame:
    """Groups after comparing the classes in ``asking`` with every set of their clusters."""
    links = _meetings(members, asking).groupBy("cluster", "part", "block").applyInArrow(_link_blocks, "a bigint, b bigint")
    group = members.select(F.col("class").alias("a"), F.col("grp").alias("b"))
    merged = components(links.unionByName(group)).withColumnRenamed("node", "class")
    return checkpointed(
        members.join(merged, "class", "left").withColumn("grp", F.coalesce("root", "class")).drop("root")
    )


def linked_classes(sets: DataFrame) -> DataFrame:
    """Classes of :func:`comparable_sets` with the smallest class each is connected to: class, grp."""
    placed = checkpointed(sets.join(_clusters(sets), "class"))
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum(F.size("grams")) / BLOCK).cast("int").alias("blocks"))
    members = (
        placed.join(blocks, "cluster")
        .withColumns({"block": F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"), "grp": F.col("class"), "asks": F.lit(True)})
        .drop("blocks")
    )
    grouped = checkpointed(
        members.groupBy("cluster", "block").applyInArrow(_group_block, "cluster bigint, block int, class bigint, grp bigint")
    )
    dealt = blocks.where("blocks > 1")
    if dealt.isEmpty():
        return grouped.select("class", "grp")

    many = placed.join(dealt.select("cluster"), "cluster", "left_semi").join(grouped.drop("cluster"), "class")
    counted = many.groupBy("cluster", "block", "grp").count()
    largest = Window.partitionBy("cluster", "block").orderBy(F.desc("count"), "grp")
    hubs = counted.withColumn("rank", F.row_number().over(largest)).where("rank = 1").select(F.col("grp").alias("class"))
    many = _regroup(many, hubs)
    main = many.groupBy("cluster", "grp").count().groupBy("cluster").agg(F.max_by("grp", "count").alias("main"))
    rest = many.join(main, "cluster").where("grp <> main").select("class")
    many = _regroup(many, rest)
    single = grouped.join(dealt.select("cluster"), "cluster", "left_anti")
    return single.select("class", "grp").unionByName(many.select("class", "grp"))


def linked_sets(sets: DataFrame) -> DataFrame:
    """Connect given sets (class, grams) that are similar enough: class, grp, the smallest class of its group."""
    total = sets.agg(F.sum(F.size("grams"))).first()[0] or 0
    return linked_classes(checkpointed(comparable_sets(sets.select("class", "grams"), total, _stored_sets)))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Every document's set size and component: doc_id, n_shingles, component_id (its smallest doc_id)."""
    classes = checkpointed(set_classes(docs))
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    sets = checkpointed(comparable_sets(docs.select("text"), total))
    grouped = (
        classes.where("n_shingles > 0")
        .join(linked_classes(sets), "class", "left")
        .select("doc_id", "n_shingles", F.coalesce("grp", "class").alias("grp"))
    )
    least = grouped.groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    alone = classes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(least, "grp").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without those linked to one of a smaller id; rows without an id stay.

    Rows that share an id but not their text are judged apart; copies of a row stay or go together.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    known = docs.where("doc_id is not null").select(key.alias("doc_id"), "text")
    extra = similar_documents(known).where("component_id < doc_id").select("doc_id.*")
    same = (docs["doc_id"] == extra["doc_id"]) & (F.xxhash64(docs["text"]) == extra["text_hash"])
    return docs.join(extra, same, "left_anti")
