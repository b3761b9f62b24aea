"""Group documents whose sets of word shingles are nearly equal (Jaccard similarity join).

The join works on groups of similar documents, not on pairs:

1. Documents with equal sets become one.
2. Two similar sets share several of their rarest shingles, so only those are
   shuffled. Each set joins the first set that holds most of its rare shingles,
   if the two are similar. This partitions similar documents into groups; those
   that miss the similarity form one loose group for each first set.
3. A set that shares enough rare shingles with another group becomes a query to
   it. The group's token union bounds how much any member can overlap the query;
   only groups that pass the bound are opened and compared member by member.
4. Links of both steps are joined into components.

Every link between different groups is found: step 3 leaves out only pairs that
cannot be similar. Groups are opened in blocks of ``BLOCK_SETS`` members against
``BLOCK_QUERIES`` queries, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectlake.llm.text import shingle_sets, text_slices
from inspectlake.operators.graph import connected_components
from inspectlake.workspace import stored

#: Shared rare shingles that a pair must have (fewer for tiny sets).
SHARED = 5
BLOCK_SETS = 256
BLOCK_QUERIES = 256
#: Shingles that many texts hold are put last in the order of rarity. The list's length affects speed only.
COMMON_SHINGLES = 200_000
COUNTING_BLOCK = 4_000_000
ID_FILTER_WORDS = 1 << 18


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any set at least ``percent`` similar."""
    return -(-percent * n // 100)


def common_shingles(docs: DataFrame, size: int, limit: int = COMMON_SHINGLES) -> np.ndarray:
    """Sorted hashes of shingles that occur in many documents, counted over blocks of the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        n = 0

        def repeated() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 3
            columns = [pa.array(found[often].view(np.int64)), pa.array(counts[often])]
            return pa.RecordBatch.from_arrays(columns, names=["token", "n"])

        for batch in batches:
            for _, data, offsets in text_slices(batch):
                sets = shingle_sets(data, offsets, size)
                held += sets
                n += sum(map(len, sets))
                if n >= COUNTING_BLOCK:
                    yield repeated()
                    held, n = [], 0
        if held:
            yield repeated()

    counted = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n"), "token").limit(limit)
    return np.sort(np.array([r.token for r in most.toLocalIterator()], np.int64).view(np.uint64))


def rare_shingles(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """(doc_id, n, same, rare): set size, digest of the set, and its rarest shingles, enough to find every partner."""
    shared = docs.sparkSession.sparkContext.broadcast(common)  # at most COMMON_SHINGLES values

    def rarest(tokens: np.ndarray) -> np.ndarray:
        n, common = len(tokens), shared.value
        least = least_overlap(n, percent)
        keep = n - least + min(SHARED, least)
        if len(common):
            at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
            often = common[at] == tokens
            tokens = np.concatenate([tokens[~often], tokens[often]])
        return tokens[:keep]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch):
                sets = shingle_sets(data, offsets, size)
                rare = [rarest(s) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
                columns = [
                    batch.column("doc_id").slice(row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare).view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "same", "rare"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n long, same binary, rare array<long>")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id may be in ``ids``, by a bitmap of fixed size; few others pass."""
    bits = F.pmod(F.xxhash64("doc_id"), F.lit(ID_FILTER_WORDS * 64))
    word, bit = F.floor(bits / 64).cast("int").alias("_word"), F.pmod(bits, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = ids.select(word, mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    bitmap = F.broadcast(stored(bitmap))  # at most ID_FILTER_WORDS rows
    return docs.withColumns({"_word": word, "_mask": mask}).join(bitmap, "_word").where(
        F.col("_bits").bitwiseAND(F.col("_mask")) != 0
    ).drop("_word", "_mask", "_bits")


def open_groups(docs: DataFrame, queries: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, linked): similar pairs of a query and a member of its group.

    Within a block, pairs that earlier pairs already connect are left out.

    ``queries`` and ``members`` are (group, doc_id) rows.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("_blocks"))
    asked = queries.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("_chunks"))
    plan = sizes.join(asked, "group")
    spread = F.xxhash64("doc_id")
    held = members.join(plan, "group").select(
        "group", "doc_id", F.lit(False).alias("asks"), F.pmod(spread, F.col("_blocks")).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("chunk")
    )
    asking = queries.join(plan, "group").select(
        "group", "doc_id", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"), F.pmod(spread, F.col("_chunks")).cast("int").alias("chunk")
    )
    work = stored(held.unionByName(asking))
    texts = with_ids(docs.select("doc_id", "text"), work.select("doc_id"))

    def compare(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        sets = [s for _, data, offsets in text_slices(batch) for s in shingle_sets(data, offsets, size)]
        ids, asks = batch.column("doc_id").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        inside = np.flatnonzero(~asks)
        lengths = np.array([len(sets[i]) for i in inside])
        tokens = np.concatenate([sets[i] for i in inside])
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], np.repeat(np.arange(len(inside)), lengths)[order]
        union, first = np.unique(tokens, return_index=True)
        ends = np.append(first[1:], len(tokens))
        found: list[tuple[int, int]] = []
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while node in above:
                above[node] = node = above.get(above[node], above[node])
            return node

        for i in np.flatnonzero(asks):
            query = sets[i]
            at = np.minimum(np.searchsorted(union, query), len(union) - 1)
            at = at[union[at] == query]
            if 100 * len(at) < percent * len(query):
                continue  # no member can be similar enough
            counts = ends[at] - first[at]
            places = np.repeat(first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            overlap = np.bincount(owner[places], minlength=len(inside))
            linked = 100 * overlap >= percent * (len(query) + lengths - overlap)
            for member in ids[inside[linked]].tolist():
                one, other = root(int(ids[i])), root(member)
                if one != other:
                    above[one] = other
                    found.append((int(ids[i]), member))
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["doc_id", "linked"])

    ready = work.join(texts, "doc_id").select("group", "block", "chunk", "doc_id", "asks", "text")
    return ready.groupBy("group", "block", "chunk").applyInArrow(compare, "doc_id long, linked long")


def _components(links: DataFrame) -> DataFrame:
    """(doc_id, component, component_size) of all documents in ``links``."""
    pairs = F.explode(F.array("doc_id", "linked")).alias("node")
    found = connected_components(links.select(pairs), links.select(pairs, F.col("linked").alias("group")))
    return found.withColumnRenamed("node", "doc_id")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents at least ``percent`` similar.

    Sets hold the distinct ``size``-word shingles of the text with A-Z in lower
    case; a shorter text's whole word sequence is one shingle. component_id is
    the least doc_id that links lead to. Null and wordless texts are linked with
    nothing. ``docs`` needs doc_id (unique) and text; other columns are ignored.
    """
    sketches = stored(rare_shingles(docs, size, percent, common_shingles(docs, size)))
    sets = stored(
        sketches.where("n > 0").groupBy("same").agg(F.min(F.struct("doc_id", "n", "rare")).alias("s")).select("same", "s.*")
    )
    tokens = sets.select("doc_id", "n", F.explode("rare").alias("token"))
    repeated = tokens.groupBy("token").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n_sets"))
    postings = stored(tokens.join(repeated.where("n_sets > 1").drop("n_sets"), "token"))
    enough = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))

    # Each set asks the first set that shares most of its rare shingles.
    shared = postings.where("first <> doc_id").groupBy("doc_id", "n", "first").agg(F.count(F.lit(1)).alias("shared"))
    leaders = stored(
        shared.where(F.col("shared") >= enough)
        .groupBy("doc_id")
        .agg(F.max(F.struct("shared", (-F.col("first")).alias("before"))).alias("best"))
        .select("doc_id", (-F.col("best.before")).alias("group"))
    )
    lone = leaders.select("group", F.col("group").alias("doc_id")).distinct()
    near = stored(open_groups(docs, leaders, lone, size, percent))
    groups = stored(_components(near))

    # Linked sets form one group (even number); sets that miss their leader's similarity form another (odd).
    placed = (
        postings.select("doc_id", "n")
        .distinct()
        .join(groups.select("doc_id", "component"), "doc_id", "left")
        .join(leaders.select("doc_id", F.col("group").alias("leader")), "doc_id", "left")
        .select("doc_id", "n", F.coalesce(F.col("component") * 2, F.col("leader") * 2 + 1, F.col("doc_id") * 2).alias("own"))
    )
    placed = stored(placed.join(placed.groupBy("own").agg(F.count(F.lit(1)).alias("own_size")), "own"))

    # Sets of the smaller group ask the larger one about their shared rare shingles; loose groups ask themselves.
    labelled = postings.select("doc_id", "token").join(placed, "doc_id")
    held = labelled.groupBy("token", "own", "own_size").agg(F.count(F.lit(1)).alias("_sets"))
    other = held.select("token", F.col("own").alias("group"), F.col("own_size").alias("group_size"), "_sets")
    itself = (F.col("group") == F.col("own")) & (F.col("own") % 2 != 0) & (F.col("_sets") > 1)
    asking = (
        labelled.join(other, "token")
        .where(itself | F.expr("struct(group_size, -group) > struct(own_size, -own)"))
        .groupBy("doc_id", "n", "group", "group_size")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= enough)
    )
    asked = leaders.select("doc_id", (F.col("group") * 2).alias("group"), F.lit(1).alias("group_size"))
    queries = stored(asking.join(asked, ["doc_id", "group", "group_size"], "left_anti").select("group", "doc_id"))
    members = placed.select(F.col("own").alias("group"), "doc_id").join(queries.select("group").distinct(), "group")
    far = stored(open_groups(docs, queries, members, size, percent))
    final = _components(near.unionByName(far)) if not far.isEmpty() else groups

    labels = sets.select("same", "doc_id").join(final, "doc_id", "left").select(
        "same", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketches.join(labels, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
