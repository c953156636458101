"""Near duplicates by min-max hashing, confirmed on full shingle sets.

Every hash function over a document's shingles yields two signature values, its minimum and its
maximum, so 64 values cost 32 hash functions. Sixteen bands of four values each propose groups: two
sets with a Jaccard similarity of 0.85 share a band with a probability above 0.99999, at 0.8 above
0.9997. Members of a group are then compared by their full sets, and only links that hold count.

Documents with equal sets are one node of the search, however many there are. Groups that several
bands propose alike are compared once, all members with each other.

A group of more than `BLOCK` members is split without losing a link. Each member is described by its
edits: the shingles in which it differs from those that most members have. Two alike members either have
no edit in common, and then both are like the member with the fewest edits, or they share one of their
rarest edits and meet again in the smaller group of all members with that edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.components import connected_components
from kpiforge.llm.frequent_keys import with_group_winner
from kpiforge.llm.known_ids import with_ids, without_ids
from kpiforge.llm.shingles import mix, shingle_sets
from kpiforge.llm.storage import stored
from kpiforge.sources.tables import read_table

BANDS, ROWS = 16, 4
BLOCK, BLOCK_VALUES = 256, 4_000_000
SAMPLE = 32  # members that show which shingles are usual in a large group; links do not depend on the choice
_FACTORS = mix(np.arange(1, BANDS * ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
_KEPT_BYTES = 5  # of each shingle hash when sets travel: two of 10,000 shingles agree by chance once in 10,000 pairs


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of each hash function over a set that is not empty."""
    low = np.full(len(_FACTORS), ~np.uint64(0))
    high = np.zeros(len(_FACTORS), np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        values = _FACTORS[:, None] * shingles[None, start : start + (1 << 14)]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.concatenate([low, high])


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * _FACTORS[0] + column)
    return keys.view(np.int64)


def _fingerprints(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch["text"], k):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(_band_keys(min_max_signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])

    return run


def _packed_sets(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [_packed(shingles) for shingles in shingle_sets(batch["text"], k)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    return run


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the sizes of all pairwise intersections."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    width = max(1, (1 << 22) // len(sets))
    total = np.zeros((len(sets), len(sets)))
    for low in range(0, len(values), width):
        part = slice(*np.searchsorted(columns, [low, low + width]))
        present = np.zeros((len(sets), min(width, len(values) - low)), np.float32)
        present[owners[part], columns[part] - low] = 1
        total += present @ present.T
    return total


def _clusters(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set that similar ones lead to."""
    sizes = np.array([len(s) for s in sets])
    common = common_sizes(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, first)
        if (lower == first).all():
            return first
        first = lower


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, _KEPT_BYTES)
    return np.pad(raw, ((0, 0), (0, 8 - _KEPT_BYTES))).view(np.uint64).ravel()


def _packed(shingles: np.ndarray) -> bytes:
    return np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :_KEPT_BYTES]).tobytes()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Key, ids, set sizes and shingles of each group, whose rows arrive one after another."""
    group, rows = None, []
    for batch in batches:
        names = zip(batch["key"].to_pylist(), batch["part"].to_pylist())
        for name, node, size, packed in zip(names, batch["doc_id"].to_pylist(), batch["n_shingles"].to_pylist(), batch["shingles"]):
            if rows and name != group:
                yield group[0], *map(np.array, list(zip(*rows))[:2]), [row[2] for row in rows]
                rows = []
            group = name
            rows.append((node, size, _unpacked(packed)))
    if rows:
        yield group[0], *map(np.array, list(zip(*rows))[:2]), [row[2] for row in rows]


def _verified_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare all members of each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, _, sets in _runs(batches):
            first = _clusters(sets, percent)
            far = first != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[first[far]]), pa.array(nodes[far])], ["a", "b"])

    return run


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each set into `parts` ranges of the shingle hash."""
    for batch in batches:
        for i, packed in enumerate(batch["shingles"]):
            row, shingles = batch.slice(i, 1), np.sort(_unpacked(packed))
            parts = row["parts"][0].as_py()
            bounds = [-(-part * (1 << 8 * _KEPT_BYTES) // parts) for part in range(1, parts)]
            for part, values in enumerate(np.split(shingles, np.searchsorted(shingles, np.array(bounds, np.uint64)))):
                yield pa.RecordBatch.from_arrays([row["key"], pa.array([part], pa.int64()), row["doc_id"], row["n_shingles"],
                                                  pa.array([_packed(values)], pa.binary())], ["key", "part", "doc_id", "n_shingles", "shingles"])


def _range_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that each pair of a group has in common within one range, and the sum of both whole sizes."""
    for key, nodes, sizes, sets in _runs(batches):
        common = np.triu(common_sizes(sets), 1)
        a, b = np.nonzero(common)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), key)), pa.array(nodes[a]), pa.array(nodes[b]),
                                          pa.array(common[a, b].astype(np.int64)), pa.array(sizes[a] + sizes[b])], ["key", "a", "b", "common", "total"])


def _compared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within groups of at most `BLOCK` members; sets too long for one task are compared range by range."""
    rows = members.withColumn("parts", F.ceil(F.col("values") / BLOCK_VALUES)).join(sets.hint("merge"), "doc_id")
    columns = "key", "part", "doc_id", "n_shingles", "shingles"
    short = rows.where("parts = 1").withColumn("part", F.lit(0).cast("long")).select(*columns)
    links = short.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_verified_links(percent), "a long, b long")
    if members.where(F.col("values") > BLOCK_VALUES).isEmpty():
        return links
    ranges = rows.where("parts > 1").select("key", "parts", "doc_id", "n_shingles", "shingles").mapInArrow(
        _hash_ranges, "key long, part long, doc_id long, n_shingles long, shingles binary")
    counts = ranges.repartition("key", "part").sortWithinPartitions("key", "part", "doc_id").mapInArrow(
        _range_counts, "key long, a long, b long, common long, total long")
    whole = counts.groupBy("key", "a", "b").agg(F.sum("common").alias("common"), F.any_value("total").alias("total"))
    return links.unionByName(whole.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


def _usual_shingles(table: pa.Table) -> pa.Table:
    """The shingles that sampled members of a group share, and how many have each."""
    sets = [np.unique(_unpacked(packed)) for packed in table["shingles"]]
    values, times = np.unique(np.concatenate(sets), return_counts=True)
    shared = times > min(1, len(sets) - 1)
    return pa.table({"key": table["key"].slice(0, 1), "sampled": pa.array([len(sets)], pa.int64()), "usual": pa.array([values[shared].tobytes()], pa.binary()),
                     "times": pa.array([times[shared].astype(np.int64).tobytes()], pa.binary())})


def rarest_edits(shingles: np.ndarray, usual: np.ndarray, times: np.ndarray, sampled: int, percent: int) -> tuple[int, np.ndarray]:
    """How far a set is from the usual one, and those of its edits of which alike sets share one.

    Two sets with a similarity of `percent` differ in at most (100 - percent) / percent of the size of either. So
    many edits of one may be missing in the other; the next one in a common order is shared, if any is. Two sets
    whose distances add up to zero or less are alike.
    """
    edits = np.setxor1d(shingles, usual[2 * times > sampled], assume_unique=True)
    distance = (100 + percent) * len(edits) - (100 - percent) * len(shingles)
    places = np.minimum(np.searchsorted(usual, edits), max(0, len(usual) - 1))
    seen = np.where(usual[places] == edits, times[places], 0) if len(usual) else np.zeros(len(edits), np.int64)
    order = np.lexsort((edits, np.minimum(seen, sampled - seen)))
    return distance, edits[order[: (100 - percent) * len(shingles) // percent + 1]]


def _edits(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances, edits = [], []
            for packed, sampled, usual, times in zip(batch["shingles"], batch["sampled"].to_pylist(), batch["usual"], batch["times"]):
                usual, times = ((np.frombuffer(usual.as_buffer(), np.uint64), np.frombuffer(times.as_buffer(), np.int64)) if sampled
                                else (np.empty(0, np.uint64), np.empty(0, np.int64)))
                distance, rarest = rarest_edits(np.unique(_unpacked(packed)), usual, times, sampled or 0, percent)
                distances.append(distance)
                edits.append(rarest.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["doc_id"], batch["n_shingles"], pa.array(distances, pa.int64()),
                                              pa.array(edits, pa.list_(pa.int64()))], ["key", "doc_id", "n_shingles", "distance", "edits"])

    return run


def _split(large: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of large groups to their most usual member, and the smaller groups that hold all other links."""
    rate = F.ceil(F.greatest(F.col("members") / SAMPLE, F.col("values") / BLOCK_VALUES))
    usual = large.where(F.pmod(F.xxhash64("key", "doc_id"), rate) == 0).select("key", "doc_id").join(sets, "doc_id").select(
        "key", "shingles").groupBy("key").applyInArrow(_usual_shingles, "key long, sampled long, usual binary, times binary")
    slices = F.ceil(F.col("members") / BLOCK)
    usual = usual.join(large.select("key", "members").distinct(), "key").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice")).drop("members")
    rows = large.withColumn("slice", F.pmod(F.xxhash64("doc_id"), slices)).join(sets, "doc_id").join(usual, ["key", "slice"], "left")
    edits = stored(rows.select("key", "doc_id", "n_shingles", "shingles", "sampled", "usual", "times").mapInArrow(
        _edits(percent), "key long, doc_id long, n_shingles long, distance long, edits array<long>"), "edits")
    centres = edits.groupBy("key").agg(F.min_by("doc_id", F.struct("distance", "doc_id")).alias("centre"),
                                       F.min("distance").alias("least"), F.max("distance").alias("most"))
    placed = edits.join(centres, "key").withColumn("far", F.col("distance") + F.col("least") > 0)
    links = placed.where("not far and doc_id != centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    apart = placed.where("most + least > 0").select("key", "doc_id", "n_shingles", "far", F.explode("edits").alias("edit"))
    return links, apart.select(F.xxhash64("key", "edit").alias("key"), "doc_id", "n_shingles", "far")


def _groups(rows: DataFrame) -> DataFrame:
    """Members of every group of two or more with a `far` one; of groups with the same members only one."""
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
                                     F.sum("n_shingles").alias("values"), F.bool_or("far").alias("far"))
    groups = groups.where("members > 1 and far").groupBy("members", "who", "values").agg(F.min("key").alias("key"))
    return stored(rows.join(groups, "key").select("key", "doc_id", "n_shingles", "members", "values"), "groups")


def _links(texts: DataFrame, prints: DataFrame, k: int, percent: int) -> DataFrame:
    """Pairs of alike documents that connect all those which a band brings together."""
    nodes = prints.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("n_shingles"))
    groups = _groups(stored(nodes.select(F.explode("keys").alias("key"), "doc_id", "n_shingles", F.lit(True).alias("far")), "signature-bands"))
    grouped = stored(groups.select("doc_id").distinct(), "grouped")
    sets = stored(with_ids(texts, grouped, "doc_id").mapInArrow(_packed_sets(k), "doc_id long, shingles binary"), "sets")
    small, links = groups.where(F.col("members") <= BLOCK), None
    while not (large := groups.where(F.col("members") > BLOCK)).isEmpty():
        near, rest = _split(large, sets, percent)
        links = links.unionByName(near) if links else near
        groups = _groups(stored(rest, "shared-edits"))
        small = small.unionByName(groups.where(F.col("members") <= BLOCK))
    compared = _compared(small, sets, percent)
    return links.unionByName(compared) if links else compared


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of `k`-word shingles have a similarity of `percent` or more.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id that links lead to) and `kept`,
    which is true for one document of each component. A text with fewer than `k` words has one
    shingle; a null text or one without words has none, is linked with nothing and kept. Rows that
    repeat an id are one document; rows without an id are kept and linked with nothing. Other columns
    are ignored. Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInArrow(
        _fingerprints(k), "doc_id long, n_shingles long, digest binary, keys array<long>"), "fingerprints")
    known = prints.where("doc_id is not null")
    components = connected_components(_links(texts, known, k, percent))
    equal = with_group_winner(known.where("n_shingles > 0").select("doc_id", "n_shingles", "digest"), "digest", "doc_id")
    linked = equal.join(components, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    alone = prints.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that share an id may hold different texts, so they all stay.
    """
    ids = near_duplicates(docs, k, percent).groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.every("kept").alias("kept"))
    dropped = stored(ids.where("not kept and rows = 1").select("doc_id"), "dropped")
    return without_ids(docs, dropped, "doc_id")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of the whole documents table: shingles of three words, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), k=3, percent=85)
