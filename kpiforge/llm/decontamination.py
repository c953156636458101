"""Benchmark decontamination: short test items found inside documents of any length.

An item counts as leaked into a document that holds at least `threshold` of its distinct `k`-word
shingles. The search is a MinHash containment search with signatures sized by the item: items are
partitioned by size, and those with up to `n` shingles keep their smallest hashes under one
permutation, one more than the number that may be missing. A document that holds enough of the item
must then hold one of these hashes, so no leak is lost, and few documents hold one by chance. Those
that do are verified on the item's full shingle set.

Documents are read once per block of items and never shuffled; a block's index is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.shingles import mix, shingle_hashes, word_hashes
from kpiforge.sources.tables import read_table

INDEX_SHINGLES = 1_000_000  # most shingles of items in one block
MATCHES = "array<struct<item_id:bigint,n_common:bigint,n_shingles:bigint>>"


def _item_sets(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch["text"])
            sizes = np.diff(bounds)
            sets = [np.unique(shingle_hashes(words[low:high], k)).view(np.int64) for low, high in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array(np.minimum(sizes, k)), pa.array(sets, pa.list_(pa.int64()))],
                ["item_id", "width", "shingles"])

    return run


def signature(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """The smallest hashes that stand for an item; their number depends on the size partition."""
    largest = (1 << len(shingles).bit_length()) - 1
    size = int((1 - threshold) * largest + 1e-9) + 1
    return shingles[np.argsort(mix(shingles))[:size]]


class ItemIndex:
    """Signatures and full sets of a block of items, as flat arrays."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]], threshold: float):
        self.ids = [item for item, _, _ in items]
        self.sets = [shingles for _, _, shingles in items]
        self.threshold = threshold
        self.by_width = {}
        for width in {width for _, width, _ in items}:
            pairs = [(h, i) for i, (_, w, s) in enumerate(items) if w == width for h in signature(s, threshold)]
            hashes, owners = np.array([h for h, _ in pairs], np.uint64), np.array([i for _, i in pairs])
            order = np.argsort(hashes)
            self.by_width[width] = hashes[order], owners[order]

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and an item that share a hash of the item's signature."""
        found = set()
        for width, (hashes, owners) in self.by_width.items():
            if len(words) < width:
                continue
            windows = shingle_hashes(words, width)
            places = np.searchsorted(hashes, windows)
            hits = np.flatnonzero(hashes[np.minimum(places, len(hashes) - 1)] == windows)
            texts = np.searchsorted(bounds, hits, side="right") - 1
            inside = hits + width <= bounds[texts + 1]
            for text, value in set(zip(texts[inside].tolist(), windows[hits[inside]].tolist())):
                low, high = np.searchsorted(hashes, np.uint64(value)), np.searchsorted(hashes, np.uint64(value), "right")
                found.update((text, int(owner)) for owner in owners[low:high])
        return found

    def matches(self, texts: pa.Array) -> pa.Array:
        words, bounds = word_hashes(texts)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        sets: dict[tuple[int, int], np.ndarray] = {}
        widths = {i: w for w, (_, owners) in self.by_width.items() for i in owners.tolist()}
        for text, item in sorted(self._candidates(words, bounds)):
            key = text, widths[item]
            if key not in sets:
                sets = {k: v for k, v in sets.items() if k[0] == text}
                sets[key] = np.unique(shingle_hashes(words[bounds[text] : bounds[text + 1]], widths[item]))
            size = len(self.sets[item])
            common = len(np.intersect1d(self.sets[item], sets[key], assume_unique=True))
            if common >= self.threshold * size - 1e-9:
                found[text].append({"item_id": self.ids[item], "n_common": common, "n_shingles": size})
        kind = pa.struct([("item_id", pa.int64()), ("n_common", pa.int64()), ("n_shingles", pa.int64())])
        return pa.array(found, pa.list_(kind))


def leaked_items(text: Column, items: DataFrame, k: int = 5, threshold: float = 0.8) -> Column:
    """The items (`item_id`, `text`) that a document's text holds, as an array of structs.

    Each struct has `item_id`, `n_common` and `n_shingles` of the item. An item with fewer than `k`
    words has one shingle of all its words; one without words or without an id is never found. A null
    or empty text holds nothing. Items that repeat are reported once per row of `items`.
    """
    sets = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        _item_sets(k), "item_id long, width long, shingles array<long>")
    sets = sets.where("width > 0 and item_id is not null").checkpoint()
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // INDEX_SHINGLES)
    found = []
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == block).toArrow().sort_by("item_id")
        index = ItemIndex([(item, width, np.array(shingles, np.int64).view(np.uint64))
                           for item, width, shingles in zip(*(rows[c].to_pylist() for c in ("item_id", "width", "shingles")))], threshold)
        if index.ids:
            found.append(F.arrow_udf(index.matches, MATCHES)(text))
    return F.concat(*found) if found else F.array().cast(MATCHES)


def find_leaks(docs: DataFrame, items: DataFrame, k: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each document and item that it holds: `doc_id`, `item_id`, `n_common`, `n_shingles`, `containment`."""
    return docs.select("doc_id", F.explode(leaked_items(F.col("text"), items, k, threshold)).alias("leak")).select(
        "doc_id", "leak.*", (F.col("leak.n_common") / F.col("leak.n_shingles")).alias("containment"))


def drop_leaks(docs: DataFrame, items: DataFrame, k: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no item."""
    return docs.where(F.size(leaked_items(F.col("text"), items, k, threshold)) == 0)


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in the whole documents table: shingles of five words, containment of 0.8 or more."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
