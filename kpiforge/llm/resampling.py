"""Importance resampling: draw documents that look like a target collection.

Every run of one or two words falls into one of `BUCKETS` buckets. A bucket's gain compares how common it
is in the target texts and in all documents, so the mean gain of a document's runs says how much the
document looks like the target. Seeded Gumbel noise on that weight turns the highest scores into a
random draw without replacement in proportion to the weights. Ranks come from a distributed radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.radix import with_rank
from kpiforge.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20  # documents with fewer words are never drawn
# Lower case for A-Z, and a space for every ASCII character that is neither a letter nor a digit.
TO_WORDS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def buckets(text: bytes | None) -> tuple[np.ndarray, int]:
    """The bucket of each run of one or two words, repeats included, and the number of words."""
    words = (text or b"").translate(TO_WORDS).split()
    ones = list(map(crc32, words))
    # A checksum goes on from the one of the first word.
    twos = list(map(crc32, map(b" ".__add__, words[1:]), ones))
    return np.array(ones + twos, np.int64) % BUCKETS, len(words)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts (`text`) fall into each bucket; each task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                total += np.bincount(buckets(text.as_py())[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    rows = texts.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, runs in rows:
        counts[bucket] = runs
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    all_runs, target_runs = float(everywhere.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_runs / ((s + 1) * target_runs)))
                     for s, t in zip(everywhere.tolist(), target.tolist())])


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """`doc_id`, `n_words`, `n_features` (runs) and `weight`, the mean gain of the runs rounded down, of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                found, words = buckets(text.as_py())
                rows.append((words, len(found), int(gains[found].sum()) // max(1, len(found))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw `percent` of the documents that have `MIN_WORDS` words, preferring those that look like `target`.

    `docs` has whole numbers as `doc_id` and a `text`; `target` has a `text`. Returns `doc_id`, `n_features`,
    `weight`, `score` and `rank` for every document; the rank is null for those not drawn. Ties go to
    the smaller id, null last. A null or empty text has no runs and the weight 0. Repeated rows count
    and are drawn each. Other columns are ignored. An empty target gives weights near 0.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = weights(docs, gains).withColumn("score", F.col("weight") + noise)
    # Ascending keys: the highest score first, then those that can't be drawn, which have none.
    order = with_rank(scored.withColumn("falling", F.when(F.col("n_words") >= MIN_WORDS, -F.col("score"))), ["falling", "doc_id"])
    drawn = percent * order.where("falling is not null").count() // 100
    return order.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def run_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the whole documents table, preferring texts like those of the benchmark table."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
