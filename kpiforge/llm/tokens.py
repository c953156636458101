"""Token counts for the sections of documents, from one encoding of each whole text.

Encoding sections one by one would cut tokens at their borders. Here a text is encoded once, each token
keeps its span of characters, and the spans are joined to the sections. A token across a border is
allotted by a stated rule:

- `first`: to the section that holds its first character;
- `middle`: to the section that holds its middle, so to the one with more of it;
- `share`: to each section by its share of the token's characters.

Characters outside all sections belong to none. Sections may overlap; then each counts for itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.tables import read_table

# How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitter fails on endless white space, so such a run is encoded in pieces of this many characters.
BLANKS = re.compile(r"\s{10000}")
RULES = ("first", "middle", "share")


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file of ranks; by default the one for English in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class SpanEncoder:
    """Encodes texts to tokens with character spans."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("spans", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First characters and ends of all tokens; tokens that share a character have it in both spans."""
        cuts = [0, *(cut for run in BLANKS.finditer(text) for cut in run.span()), len(text)]
        ids = np.concatenate([np.array(self.encoding.encode_ordinary(text[a:b]), np.int64) for a, b in zip(cuts, cuts[1:])])
        ends = np.cumsum(self.lengths[ids])
        if text.isascii():
            return ends - self.lengths[ids], ends
        begun = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
        return begun[ends - self.lengths[ids]] - 1, begun[ends - 1]


def allot(starts: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section from `low` to `high` (characters, end exclusive)."""
    if rule == "share":
        total = np.zeros(len(low))
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
        for i, (a, b) in enumerate(zip(first, last)):
            inside = np.minimum(ends[a:b], high[i]) - np.maximum(starts[a:b], low[i])
            total[i] = (np.maximum(inside, 0) / (ends[a:b] - starts[a:b])).sum()
        return total
    points = 2 * starts if rule == "first" else starts + ends - 1
    return (np.searchsorted(points, 2 * high) - np.searchsorted(points, 2 * low)).astype(float)


def line_sections(text: str) -> list[tuple[str, int, int]]:
    """Each line of a text with its line break, named by its number from 1."""
    lines = text.split("\n")
    ends = np.cumsum([len(line) + 1 for line in lines])
    return [(str(i + 1), int(end) - len(line) - 1, min(int(end), len(text))) for i, (line, end) in enumerate(zip(lines, ends))]


def section_tokens(docs: DataFrame, sections: Callable[[str], list[tuple[str, int, int]]] = line_sections,
                   rule: str = "middle", vocabulary: bytes | None = None) -> DataFrame:
    """Count the tokens of every section of every text.

    `sections` names the sections of a text with their first character and their end. Returns `doc_id`
    and `sections`, an array of `section`, `start`, `end` and `tokens`, and `n_tokens` of the whole
    text. A null text has no sections and no tokens; an empty one has the sections that `sections`
    gives, with no tokens. Repeated rows are counted each; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = vocabulary or read_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(ranks)
        kind = pa.struct([("section", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("tokens", pa.float64())])
        for batch in batches:
            found, totals = [], []
            for value in batch["text"]:
                text = value.as_py()
                parts = sections(text) if text is not None else []
                starts, ends = encoder.spans(text or "")
                names, low, high = zip(*parts) if parts else ((), (), ())
                counts = allot(starts, ends, np.array(low, np.int64), np.array(high, np.int64), rule)
                found.append([{"section": n, "start": a, "end": b, "tokens": c} for n, a, b, c in zip(names, low, high, counts.tolist())])
                totals.append(len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(found, pa.list_(kind))], ["doc_id", "n_tokens", "sections"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, sections array<struct<section:string,start:bigint,end:bigint,tokens:double>>")


def run_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of the whole documents table, one row for each line."""
    counted = section_tokens(read_table(spark, tables_dir, "documents"))
    return counted.select("doc_id", "n_tokens", F.explode("sections").alias("part")).select(
        "doc_id", "n_tokens", F.col("part.section").cast("int").alias("line"), "part.start", "part.end", "part.tokens")
