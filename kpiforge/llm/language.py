"""Language identification by compression.

For each language a dictionary of raw text is learned: its words, the most frequent last. The whole text is compressed with
every dictionary, in blocks, and the language whose dictionary leaves the fewest bytes wins. If the runner-up comes close,
the text is too short or too mixed to tell, and the answer can be rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.tables import read_table

SAMPLE_DOCUMENTS = 300  # documents that a dictionary is learned from, about
DICTIONARY_WORDS = 10_000
MAX_LANGUAGES = 500
BLOCK = 1 << 13  # characters compressed at once, so that the dictionary counts all through a long text
UNKNOWN = "und"
OTHER_THAN_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> str:
    """The words in lower case, with one space for all that stands between them."""
    return OTHER_THAN_LETTERS.sub(" ", text.lower())


def fit_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Raw dictionaries from documents (`doc_id`, `text`, `lang`); rows without a text or language don't count.

    Each language is sampled by a hash of the id. At most `MAX_LANGUAGES` languages are allowed.
    """
    known = docs.where("lang is not null and length(trim(text)) > 0").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().limit(MAX_LANGUAGES + 1).checkpoint()
    if sizes.count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    part = F.greatest(F.lit(1), F.floor(F.col("count") / SAMPLE_DOCUMENTS))
    sample = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), part) == 0)
    text = F.regexp_replace(F.lower("text"), r"\PL+", " ")
    words = sample.select("lang", F.explode(F.array_distinct(F.split(text, " "))).alias("word")).groupBy("lang", "word").count()
    rows = words.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("count", "word"))).alias("words")).collect()
    return {row["lang"]: f" {' '.join(word for _, word in row['words'][-DICTIONARY_WORDS:])} ".encode() for row in rows}


def identifier(dictionaries: dict[str, bytes], level: int = 6) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """A function on batches of texts that gives `lang` and `margin` for each.

    The margin is the share of bytes that the best dictionary saves over the second best.
    """
    def compressors() -> list[tuple[str, zstandard.ZstdCompressor]]:
        made = []
        for lang, text in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            made.append((lang, zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_dict_id=False)))
        return made

    def identify(text: str | None, made: list[tuple[str, zstandard.ZstdCompressor]]) -> dict:
        text = f" {letters(text or '').strip()} "
        if not text.strip() or not made:
            return {"lang": UNKNOWN, "margin": 0.0}
        blocks = [text[i : i + BLOCK].encode() for i in range(0, len(text), BLOCK)]
        sizes = sorted((sum(len(c.compress(block)) for block in blocks), lang) for lang, c in made)
        second = sizes[1][0] if len(sizes) > 1 else len(text.encode())
        return {"lang": sizes[0][1], "margin": max(0.0, 1 - sizes[0][0] / max(1, second))}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        made = compressors()
        for texts in batches:
            yield pa.array([identify(text.as_py(), made) for text in texts], pa.struct([("lang", pa.string()), ("margin", pa.float64())]))

    return run


def language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.0) -> Column:
    """Language of a whole text as a struct of `lang`, `margin` and `sure`.

    `sure` is false where the margin is below `min_margin`. A null text, one without a letter, and any
    text if there are no dictionaries get `und` and the margin 0.
    """
    typed = identifier(dictionaries)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return typed(batches)

    found = F.arrow_udf(run, "lang string, margin double")(text)
    return found.withField("sure", (found["margin"] >= min_margin) & (found["lang"] != UNKNOWN))


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the whole documents table, learned from three quarters of it.

    `sure` is false for texts that a margin below one per cent would reject; they keep their best guess.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    dictionaries = fit_dictionaries(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), dictionaries, 0.01).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.least(F.lit(1.0), "found.margin").alias("score"), "found.sure")
