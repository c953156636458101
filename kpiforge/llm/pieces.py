"""Encoding to SentencePiece ids and back, for merge-type (BPE) vocabularies with byte fallback.

A text starts as single characters. An agenda holds every adjacent pair that makes a piece of the
vocabulary, best score first and leftmost first among equals; taking pairs off it and joining them
until none is left gives the pieces. No piece of the usual vocabularies goes on after a word's end,
so words never influence each other and each distinct word is merged once for many texts. The agendas
of many words stand in one array, from which every word takes its best pair at the same time; a very
long word has a heap of its own.

In every Arrow batch, the ids of all new words and all decoded texts are compared with those of the
`sentencepiece` library; a difference stops the job instead of giving wrong ids.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
KNOWN_CHARACTERS = 4_000_000  # in all words that a worker remembers
LONG_WORD = 64  # characters from which a word has its own heap
NO_PAIR = 1 << 30
SLICE = 256  # texts that are encoded, decoded and compared at once

# A byte that belongs to no character gives one replacement character, as in the library.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceCoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        byte_ids = [i for i in ids if self.library.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.byte_ids = dict(zip((int(pieces[i][1:-1], 16) for i in byte_ids), byte_ids))
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)} | set(byte_ids)
        self.entries = {pieces[i]: (-self.library.get_score(i), i) for i in ids if i not in special}
        self.raw = ["" if self.library.is_control(i) else pieces[i].replace(SPACE, " ") for i in ids]
        self.raw = [text.encode() for text in self.raw]
        self.raw[self.library.unk_id()] = " ⁇ ".encode()
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        self.words_stand_alone = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.entries)
        self.prefix = SPACE if self.library.normalize("a")[0] == SPACE else ""
        self.known: dict[str, bytes] = {}
        self.known_characters = 0
        # Numbers for the parts of words: ids of pieces, and other characters after them.
        self.characters = np.arange(len(pieces), len(pieces) + 0x110000, dtype=np.int64)
        for piece, (_, i) in self.entries.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self._list_pairs()

    def _list_pairs(self) -> None:
        """All pairs of parts that make a piece, as sorted numbers, with the piece's place by score and its id."""
        def number(part: str) -> int | None:
            return int(self.characters[ord(part)]) if len(part) == 1 else self.entries.get(part, (0, None))[1]

        places = {score: i for i, score in enumerate(sorted({score for score, _ in self.entries.values()}))}
        pairs = [(left << 32 | right, places[score], i) for piece, (score, i) in self.entries.items() for cut in range(1, len(piece))
                 if (left := number(piece[:cut])) is not None and (right := number(piece[cut:])) is not None]
        self.pairs, self.places, self.joined = np.array(sorted(pairs)).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.places[at], NO_PAIR), self.joined[at]

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Ids of many words, as 32-bit numbers."""
        parts = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), list(map(len, words)))
        # The agenda: for each part, the place by score of the piece that it makes with the next one, and that piece.
        place, piece = self._look_up(parts, np.append(parts[1:], -1))
        place[np.append(owner[1:] != owner[:-1], True)] = NO_PAIR
        done = []
        while len(parts):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(place * len(parts) + np.arange(len(parts)), starts)
            more = best < NO_PAIR * len(parts)
            stays = np.repeat(more, np.diff(np.append(starts, len(parts))))
            done.append((owner[~stays], parts[~stays]))
            left = best[more] % len(parts)
            parts[left], place[left] = piece[left], place[left + 1]
            ends = np.append(owner[1:] != owner[:-1], True)[left + 1]
            stays[left + 1] = False
            left = np.cumsum(stays)[left] - 1
            owner, parts, place, piece = owner[stays], parts[stays], place[stays], piece[stays]
            # Only the pairs on both sides of a new part have changed.
            place[left[ends]] = NO_PAIR
            follows = left[~ends]
            place[follows], piece[follows] = self._look_up(parts[follows], parts[follows + 1])
            leads = left[(left > 0) & (owner[left] == owner[left - 1])] - 1
            place[leads], piece[leads] = self._look_up(parts[leads], parts[leads + 1])
        owner, parts = (np.concatenate(both) for both in zip(*done))
        order = np.argsort(owner, kind="stable")
        owner, parts = owner[order], parts[order]
        if (parts >= len(self.raw)).any():
            owner, parts = self._spell_out(owner, parts)
        data, cuts = parts.astype(np.int32).tobytes(), (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        return [data[start:end] for start, end in zip(cuts, cuts[1:])]

    def _spell_out(self, owner: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of its bytes in place of each character that is no piece."""
        unknown = parts >= len(self.raw)
        spelled = {part: [self.byte_ids[byte] for byte in chr(part - len(self.raw)).encode()] for part in np.unique(parts[unknown]).tolist()}
        found = [spelled[part] for part in parts[unknown].tolist()]
        lengths = np.ones(len(parts), np.int64)
        lengths[unknown] = list(map(len, found))
        owner, parts = np.repeat(owner, lengths), np.repeat(parts, lengths)
        parts[np.repeat(unknown, lengths)] = list(chain.from_iterable(found))
        return owner, parts

    def merge(self, word: str) -> bytes:
        """Ids of a stretch of text, in which spaces are written as in pieces, as 32-bit numbers."""
        parts: list[str | None] = list(word)
        end, entry, push = len(parts), self.entries.get, heapq.heappush
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # Score, left and right part, and the piece that they make.
        agenda = [(found[0], i, i + 1, piece) for i, piece in enumerate(map(str.__add__, parts, parts[1:])) if (found := entry(piece))]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            a, b = parts[left], parts[right]
            if a is None or b is None or len(a) + len(b) != len(piece):
                continue  # one side was joined to something else since
            first, last = before[left], after[right]
            parts[left], parts[right], after[left] = piece, None, last
            if last < end:
                before[last] = left
                longer = piece + parts[last]
                if found := entry(longer):
                    push(agenda, (found[0], left, last, longer))
            if first >= 0:
                longer = parts[first] + piece
                if found := entry(longer):
                    push(agenda, (found[0], first, left, longer))
        ids: list[int] = []
        for part in parts:
            if part in self.entries:
                ids.append(self.entries[part][1])
            elif part is not None:
                ids += [self.byte_ids[byte] for byte in part.encode()]
        return np.array(ids, np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Merge the words that aren't known yet; if there are too many, forget those of earlier texts."""
        new = words - self.known.keys()
        if self.known_characters + sum(map(len, new)) > KNOWN_CHARACTERS:
            self.known.clear()
            self.known_characters, new = 0, words
        self.known_characters += sum(map(len, new))
        short, long = [word for word in new if len(word) < LONG_WORD], [word for word in new if len(word) >= LONG_WORD]
        found = dict(zip(short + long, (self.merge_all(short) if short else []) + list(map(self.merge, long))))
        self._compare({word: ids for word, ids in found.items() if word != self.prefix})  # the library gives no ids for an empty text
        self.known |= found

    def _compare(self, found: dict[str, bytes]) -> None:
        expected = self.library.encode([word.removeprefix(self.prefix) for word in found], num_threads=1)
        ids = np.fromiter(chain.from_iterable(expected), np.int32).tobytes()
        if ids != b"".join(found.values()) or [4 * len(ids) for ids in expected] != list(map(len, found.values())):
            raise ValueError("the ids differ from those of the sentencepiece library")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        texts = [self.library.normalize(text) for text in texts]
        words = [WORDS.findall(text) if self.words_stand_alone else [text][:len(text)] for text in texts]
        self.learn(set().union(*words))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32) for found in words]

    def decode(self, texts: list[np.ndarray]) -> list[str]:
        """The texts of any ids; the space that encoding puts in front is taken off."""
        ids = [found.tolist() for found in texts]
        decoded = [b"".join(map(self.raw.__getitem__, found)).decode("utf-8", "each-byte").removeprefix(self.prefix and " ") for found in ids]
        if self.library.decode(ids, num_threads=1) != decoded:
            raise ValueError("the texts differ from those of the sentencepiece library")
        return decoded


@functools.lru_cache(maxsize=1)
def coder_for(model: bytes) -> PieceCoder:
    """The coder of a vocabulary; a worker process keeps it, and the words it knows, from task to task."""
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns `doc_id`, `ids` (without begin and end ids) and `decoded`. A null or empty text has no ids
    and decodes to an empty text. Repeated rows are encoded each; other columns are ignored. `model` is
    the content of a vocabulary file; one of another type or without byte pieces raises an error.
    """
    model = model or read_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(model)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                texts = [text or "" for text in part["text"].to_pylist()]
                ids = coder.encode(texts)
                decoded = coder.decode(ids)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def run_encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole documents table, with digests of the ids and of the decoded texts."""
    coded = encode_pieces(read_table(spark, tables_dir, "documents"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
