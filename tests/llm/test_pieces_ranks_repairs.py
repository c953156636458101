"""Piece encoding, importance resampling and conversation repair against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import sentencepiece

from kpiforge.llm import conversations, pieces, radix, resampling

DOCUMENTS = "doc_id long, text string, rank string, weight string"


def documents(spark, texts):
    """Rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, text, "r", "w") for i, text in texts], DOCUMENTS)


ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\tb\nc\r\n", "▁ already ▁▁ there▁", "<s> </s> <unk> <0x41>", "naïve 北京 🏳️‍🌈 \x00\x07", "x" * 5000,
             "é" * 300 + " end", "​﻿", "word " * 3000, "12,345.67 != 89", "same", "same"]


def test_pieces_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    rows = random.Random(1)
    texts = ODD_TEXTS + ["".join(chr(rows.choice([32, 32, 97, 101, 110, 116, 228, 1078, 9601, 20013, 128512])) for _ in range(rows.randrange(90))) for _ in range(300)]
    found = {row["doc_id"]: row for row in pieces.encode_pieces(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i]["ids"] == ids and found[i]["decoded"] == library.decode(ids), text
    assert pieces.encode_pieces(documents(spark, [])).count() == 0


def test_a_heap_and_an_array_of_agendas_agree():
    coder = pieces.PieceCoder(pieces.read_model())
    words = ["▁" + "".join(random.Random(i).choices("abcdestné中", k=1 + i % 60)) for i in range(500)]
    assert coder.merge_all(words) == [coder.merge(word) for word in words]


def test_single_bytes_decode_to_replacement_characters():
    coder = pieces.PieceCoder(pieces.read_model())
    ids = [coder.byte_ids[b] for b in (0xE2, 0x82, 0x41, 0xFF, 0xC3, 0xA9)]
    assert coder.decode([pieces.np.array(ids)]) == ["��A�é"]


def test_ranks_match_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK_BITS", 5)
    monkeypatch.setattr(radix, "DIGIT_BITS", 4)
    values = random.Random(3)
    rows = [(values.choice([None, -5, 0, 7, 70000]), values.choice([None, -(1 << 63), (1 << 63) - 1, 1, 2]) if i % 2 else i) for i in range(400)]
    found = radix.with_rank(spark.createDataFrame(rows, "a long, b long").repartition(7), ["a", "b"]).orderBy("rank").collect()
    assert [row["rank"] for row in found] == list(range(1, 401))
    assert [(row["a"], row["b"]) for row in found] == sorted(rows, key=lambda row: [(v is None, v or 0) for v in row])
    assert radix.with_rank(spark.createDataFrame([], "a long"), ["a"]).count() == 0
    assert [row["rank"] for row in radix.with_rank(spark.createDataFrame([(1,)] * 3, "a long"), ["a"]).orderBy("rank").collect()] == [1, 2, 3]


def test_resampling_matches_a_plain_version(spark):
    words = random.Random(5)
    texts = [(i, " ".join(words.choices(["The", "cat", "sat,", "on", "É2", "mat.", "x-y", "学"], k=i % 45))) for i in range(200)]
    texts += [(500, None), (501, ""), (502, "!?"), (7, "the cat " * 15)]
    target = [("the cat sat on the mat",), (None,), ("É2 É2",)]

    def runs(text):
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(found), [crc32(run.encode()) % 10000 for run in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    everywhere, wanted = Counter(b for _, text in texts for b in runs(text)[1]), Counter(b for text, in target for b in runs(text)[1])
    s_all, t_all = sum(everywhere.values()) + 10000, sum(wanted.values()) + 10000
    expected, drawable = [], []
    for i, text in texts:
        n_words, found = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((everywhere[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
        drawable += [(-expected[-1][3], i)] if n_words >= 20 else []
    ranks = {i: n for n, (_, i) in enumerate(sorted(drawable)[:25 * len(drawable) // 100], 1)}
    found = resampling.resample(documents(spark, texts), spark.createDataFrame(target, "text string")).collect()
    assert sorted(tuple(row)[:4] for row in found) == sorted(expected)
    assert {row["doc_id"]: row["rank"] for row in found if row["rank"]} == ranks
    assert resampling.resample(documents(spark, []), spark.createDataFrame([], "text string")).count() == 0


def cheapest_repair(messages):
    """Search all edits with plain costs and strings, cheapest first. `messages`: role, text, unusable, truncated."""
    agenda, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, kept = heapq.heappop(agenda)
        if i == len(messages) and last in ("", "a"):
            return cost, audit, kept
        if (cost, audit, i, last) in seen:
            continue
        seen.add((cost, audit, i, last))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        names = [(r, name) for r, name in (("u", "user"), ("a", "assistant")) if r in following]
        agenda_add = [(cost + 5, audit + "I", i, r, (*kept, f"{name}:")) for r, name in names]
        if i < len(messages):
            role, text, unusable, truncated = messages[i]
            agenda_add.append((cost + 2, audit + "D", i + 1, last, kept))
            if not unusable:
                more = cost + 5 * truncated
                agenda_add += [(more + 1, audit + "R", i + 1, r, (*kept, f"{name}:{text}")) for r, name in names]
                if role[:1] and role[:1] in following:
                    agenda_add.append((more, audit + "K", i + 1, role[:1], (*kept, f"{role}:{text}")))
        for option in agenda_add:
            heapq.heappush(agenda, option)


def made_up_chats():
    """Chat turns invented for the test, many of them faulty."""
    pick = random.Random(11)
    for conv_id in range(150):
        turn = 0
        for _ in range(pick.randrange(1, 9)):
            turn += pick.choice([0, 1, 1, 1, 3])
            yield (conv_id, pick.choice([turn] * 9 + [None]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                   pick.choice(["Hi.", "Ok!", "Why?", "cut off", " \n", None, f"Turn {turn}."]))


def test_repairs_match_a_search_of_all_edits(spark):
    chats = list(made_up_chats())
    rows = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as cost")
    found = conversations.repair_conversations(rows)
    by_id = defaultdict(list)
    for conv_id, turn, role, text in chats:
        by_id[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    results = {row["conv_id"]: row for row in found.collect()}
    assert set(results) == set(by_id)
    repaired = defaultdict(list)
    for row in conversations.repaired_messages(rows, found).orderBy("conv_id", "position").collect():
        repaired[row["conv_id"]].append(f"{row['role']}:{row['text']}")
    for conv_id, messages in by_id.items():
        messages.sort()
        faults, seen = [], set()
        for _, _, role, text in messages:
            end = text.strip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))
        turns = [turn for known, turn, _, _ in messages if known]
        initials = [role[:1] for _, _, role, _ in messages]
        cost, audit, kept = cheapest_repair([(role, text, fault in ("blank", "duplicate"), fault == "truncated")
                                             for (_, _, role, text), fault in zip(messages, faults)])
        expected = (conv_id, turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                    sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                    hashlib.sha256("\n".join(kept).encode()).hexdigest())
        assert tuple(results[conv_id]) == expected
        assert repaired[conv_id] == list(kept)


def test_a_long_conversation_is_repaired_like_a_short_one(spark):
    """Letters are put aside every few hundred messages; made-up turns with a fault in every part."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Message {i}." if i % 299 != 298 else "") for i in range(2000)]
    result = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    blank = [i for i in range(2000) if i % 299 == 298]
    assert result["blank"] == len(blank) and len(result["audit"]) == 2000
    assert all(result["audit"][i] == "D" for i in blank)
    # Between two blanks either a neighbour goes too, or all messages after the blank change their role.
    assert result["cost"] == 4 * len(blank)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_tables_are_read_whole(spark, scale):
    docs = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    n = spark.read.parquet(os.path.join(docs, "documents.parquet")).count()
    assert pieces.run_encode_pieces(spark, docs).count() == n
    ranks = resampling.run_resample(spark, docs)
    assert ranks.count() == n and 0 < ranks.where("rank is not null").count() <= n // 4
