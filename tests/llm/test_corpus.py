"""Corpus operators against brute force, on small made-up rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

import corpus_pipeline
from kpiforge.llm import (archives, components, decontamination, exact_duplicates, language, licences, mixing, near_duplicates,
                          pii, tokens, toxicity)
from kpiforge.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, text, lang, source, len(text or "")) for i, text in texts], DOCUMENTS)


def by_id(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]] for row in df.collect()}


def test_exact_duplicates_ignore_white_space_runs(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (1, None), (2, ""), (4, "a b"), (8, "a b")]
    rows = documents(spark, texts).withColumnRenamed("n_chars", "group_size")
    found = by_id(exact_duplicates.exact_duplicates(rows), "keep_id", "group_size", "kept")
    assert found == {5: (3, 3, False), 3: (3, 3, True), 4: (3, 3, False), 9: (9, 1, True), 1: (1, 2, True), 2: (1, 2, False), 8: (8, 1, True)}
    assert exact_duplicates.exact_duplicates(rows.limit(0)).count() == 0


def test_exact_duplicates_with_one_text_in_most_rows(spark):
    rows = documents(spark, [(i, "same" if i % 3 else f"text {i}") for i in range(600)])
    found = by_id(exact_duplicates.exact_duplicates(rows), "keep_id", "text_sha256")
    assert all(found[i][0] == (1 if i % 3 else i) for i in range(600))
    assert found[1][1] == hashlib.sha256(b"same").hexdigest()


def test_near_duplicates_match_all_pairs(spark):
    base = WORDS[:200]
    texts = [(i, " ".join(w if (j * 7 + i * 13) % 97 > i % 4 else f"x{i}" for j, w in enumerate(base))) for i in range(40)]
    texts += [(100, None), (101, " \n"), (102, "One two"), (103, "one  TWO"), (104, "one"), (105, texts[0][1].upper())]

    def shingles(text, k=3):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()

    sets = {i: shingles(text) for i, text in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates.near_duplicates(documents(spark, texts), k=3, percent=85), "component_id", "n_shingles", "kept")
    assert found == {i: (group[i], len(sets[i]), i == group[i]) for i in sets}


def test_near_duplicates_of_one_original_in_a_large_group(spark):
    """Copies are like the original and not like each other; it has neither the smallest nor the largest id."""
    original = [f"o{i}" for i in range(1000)]

    def copy(i):
        changed = set(random.Random(i).sample(range(2, 998), 16))
        return " ".join(f"c{i}x{j}" if j in changed else w for j, w in enumerate(original))

    texts = [(i, " ".join(original) if i == 2000 else copy(i)) for i in range(3000)]
    found = by_id(near_duplicates.near_duplicates(documents(spark, texts), k=3, percent=85), "component_id")
    assert [i for i, component in found.items() if component != 0] == []


def test_near_duplicates_in_a_large_group_without_a_centre(spark):
    """Pairs of alike pages that share most of their text, but too little to be alike, with a thousand others."""
    texts = [(i, " ".join([f"t{j}" for j in range(300)] + [f"p{i // 2}x{j}" for j in range(50)] + [f"q{i}"])) for i in range(1200)]
    found = by_id(near_duplicates.near_duplicates(documents(spark, texts), k=3, percent=85), "component_id")
    assert found == {i: i - i % 2 for i in range(1200)}


def test_near_duplicates_of_very_long_texts(spark):
    long = "concat_ws(' ', transform(sequence(1, 4100000 + id), i -> hex(i)))"
    texts = spark.range(2).repartition(2).selectExpr("id as doc_id", f"{long} as text")
    assert by_id(near_duplicates.near_duplicates(texts, k=3), "component_id") == {0: 0, 1: 0}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {row["node"]: row["component"] for row in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_leaks_match_containment(spark):
    item = WORDS[:20]
    changed = ["z" if i == 3 else w for i, w in enumerate(item)]
    texts = [(1, " ".join(WORDS[300:] * 50 + item + WORDS[100:200])), (2, " ".join(changed)), (3, " ".join(item[:12])), (4, None), (5, "Short item")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "short ITEM"), (9, None), (None, "one two")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(1, 7), (5, 8)}
    found = decontamination.find_leaks(documents(spark, texts), items, threshold=0.7).collect()
    assert {(row["doc_id"], row["item_id"], row["n_common"]) for row in found} == {(1, 7, 16), (2, 7, 12), (5, 8, 1)}
    assert decontamination.find_leaks(documents(spark, texts), items.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), None, source, 0) for i in range(300) for source in [["a", "b", "c", None][i % 4]]] + [(900, None, None, "a", 0)]
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    taken, targets = defaultdict(int), {}
    for row in found:
        taken[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert abs(sum(targets.values()) - 1.5 * sum(row["size"] for row in found)) < 1e-6
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()), key=str)


def test_flow_spares_shared_documents():
    capacity = {("a",): 10, ("b",): 10, ("a", "b"): 10}
    assert mixing.route(capacity, {"a": 18, "b": 12}) == {("a",): 10, ("b",): 10, ("a", "b"): 10}
    assert sum(mixing.route(capacity, {"a": 100, "b": 0}).values()) == 40


@pytest.fixture(scope="module")
def insulting(spark):
    """Made-up texts for the test, with invented insults."""
    texts = [(i, f"{WORDS[i % 97]} {WORDS[i % 89]} calm words. " + (f"you grobble{'xyz'[i % 3]} thing" if i % 5 == 0 else "fine")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(5000, 1), (None, 1)], "doc_id long, toxic int")
    return documents(spark, texts), labels


def test_toxicity_learns_words_and_reads_context(spark, insulting):
    model = toxicity.fit(*insulting)
    assert any("grobblex".startswith(term) for term in model.terms)
    assert model.clause("you grobbley") > model.clause("a grobbley") > model.clause("she said a grobbley") > model.clause("not a grobbley") > 0
    assert model.clause("i will kill you") > model.clause("they kill time") == 0
    docs = documents(spark, [(1, "what a GROBBLEZ"), (2, "calm words"), (3, None), (4, "")])
    scores = by_id(docs.select("doc_id", toxicity.toxicity(docs["text"], model).alias("score")), "score")
    assert scores[1] >= 0.5 > scores[2] == scores[3] == scores[4]
    assert {row["doc_id"] for row in toxicity.drop_toxic(docs, model).collect()} == {2, 3, 4}


def test_language_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language.fit_dictionaries(docs.where("doc_id % 4 != 0"))
    held = docs.where("doc_id % 4 = 0 and lang is not null and text is not null")
    right = held.where(language.language(held["text"], found)["lang"] == held["lang"]).count()
    assert right >= 0.95 * held.count()
    odd = documents(spark, [(1, None), (2, "12 34 !"), (3, ""), (4, "½ ²")])
    assert set(by_id(odd.select("doc_id", language.language(odd["text"], found)["lang"].alias("lang")), "lang").values()) == {"und"}


FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_positions(spark):
    """Addresses and numbers are made up for the test."""
    texts = ["é a@b.c_d@e.fr, x@y", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255", "4111 1111-1111 1111 and 4111111111111112", "+1 (555) 010-9999 +12",
             "😀 +44 20 7946 0000 a.b@c.de.", "x" * 20000 + "@a.b", "1 " * 20000, "", None]
    docs = documents(spark, list(enumerate(texts)))

    def expected(text):
        for kind, pattern in FORMATS.items():
            for match in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", match[0])
                luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
                if {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else True,
                        "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                    yield f"{kind}:{match.start()}:{match.end()}"

    found = pii.personal_data(docs)
    assert by_id(found.select("doc_id", pii.span_list(found["base"]).alias("base")), "base") == {
        i: ",".join(expected(text)) for i, text in enumerate(texts)}


def test_personal_data_adds_weaker_forms(spark):
    """Addresses and numbers are made up for the test."""
    strict = [(i, f"please call +1 (555) 01{i % 10}-{1000 + i} or mail user{i}@mail.example.com, order {i} of 2024") for i in range(400)]
    docs = documents(spark, strict + [(i + 400, f"size {10000 + i}-{i}-{i % 7}1 and more") for i in range(400)] + [(1000, "mail someone at host dot example now")])
    found = pii.personal_data(docs)
    spans = by_id(found.select("doc_id", pii.span_list(found["spans"]).alias("spans")), "spans")
    assert spans[1000].startswith("email:5:") and spans[450] == ""


def test_token_counts_add_up(spark):
    text = "Grüße an alle\nSecond line here\n\nend"
    for rule in tokens.RULES:
        row = tokens.section_tokens(documents(spark, [(1, text)]), rule=rule).first()
        assert abs(sum(part["tokens"] for part in row["sections"]) - row["n_tokens"]) < 1e-9
        assert [(part["start"], part["end"]) for part in row["sections"]] == [(0, 14), (14, 31), (31, 32), (32, 35)]
    halves = tokens.section_tokens(documents(spark, [(1, "hello")]), lambda t: [("a", 0, 1), ("b", 1, 5)], "share").first()
    assert [part["tokens"] for part in halves["sections"]] == [0.2, 0.8]
    assert tokens.section_tokens(documents(spark, [(1, None)])).first()["n_tokens"] == 0


def test_licences_come_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING", "Licensed under CC BY 4.0."), ("a/b/c/y.py", None),
        ("a/b/z.py", "text\n# Licensed under the Apache License, Version 2.0.\ncode"), ("top.py", "a licence to print money, says the mayor of this town")],
        "path string, text string")
    found = {row["path"]: (row["licence"], row["found_in"]) for row in licences.scan_licences(files).collect()}
    assert found == {"LICENSE": ("MIT", "file"), "a/x.py": ("MIT", "/"), "a/b/COPYING": ("CC-BY-4.0", "file"), "a/b/c/y.py": ("CC-BY-4.0", "a/b"),
                     "a/b/z.py": ("Apache-2.0", "file"), "top.py": ("MIT", "/")}


def test_archives_keep_every_byte(spark):
    bodies = ["a\r\n\r\nWARC/1.1\r\nb" * 20, "x" * 100, "x" * 100, "", "short", "short", "\n\r\n" * 50]
    records = ["filedesc://t.arc 0.0.0.0 20200101000000 text/plain 4\n2 0\n"]
    for i, body in enumerate(bodies):
        block = f"HTTP/1.0 200 OK\r\nX-Capture-Number: {i}\r\nContent-Length: {len(body)}\r\n\r\n{body}"
        records.append(f"http://host/a page{i} 192.0.2.1 20200102030405 text/html 200 - - 0 t.arc {len(block)}\n{block}")
    arc, warc = scratch_path(spark, "arc"), scratch_path(spark, "warc")
    spark.createDataFrame([("\n".join(records),)], "record string").coalesce(1).write.option("compression", "gzip").text(arc)
    archives.convert(spark, arc, warc)
    found = {row["number"]: row for row in archives.read_warc(spark, warc).collect()}
    assert {i: (row["payload_bytes"], row["payload_digest"]) for i, row in found.items()} == {
        i: (len(body), hashlib.sha256(body.encode()).hexdigest()) for i, body in enumerate(bodies)}
    assert {i: row["refers_to"] for i, row in found.items() if row["record_type"] == "revisit"} == {2: 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_keeps_columns(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() <= docs.count()


def test_personal_data_learns_from_every_sure_span(spark):
    """Addresses are made up for the test."""
    spans = spark.range(45_000).selectExpr("id row", "id doc_id", "'ip' kind", "id % 2 = 0 valid", "false overlaps", "0L start", "9L end",
                                           "concat('10.0.', id % 250, if(id % 2 = 0, '.1', '.999')) value", "'' before")
    assert pii.training_rows(spans).groupBy("label").count().orderBy("label").collect() == [(0, 22_500), (1, 22_500)]
