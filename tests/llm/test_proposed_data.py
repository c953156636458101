"""Personal data in looser forms. All names, numbers and addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

from kpiforge.llm import pii

WORDS = "we look at the old garden near a quiet river where people talk of rain and bread while some dogs sleep".split()


def made_up_texts(spelled: int, seed: int = 4) -> tuple[list[tuple[int, str]], dict[int, str | None]]:
    """Texts with one value each, and the part that should be found beyond the strict formats."""
    pick = random.Random(seed)
    texts, wanted = [], {}

    def digits(n: int) -> str:
        return "".join(pick.choice("0123456789") for _ in range(n))

    forms = {"mail": 400, "phone": 400, "at": spelled, "(at)": spelled // 4, "local": spelled, "date": 300, "order": 300, "prose": 300}
    for form, count in forms.items():
        for _ in range(count):
            name, host = "".join(pick.sample("abcdefghij", 6)), "".join(pick.sample("klmnopqrst", 7))
            value = {"mail": f"{name}.doe@{host}.com", "phone": f"+1 {digits(3)}-{digits(3)}-{digits(4)}", "at": f"{name} at {host} dot com",
                     "(at)": f"{name}(at){host}.org", "local": f"{digits(3)}-{digits(3)}-{digits(4)}", "date": f"20{digits(2)}-0{pick.randint(1, 9)}-1{digits(1)}",
                     "order": f"order {digits(9)}", "prose": "look at this dot pattern"}[form]
            lead, end = (" ".join(pick.choices(WORDS, k=6)) for _ in range(2))
            wanted[len(texts)] = f"{len(lead) + 1}:{len(lead) + 1 + len(value)}" if form in ("at", "(at)", "local") else None
            texts.append((len(texts), f"{lead} {value}, {end}"))
    return texts, wanted


@pytest.mark.parametrize("spelled", [40, 1200])
def test_looser_forms_are_found_however_common_they_are(spark, spelled):
    texts, wanted = made_up_texts(spelled)
    found = pii.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    added = {row["doc_id"]: [f"{s['start']}:{s['end']}" for s in row["spans"] if s not in row["base"]] for row in found}
    right = sum(wanted[i] in spans for i, spans in added.items() if wanted[i])
    assert right >= 0.95 * sum(value is not None for value in wanted.values())
    assert sum(map(len, added.values())) - right <= 0.02 * right + 1
    assert all(set(row["base"]) <= set(row["spans"]) for row in found)


def test_no_texts_have_no_personal_data(spark):
    assert pii.personal_data(spark.createDataFrame([], "doc_id long, text string, kind int")).count() == 0
