"""Toxicity by a weighted finite-state grammar over the clauses of a text.

Small transducers read the words of a clause: one for insults, one for threats, one for the person
aimed at, one for negation and one for reported speech. They are composed into a single machine whose
step weighs each matched word by what stands around it in its clause, so "you idiot" counts more than
"not an idiot" or "she called him an idiot". The evidence of the clauses adds up to a score from 0 to 1.

Which words and word beginnings are insults, in any language, and how much each one weighs is learned
from labelled documents; the words of the other transducers are listed here.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.tables import read_table

MAX_LABELLED = 20_000  # most labelled documents that a grammar is fitted on, about
MAX_TERMS = 50_000  # most candidate terms that are weighed
SHORTEST, LONGEST = 4, 10  # letters of a learned word beginning

# Words that mark the person aimed at, in English, German, French and Spanish.
TARGETS = frozenset("you your yourself u ur du dich dir dein deine ihr euch tu te toi ton vous votre tú ti tus usted ustedes vosotros".split())
NEGATIONS = frozenset("not never isn aren wasn weren nobody nicht kein keine keiner nie niemals jamais aucun aucune nunca jamás ningún".split())
REPORTS = frozenset("said says called calls wrote quoted reported alleged sagte schrieb nannte appelé écrit cité dijo llamó escribió".split())
# Insults that count until labels weigh them; others are learned.
INSULTS = frozenset("idiot idiots moron stupid loser scum worthless pathetic disgusting trash bastard dumbass trottel dummkopf "
                    "arschloch abschaum connard imbécile ordure abruti estúpido imbécil basura escoria".split())
ASSUMED_WEIGHT = 4.0
THREATS = frozenset("kill murder stab strangle töten umbringen tuer égorger matar degollar".split())

WORDS = re.compile(r"[^\W\d_]+")
CLAUSES = re.compile(r"[.!?;:]+\s+|\n+")

# Transducers: for a state and a kind of word, the next state, the factor on an insult and the bonus
# for a threat. Kinds that are not listed lead back to state 0 (`fading`) or keep the state.
NEGATION = {(0, "negation"): (3, 1, 0), **{(n, "negation"): (3, 1, 0) for n in (1, 2, 3)}, **{(n, "insult"): (0, 0.3, 0) for n in (1, 2, 3)}}
REPORTED = {(0, "report"): (1, 1, 0), (1, "insult"): (1, 0.5, 0), (1, "threat"): (0, 1, 0)}
AIMED = {(0, "target"): (1, 1, 0), (1, "insult"): (1, 1.25, 0)}
THREAT = {(0, "threat"): (3, 1, 0), **{(n, "target"): (0, 1, 4) for n in (1, 2, 3)}}
KINDS = ("insult", "threat", "target", "negation", "report", "other")


def _step(machine: dict, state: int, kind: str) -> tuple[int, float, float]:
    fades = machine in (NEGATION, THREAT)
    return machine.get((state, kind), (max(0, state - 1) if fades else state, 1, 0))


def compose(*machines: dict) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float, float]]:
    """One machine that runs all of them at once: factors multiply and bonuses add up."""
    start = (0,) * len(machines)
    table, todo = {}, [start]
    while todo:
        states = todo.pop()
        for kind in KINDS:
            if (states, kind) in table:
                continue
            steps = [_step(machine, state, kind) for machine, state in zip(machines, states)]
            after = tuple(state for state, _, _ in steps)
            table[states, kind] = after, math.prod(f for _, f, _ in steps), sum(b for _, _, b in steps)
            todo.append(after)
    return table


GRAMMAR = compose(NEGATION, REPORTED, AIMED, THREAT)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a text without a match, and the weight of each word or word beginning."""

    base: float
    terms: dict[str, float]

    def weight(self, word: str) -> float:
        learned = max((self.terms.get(word[:n], 0) for n in range(SHORTEST, min(len(word), LONGEST) + 1)), default=0)
        return learned or (ASSUMED_WEIGHT if word in INSULTS else 0)

    def clause(self, text: str) -> float:
        """Evidence of the heaviest path through one clause."""
        states, best, threat = (0, 0, 0, 0), 0.0, 0.0
        for word in WORDS.findall(text):
            weight = self.weight(word)
            kind = ("insult" if weight else "threat" if word in THREATS else "target" if word in TARGETS
                    else "negation" if word in NEGATIONS else "report" if word in REPORTS else "other")
            states, factor, bonus = GRAMMAR[states, kind]
            best, threat = max(best, weight * factor), threat + bonus
        return best + threat

    def score(self, text: str) -> float:
        evidence = self.base + sum(self.clause(clause) for clause in CLAUSES.split(text.lower()))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, evidence))))

    def evidence(self, score: float) -> float:
        """What the clauses add up to, from a score."""
        return math.log(score / (1 - score)) - self.base

    def scores(self, texts: pa.Array) -> pa.Array:
        """Scores of whole texts; a linear-time search first finds those that can match at all."""
        words = [*self.terms, *sorted(THREATS | INSULTS)]
        texts = pc.fill_null(texts, "")
        seen = pc.match_substring_regex(texts, r"(?i)(?:^|\PL)(?:" + "|".join(words) + ")").to_pylist()
        none = self.score("")
        return pa.array([self.score(texts[i].as_py()) if hit else none for i, hit in enumerate(seen)], pa.float64())


def _beginnings(text: str) -> set[str]:
    words = {word for word in set(WORDS.findall(text.lower())) if len(word) >= SHORTEST}
    return {word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def _document_counts(texts: DataFrame, known: frozenset[str] | None = None) -> DataFrame:
    """In how many toxic and clean documents each word beginning occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                found = _beginnings(text.as_py())
                counts[toxic].update(found & known if known is not None else found)
        for toxic in (0, 1):
            columns = [pa.array(list(counts[toxic]), pa.string()), pa.array([toxic] * len(counts[toxic]), pa.int32()),
                       pa.array(list(counts[toxic].values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "n"])

    return texts.mapInArrow(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"))


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weigh the word beginnings that tell toxic documents apart, and drop those that a shorter one covers.

    A term must be at least 30 times as frequent in toxic documents, and so frequent there that among
    all candidates less than one in a hundred would look like it by chance.
    """
    share = toxic / max(1, toxic + clean)
    terms: dict[str, float] = {}
    for term, t, c in sorted(counts, key=lambda row: (len(row[0]), row[0])):
        weight = math.log((t + 0.5) / (toxic + 1) * (clean + 1) / (c + 0.5))
        n, rate = t + c, t / (t + c)
        surprise = t * math.log(rate / share) + (c * math.log((1 - rate) / (1 - share)) if c else 0) if rate > share else 0
        covered = max((terms.get(term[:k], 0) for k in range(SHORTEST, len(term))), default=0)
        if n and weight > math.log(30) and surprise > math.log(100 * len(counts)) and weight > covered + 1:
            terms[term] = weight
    return terms


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a grammar's weights from documents (`doc_id`, `text`) with labels (`doc_id`, `toxic`).

    Above `MAX_LABELLED` labels, a sample by hash of the id is used. Labels that are null, or have no
    document, don't count. Without toxic labels no word weighs anything.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    parts = max(1, -(-known.count() // MAX_LABELLED))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic").dropDuplicates().checkpoint()
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    candidates = _document_counts(texts.where("toxic = 1")).where(F.col("toxic") >= max(3, toxic // 100))
    candidates = candidates.orderBy(F.desc("toxic"), "term").limit(MAX_TERMS)
    chosen = frozenset(row["term"] for row in candidates.select("term").collect())
    counts = [tuple(row) for row in _document_counts(texts, chosen).select("term", "toxic", "clean").collect()]
    model = ToxicityModel(0.0, choose_terms(counts, toxic, clean))
    score = F.round(F.arrow_udf(model.scores, "double")("text"), 4)
    steps = texts.groupBy(score.alias("score")).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).orderBy("score").collect()
    return ToxicityModel(-best_cut([(model.evidence(min(s, 0.9999)), t, n) for s, t, n in steps]), model.terms)


def best_cut(steps: list[tuple[float, int, int]]) -> float:
    """The evidence that best parts toxic from clean documents, in the middle of its gap.

    `steps` lists rising evidence with the toxic and all documents that have it.
    """
    wrong = sum(n - t for _, t, n in steps)
    cuts = []
    for (low, toxic, total), (high, _, _) in zip(steps, steps[1:]):
        wrong += 2 * toxic - total
        cuts.append((wrong, low - high, (low + high) / 2))
    return min(cuts)[2] if cuts else ASSUMED_WEIGHT / 2


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a whole text; a null or empty one gets the score of a text without a match."""
    return F.arrow_udf(model.scores, "double")(text)


def held_out(id_col: str = "doc_id", parts: int = 5) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts)) == 0, F.lit(False))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5."""
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole documents table with a grammar fitted on labels that are not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
