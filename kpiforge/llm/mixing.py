"""Mix documents of several sources to target weights.

Documents are summed up by the set of sources they belong to. A minimum-cost flow routes the words
of these patterns to the quotas of the sources: a first reading of a document is free and each
further one dearer than the last, so repeats are spread evenly and used only where a quota needs
them. Within a pattern, a seeded order of the documents decides which ones get one reading more.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.storage import stored
from kpiforge.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_PATTERNS = 100_000
ORDER_SLICE = 10_000  # documents of a pattern in one slice of its seeded order, about


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Divide `share` of all words among the sources.

    Sources in order of code points, null last, take the weights in turn. No target exceeds `most`
    times its source; what is over goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(order):
        rest = share * sum(sizes.values()) - sum(targets.values())
        open_weight = sum(weight[s] for s in order if s not in targets)
        dealt = {s: rest * weight[s] / open_weight for s in order if s not in targets}
        above = {s: most * sizes[s] for s in dealt if dealt[s] > most * sizes[s]}
        targets |= above or dealt
    return targets


def route(capacity: dict[tuple, int], quotas: dict[str | None, int], most: int = 2) -> dict[tuple, int]:
    """Words that each pattern of sources gives, by a minimum-cost flow to the quotas.

    A pattern gives up to `most` times its words; its n-th reading costs n - 1 for each word. Shortest
    augmenting paths reach the largest flow at the least cost.
    """
    start, end = ("start",), ("end",)
    left: dict[tuple, dict[tuple, list[list[int]]]] = {}

    def link(a: tuple, b: tuple, room: int, cost: int) -> None:
        forth, back = [room, cost], [0, -cost]
        left.setdefault(a, {}).setdefault(b, []).append([forth, back])
        left.setdefault(b, {}).setdefault(a, []).append([back, forth])

    for pattern, words in capacity.items():
        for reading in range(most):
            link(start, ("pattern", pattern), words, reading)
        for source in pattern:
            link(("pattern", pattern), ("source", source), most * words, 0)
    for source, quota in quotas.items():
        link(("source", source), end, quota, 0)
    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for other, arcs in left.get(node, {}).items():
                for arc in arcs:
                    if arc[0][0] > 0 and cost[node] + arc[0][1] < cost.get(other, float("inf")):
                        cost[other], via[other] = cost[node] + arc[0][1], (node, arc)
                        queue.append(other)
        if end not in cost:
            break
        path, node = [], end
        while node != start:
            node, arc = via[node]
            path.append(arc)
        flow = min(forth[0] for forth, _ in path)
        for forth, back in path:
            forth[0] -= flow
            back[0] += flow
    return {p: sum(back[0] for _, back in left[start][("pattern", p)]) if ("pattern", p) in left.get(start, {}) else 0
            for p in capacity}


def select_documents(docs: DataFrame, given: DataFrame, seed: int) -> DataFrame:
    """Add `taken`: the words that each document gives so that its pattern gives `given` words in all.

    Every document is read equally often, and those first in the seeded order once more. The one at
    the border gives a part, so the sum is exact. The order is cut into slices whose sums are added up
    first; only the documents of one slice are ever sorted together.
    """
    slices = max(1, docs.count() // ORDER_SLICE)
    ranked = docs.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn("slice", F.pmod("place", F.lit(slices)))
    before = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranked.groupBy("pattern", "slice").agg(F.sum("size").alias("words")).select(
        "pattern", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("pattern", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))
    extra = F.greatest(F.lit(0), F.least("size", F.col("once_more") - start))
    return ranked.join(sums, ["pattern", "slice"]).join(F.broadcast(given), "pattern").withColumn(
        "taken", (F.col("readings") * F.col("size") + extra).cast("long")).drop("place", "slice", "earlier", "readings", "once_more")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """Choose how many words of each document the mix takes, repeats counted.

    `docs` has `doc_id`, `text` and `source`, a name or an array of names where a document belongs to
    several sources. Returns `doc_id`, `source`, `size` (words of the text, 0 if null), `source_size`,
    `target` and `taken`; for several sources, size and target are their sums. Each source gets its
    target as far as its documents allow, no document gives more than `most` times its size, and a
    repeated run takes the same. Null is a source of its own, and so is no source at all. Other columns are ignored. At most
    `MAX_PATTERNS` different sets of sources are allowed, as their totals are routed in one place.
    """
    several = docs.schema["source"].dataType.typeName() == "array"
    none = F.array(F.lit(None).cast("string"))
    pattern = F.when(F.size("source") > 0, F.array_sort(F.array_distinct("source"))).otherwise(none) if several else F.array("source")
    sized = stored(docs.select("doc_id", "source", pattern.alias("sources"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = sized.groupBy("sources").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(totals) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of sources")
    capacity = {tuple(row["sources"]): row["size"] for row in totals}
    sizes: dict[str | None, int] = {}
    for sources, size in capacity.items():
        for source in sources:
            sizes[source] = sizes.get(source, 0) + size
    targets = source_targets(sizes, weights, share * sum(capacity.values()) / max(1, sum(sizes.values())), most)
    taken = route(capacity, {source: round(target) for source, target in targets.items()}, most)
    rows = [(i, list(p), sum(sizes[s] for s in p), float(sum(targets[s] for s in p)), taken[p] // max(1, capacity[p]),
             taken[p] % max(1, capacity[p])) for i, p in enumerate(capacity)]
    given = docs.sparkSession.createDataFrame(
        rows, "pattern int, sources array<string>, source_size long, target double, readings long, once_more long")
    numbered = sized.join(F.broadcast(given), "sources").select("doc_id", "source", "size", "pattern", "source_size", "target")
    return select_documents(numbered, given.select("pattern", "readings", "once_more"), seed).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with `taken` words each.

    Rows that repeat both id and text share the words taken from them, rounded up.
    """
    marked = docs.drop("taken").withColumn("mark", F.struct("doc_id", F.xxhash64("text")))
    chosen = mix_sources(marked.select(F.col("mark").alias("doc_id"), "text", "source"))
    chosen = chosen.groupBy("doc_id").agg(F.ceil(F.sum("taken") / F.count(F.lit(1))).alias("taken")).where("taken > 0")
    return marked.join(chosen, marked["mark"] == chosen["doc_id"]).select(*[marked[name] for name in docs.columns if name != "taken"], "taken")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole documents table to the default weights."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
