"""Personal data in texts: sure matches by format, further ones by boosted trees.

Spans of four kinds are found by strict formats: e-mail addresses, IP addresses, payment cards and
international phone numbers. Looser generators also propose numbers and spelled-out addresses, which may
overlap these. Boosted trees judge the proposals by their format and the words around them. They learn
from the strict matches, also in weakened forms (a phone number without its country code, "name at host dot com"),
against forms that can't be personal data: dates, order numbers, wrong check digits, ordinary words put in the form of an
address, and digits in the form of an article number. Proposals that may be either are never learned from. A threshold set on values that the trees
have not seen decides which proposals are added; strict matches always stay.

Everything runs as DataFrame expressions. Positions come from the lengths of the pieces between matches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.storage import stored
from kpiforge.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# The formats, written so that a search never tries a place twice: a match starts where the last one
# ended or after a character that can't belong to it, and gives nothing back.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HOST = "[A-Za-z0-9-]{2,63}+"
# Proposals: numbers of at least seven digits and marks, and addresses in words.
PROPOSALS = {
    "number": r"(?<![A-Za-z0-9+.])[(+]?[0-9][0-9\x20().-]{5,40}[0-9](?![A-Za-z0-9])",
    "address": rf"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+(?: ?[(\[]at[)\]] ?{HOST}(?:(?: ?[(\[]dot[)\]] ?| dot |\.){HOST})+| at {HOST}(?: dot {HOST})+)",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
SPELLED = r"(?i)[(\[]at[)\]]| at [A-Za-z0-9-]+ dot "
SMALL_NUMBER = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
DATE = r"^(?:(?:19|20)[0-9]{2}[-./\x20][0-9]{1,2}[-./\x20][0-9]{1,2}|[0-9]{1,2}[-./\x20][0-9]{1,2}[-./\x20](?:19|20)[0-9]{2})(?![0-9])"
ORDER = r"(?i)(?:order|invoice|ticket|item|serial|part|article|isbn|version|ref(?:erence)?|number|no|nr|id|#)\W*$"
ENDINGS = r"(?i)(?<![a-z])(?:com|net|org|edu|gov|info|biz|io|example|test|uk|fr|nl|pl|ch|eu|ca|au|jp|br|ru|cn)$"  # usual last parts of host names
HINTS = r"(?i)(?:phone|tel|call|fax|mobil|card|visa|iban|account|mail|contact|host|server|address)\W*$"
FEATURES = ("digits", "letters", "groups", "spaces", "dashes", "dots", "plus", "brackets", "spelled", "ending", "date", "order", "hint",
            "after_letter", "first", "last")
MIN_PRECISION = 0.99
CONTEXT = 24


def luhn(digits: Column) -> Column:
    """True if the check digit of a number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What a format can't say: the size of numbers, how many digits there are, and the check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{SMALL_NUMBER}(?:\.{SMALL_NUMBER}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with the length of the piece before each, as an array of structs."""
    between = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda value, i: F.struct(
        F.lit(kind).alias("kind"), i.cast("long").alias("place"), F.length(between[i]).cast("long").alias("gap"),
        F.length(value).cast("long").alias("size"), (is_valid(kind, value) if kind in FORMATS else F.lit(False)).alias("valid"),
        F.substring(value, 1, 80).alias("value"), F.substring(between[i], -CONTEXT, CONTEXT).alias("before")))
    possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike(SPELLED) if kind == "address" else F.lit(True)
    if kind != "email" and kind != "address":
        possible = possible & text.rlike("[0-9]")
    return F.when(possible, found).otherwise(F.array().cast(
        "array<struct<kind:string,place:bigint,gap:bigint,size:bigint,valid:boolean,value:string,before:string>>"))


def find_spans(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: `row`, `doc_id`, `kind`, `start`, `end`, `valid`, `value`, `before`.

    A document without any has one row without a kind. `row` tells documents apart that repeat an id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.flatten(F.array(*(matches(text, kind, pattern) for kind, pattern in (FORMATS | PROPOSALS).items())))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found")).select(
        "row", "doc_id", F.explode_outer("found").alias("m")).select("row", "doc_id", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).drop("place", "gap", "size")


def with_overlap(spans: DataFrame) -> DataFrame:
    """Add `overlaps`: whether a proposal shares a character with a valid span of its document."""
    sure = F.when(F.col("valid"), F.col("end")), F.when(F.col("valid"), F.col("start"))
    before = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(1, Window.unboundedFollowing)
    return spans.withColumn("overlaps", F.coalesce(F.max(sure[0]).over(before) > F.col("start"), F.lit(False))
                            | F.coalesce(F.min(sure[1]).over(after) < F.col("end"), F.lit(False)))


def with_features(spans: DataFrame) -> DataFrame:
    """Numbers that describe the format of a span and its context."""
    value = F.col("value")

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{pattern}]", "")).cast("double")

    return spans.select("*", *(column.alias(name) for name, column in {
        "digits": count("0-9"), "letters": count("A-Za-z"), "spaces": count(r"\x20"), "dashes": count("-"), "dots": count("."),
        "plus": count("+"), "brackets": count("()"), "groups": F.size(F.split(value, "[^A-Za-z0-9]+")).cast("double"),
        "spelled": value.rlike(r"(?i)[ (\[]at[ )\]]").cast("double"),
        "ending": (value.rlike("[A-Za-z]") & value.rlike(ENDINGS)).cast("double"), "date": value.rlike(DATE).cast("double"),
        "order": F.col("before").rlike(ORDER).cast("double"), "hint": F.col("before").rlike(HINTS).cast("double"),
        "first": F.length(F.regexp_extract(value, "^[^A-Za-z0-9]*([A-Za-z0-9]*)", 1)).cast("double"),
        "last": F.length(F.regexp_extract(value, "([A-Za-z0-9]*)$", 1)).cast("double"),
        "after_letter": F.col("before").rlike(r"[A-Za-z]$").cast("double")}.items()))


def training_rows(spans: DataFrame) -> DataFrame:
    """Values that are surely personal data as 1 and surely not as 0, from every span that is either.

    `source` is the value that a row was made from, so that all its forms can be held out together.
    """
    value, before = F.col("value"), F.col("before")
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    never = ~F.col("valid") & ~F.col("overlaps") & (
        ((F.col("kind") == "card") & digits.between(13, 19)) | (F.col("kind") == "ip")
        | ((F.col("kind") == "number") & (value.rlike(DATE) | before.rlike(ORDER))))
    useful = spans.where(F.col("valid") | never).select(
        F.col("valid").cast("int").alias("label"), "kind", "value", "before", F.col("value").alias("source"))
    sure = useful.where("label = 1")
    local = sure.where("kind = 'phone'").withColumn("value", F.regexp_replace("value", r"^\+[0-9]{1,3}[\x20.-]*", ""))
    mail = sure.where("kind = 'email'")
    spelled = [mail.withColumn("value", F.regexp_replace(F.regexp_replace("value", "@", at), r"\.", dot)) for at, dot in ((" at ", " dot "), ("(at)", "."))]
    words = F.regexp_extract_all("before", F.lit("[A-Za-z]{2,}"), F.lit(0))
    prose = sure.where(F.size(words) >= 2).withColumn("value", F.concat(words[0], F.lit(" at "), words[1], F.lit(" dot "), F.element_at(words, -1)))
    article = local.withColumn("value", F.regexp_replace(F.regexp_replace("value", "[^0-9]", ""), "^(.{5})(..)", "$1-$2-"))
    made_up = prose.unionByName(article).withColumn("label", F.lit(0)).withColumn("before", F.lit(""))
    return reduce(DataFrame.unionByName, [useful, local, *spelled, made_up])


def choose_proposals(spans: DataFrame) -> DataFrame | None:
    """Proposals that the trees accept, with their kind, or None if there is nothing to learn from."""
    rows = with_features(training_rows(spans)).withColumn("fold", F.pmod(F.xxhash64("source"), F.lit(4))).checkpoint()
    if rows.where("fold > 0").select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, minInstancesPerNode=10, seed=1).fit(vectors.transform(rows.where("fold > 0")))
    model.setPredictionCol("").setRawPredictionCol("")
    score = vector_to_array("probability")[1]
    unseen = model.transform(vectors.transform(rows.where("fold = 0"))).select("label", F.round(score, 3).alias("score"))
    steps = unseen.groupBy("score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("score")).collect()
    right = total = 0
    threshold = None
    for score_step, r, n in steps:  # at most 1,001 rows, since scores are rounded
        right, total = right + r, total + n
        if right >= MIN_PRECISION * total:
            threshold = score_step
    if threshold is None:
        return None
    kind = F.when(F.col("kind") == "address", "email").when(F.col("digits") >= 13, "card").when(
        (F.col("dots") == 3) & (F.col("groups") == 4), "ip").otherwise("phone")
    proposals = vectors.transform(with_features(spans.where("kind in ('number', 'address') and not overlaps")))
    return model.transform(proposals).where(score >= threshold).withColumn("kind", kind)


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text (`doc_id`, `text`), strict matches and added ones.

    Returns one row for each row of `docs`: `doc_id`, `base` and `spans`, both arrays of structs of
    `kind` (its number in `KINDS`), `start` and `end` in characters, end exclusive, sorted by kind and
    start. A null text counts as empty and has none. Other columns are ignored.
    """
    spans = stored(with_overlap(find_spans(docs)), "spans")
    added = choose_proposals(spans)
    columns = ["row", "doc_id", "kind", "start", "end"]
    rows = spans.select(*columns, *(F.coalesce("valid", F.lit(False)).alias(name) for name in ("sure", "chosen")))
    if added is not None:
        rows = rows.unionByName(added.select(*columns, F.lit(False).alias("sure"), F.lit(True).alias("chosen")))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1
    span = F.struct(number.alias("kind"), F.col("start"), F.col("end"))
    return rows.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("sure"), span))).alias("base"),
        F.array_sort(F.collect_list(F.when(F.col("chosen"), span))).alias("spans")).drop("row")


def has_kind(number: int) -> Callable[[Column], Column]:
    """A test for spans of one kind."""
    return lambda span: span["kind"] == number


def span_list(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), (s["kind"] + 1).cast("int")), s["start"], s["end"])), ",")


def run_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole documents table: counts by kind, a digest of the strict spans, and all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("spans", has_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
