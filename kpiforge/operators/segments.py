"""Customer segments and the signup funnel.

Segment figures are grouped aggregates of the CRM; ranks are then taken over
the handful of resulting segment rows, where a global window is cheap.
The funnel is a single pass of conditional counts over the signups table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import safe_div, strip_ws
from kpiforge.sources.tables import Tables

FUNNEL_STAGES = [
    ("signup", "created_at"),
    ("email_entered", "email_entered_at"),
    ("password_created", "password_created_at"),
    ("email_verified", "email_verified_at"),
    ("payment_added", "payment_added_at"),
    ("first_purchase", "first_purchase_at"),
]


def average_rank_small(value: Column, ascending: bool = True) -> Column:
    """Average-position rank over a small aggregated table; nulls stay null."""
    order = value.asc() if ascending else value.desc()
    rank = F.rank().over(Window.orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(value))
    return F.when(value.isNull(), F.lit(None)).otherwise(rank + (ties - 1) / F.lit(2.0))


def segment_metrics(accounts: DataFrame) -> DataFrame:
    """Per customer type: rows, churn rate, revenue (lifetime value) and mean tickets."""
    return (accounts.where(F.col("customer_type").isNotNull()).groupBy("customer_type")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("churned").alias("churn_rate"),
                 F.sum("lifetime_value").alias("revenue"), F.avg("support_tickets").alias("avg_tickets")))


def segment_insights(accounts: DataFrame, high: float = 0.10, healthy: float = 0.02) -> DataFrame:
    """Segment metrics ranked by churn, with revenue share and an action label."""
    m = segment_metrics(accounts)
    total = F.sum("revenue").over(Window.partitionBy())
    action = (F.when(F.col("churn_rate") > high, "high_priority")
              .when(F.col("churn_rate") < healthy, "healthy").otherwise("monitor"))
    return m.select("customer_type", "customers", "churn_rate", "revenue", "avg_tickets",
                    average_rank_small(F.col("churn_rate")).alias("churn_rank"),
                    F.round(safe_div(F.col("revenue") * 100.0, total), 2).alias("revenue_pct"),
                    action.alias("action"))


SEGMENT_INSIGHTS_JOB_SQL = """
WITH m AS (SELECT customer_type, count(*) AS customers, avg(churned) AS churn_rate, sum(lifetime_value) AS revenue,
                  avg(support_tickets) AS avg_tickets FROM accounts WHERE customer_type IS NOT NULL GROUP BY 1)
SELECT customer_type, customers, churn_rate, revenue, avg_tickets,
       CASE WHEN churn_rate IS NULL THEN NULL
            ELSE rank() OVER (ORDER BY churn_rate) + (count(*) OVER (PARTITION BY churn_rate) - 1) / 2.0 END AS churn_rank,
       round(100.0 * revenue / sum(revenue) OVER (), 2) AS revenue_pct,
       CASE WHEN churn_rate > 0.10 THEN 'high_priority' WHEN churn_rate < 0.02 THEN 'healthy' ELSE 'monitor' END AS action
FROM m
"""


def behavior_segments(accounts: DataFrame) -> DataFrame:
    """Lifetime value, churn, tickets and retention per type, with floored average ranks."""
    m = (accounts.where(F.col("customer_type").isNotNull()).groupBy("customer_type")
         .agg(F.count(F.lit(1)).alias("customers"), F.avg("lifetime_value").alias("avg_lifetime_value"),
              F.avg("churned").alias("churn_rate"), F.avg("support_tickets").alias("avg_support_tickets"),
              F.avg("retention_days").alias("avg_retention_days")))
    base = F.sum("customers").over(Window.partitionBy())
    return m.select("customer_type", "customers", "avg_lifetime_value", "churn_rate", "avg_support_tickets",
                    "avg_retention_days",
                    F.floor(average_rank_small(F.col("avg_lifetime_value"), ascending=False)).cast("int").alias("ltv_rank"),
                    F.floor(average_rank_small(F.col("churn_rate"))).cast("int").alias("churn_rank"),
                    F.round(safe_div(F.col("customers") * 100.0, base), 2).alias("pct_of_base"))


BEHAVIOR_SEGMENTATION_JOB_SQL = """
WITH m AS (SELECT customer_type, count(*) AS customers, avg(lifetime_value) AS avg_lifetime_value,
                  avg(churned) AS churn_rate, avg(support_tickets) AS avg_support_tickets,
                  avg(retention_days) AS avg_retention_days FROM accounts WHERE customer_type IS NOT NULL GROUP BY 1)
SELECT *,
  CAST(floor(CASE WHEN avg_lifetime_value IS NULL THEN NULL ELSE rank() OVER (ORDER BY avg_lifetime_value DESC)
       + (count(*) OVER (PARTITION BY avg_lifetime_value) - 1) / 2.0 END) AS INTEGER) AS ltv_rank,
  CAST(floor(CASE WHEN churn_rate IS NULL THEN NULL ELSE rank() OVER (ORDER BY churn_rate)
       + (count(*) OVER (PARTITION BY churn_rate) - 1) / 2.0 END) AS INTEGER) AS churn_rank,
  round(100.0 * customers / sum(customers) OVER (), 2) AS pct_of_base
FROM m
"""


def segment_leaders(behavior: DataFrame) -> DataFrame:
    """The type leading each measure; the smallest name wins a tie."""
    def lead(measure: str, col: str) -> DataFrame:
        rows = behavior.where(F.col(col).isNotNull())
        return rows.agg(F.min_by("customer_type", F.struct(-F.col(col), F.col("customer_type"))).alias("customer_type"),
                        F.max(col).cast("double").alias("value")).select(
            F.lit(measure).alias("measure"), "customer_type", "value")
    return (lead("lifetime_value", "avg_lifetime_value").unionByName(lead("churn", "churn_rate"))
            .unionByName(lead("retention", "avg_retention_days")))


SEGMENT_LEADERS_SQL = f"""
WITH b AS ({BEHAVIOR_SEGMENTATION_JOB_SQL})
SELECT 'lifetime_value' AS measure, arg_min(customer_type, struct_pack(a := -avg_lifetime_value, b := customer_type)) AS customer_type,
       max(avg_lifetime_value) AS value FROM b WHERE avg_lifetime_value IS NOT NULL
UNION ALL
SELECT 'churn', arg_min(customer_type, struct_pack(a := -churn_rate, b := customer_type)), max(churn_rate) FROM b
WHERE churn_rate IS NOT NULL
UNION ALL
SELECT 'retention', arg_min(customer_type, struct_pack(a := -avg_retention_days, b := customer_type)), max(avg_retention_days)
FROM b WHERE avg_retention_days IS NOT NULL
"""


# --------------------------------------------------------------------------- funnel
def funnel_stages(signups: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Users reaching each stage (its timestamp is set), share of the first stage and step loss."""
    counts = signups.agg(*[F.count(c).alias(name) for name, c in stages])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(name).alias("users"))
        for i, (name, _) in enumerate(stages)])).alias("s")).select("s.*")
    w = Window.orderBy("stage_order")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(w)
    out = stacked.select(
        "stage", F.col("stage_order").cast("int").alias("stage_order"), "users",
        F.when(first == 0, F.lit(0.0)).otherwise(F.round(F.col("users") * 100.0 / first, 2)).alias("pct_of_first"),
        (prev - F.col("users")).alias("lost"),
        F.when(prev.isNull(), F.lit(None)).when(prev == 0, F.lit(0.0))
        .otherwise(F.round((prev - F.col("users")) * 100.0 / prev, 2)).alias("drop_pct"))
    best = Window.orderBy(F.col("drop_pct").desc_nulls_last(), "stage_order")
    return out.withColumn("is_worst", (F.row_number().over(best) == 1) & F.col("drop_pct").isNotNull())


FUNNEL_JOB_SQL = """
WITH c AS (SELECT count(created_at) AS s1, count(email_entered_at) AS s2, count(password_created_at) AS s3,
                  count(email_verified_at) AS s4, count(payment_added_at) AS s5, count(first_purchase_at) AS s6 FROM signups),
l AS (SELECT 'signup' AS stage, 1 AS stage_order, s1 AS users, s1 AS first FROM c UNION ALL
      SELECT 'email_entered', 2, s2, s1 FROM c UNION ALL SELECT 'password_created', 3, s3, s1 FROM c UNION ALL
      SELECT 'email_verified', 4, s4, s1 FROM c UNION ALL SELECT 'payment_added', 5, s5, s1 FROM c UNION ALL
      SELECT 'first_purchase', 6, s6, s1 FROM c),
p AS (SELECT *, lag(users) OVER (ORDER BY stage_order) AS prev FROM l),
d AS (SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, users,
             CASE WHEN first = 0 THEN 0.0 ELSE round(users * 100.0 / first, 2) END AS pct_of_first,
             prev - users AS lost,
             CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE round((prev - users) * 100.0 / prev, 2) END AS drop_pct
      FROM p)
SELECT *, drop_pct IS NOT NULL AND row_number() OVER (ORDER BY drop_pct DESC NULLS LAST, stage_order) = 1 AS is_worst FROM d
"""


def funnel_rises(funnel: DataFrame) -> DataFrame:
    """Stages whose user count rises above the previous stage (inconsistent data)."""
    return funnel.where(F.col("lost") < 0).select("stage", "stage_order", "users", "lost")


def funnel_impact(funnel: DataFrame, value_per_customer: float = 100.0, high_limit: float = 100000.0,
                  recovery: float = 0.10) -> DataFrame:
    """Lost users times value, priority, impact order and the recovery at ``recovery``."""
    steps = funnel.where(F.col("stage_order") >= 2)
    lost_value = F.col("lost") * F.lit(float(value_per_customer))
    steps = steps.withColumn("lost_value", lost_value.cast("double"))
    order = Window.orderBy(F.col("lost_value").desc(), F.col("drop_pct").desc(), F.col("stage_order"))
    rec_users = F.floor(F.col("lost") * F.lit(recovery)).cast("bigint")
    return steps.select(
        "stage", "lost", "lost_value",
        F.when(F.col("lost_value") > high_limit, "HIGH").otherwise("MEDIUM").alias("priority"),
        F.row_number().over(order).cast("int").alias("impact_rank"),
        rec_users.alias("recovered_users"),
        F.floor(rec_users * F.lit(float(value_per_customer))).cast("bigint").alias("recovered_value"))


FUNNEL_IMPACT_SQL = f"""
WITH f AS ({FUNNEL_JOB_SQL}),
s AS (SELECT *, CAST(lost * 100.0 AS DOUBLE) AS lost_value FROM f WHERE stage_order >= 2)
SELECT stage, lost, lost_value, CASE WHEN lost_value > 100000 THEN 'HIGH' ELSE 'MEDIUM' END AS priority,
       CAST(row_number() OVER (ORDER BY lost_value DESC, drop_pct DESC, stage_order) AS INTEGER) AS impact_rank,
       CAST(floor(lost * 0.10) AS BIGINT) AS recovered_users,
       CAST(floor(floor(lost * 0.10) * 100.0) AS BIGINT) AS recovered_value
FROM s
"""


def funnel_bottleneck(signups: DataFrame, value_per_customer: int = 100, stages=FUNNEL_STAGES) -> DataFrame:
    """The step that loses the most users, overall, per signup month and per referral source.

    A tenth of the lost users, and their value, is what winning them back would bring.
    """
    source = F.lower(strip_ws("referral_source"))
    names = {"all": F.lit("all"), "month": F.date_format("created_at", "yyyy-MM"), "source": source}
    cohorts = F.array(*[F.struct(F.lit(kind).alias("type"), name.alias("name")) for kind, name in names.items()])
    counts = signups.select(F.explode(cohorts).alias("c"), *[c for _, c in stages]).where(
        "c.name is not null").groupBy(F.col("c.type").alias("cohort_type"), F.col("c.name").alias("cohort")).agg(
        *[F.count(c).alias(f"n{i}") for i, (_, c) in enumerate(stages)])
    steps = []
    for i, (name, _) in enumerate(stages[1:], 1):
        before, lost = F.col(f"n{i - 1}"), F.col(f"n{i - 1}") - F.col(f"n{i}")
        share = F.when(before == 0, F.lit(0.0)).otherwise(lost / before)
        steps.append(F.struct(lost.alias("lost"), share.alias("share"), F.lit(-i).alias("earlier"), F.lit(name).alias("stage")))
    worst = counts.select("cohort_type", "cohort", F.col("n0").alias("users"), F.array_max(F.array(*steps)).alias("step"))
    return worst.select("cohort_type", "cohort", "users", "step.stage", "step.lost",
                        F.expr("step.lost div 10").alias("recovered_users"),
                        F.expr(f"(step.lost * {int(value_per_customer)}) div 10").alias("recovered_value"))


# --------------------------------------------------------------------------- support
RESPONSE_BUCKETS = ("under_2h", "2_to_4h", "4_to_24h", "over_24h")


def churn_by_response_time(customers: DataFrame) -> DataFrame:
    """Churn per bucket of first-response time and in total, each bucket against the fastest.

    ``customers`` has one row per customer; rows without hours or a churn flag are left out.
    """
    hours = F.col("response_hours")
    bucket = F.when(hours < 2, 0).when(hours < 4, 1).when(hours <= 24, 2).otherwise(3)
    rows = customers.where(hours.isNotNull() & ~F.isnan(hours) & F.col("churned").isNotNull()).select(bucket.alias("b"), "churned")
    sums = rows.agg(*[F.count_if(test & churn).alias(f"{kind}_{name}")
                      for name, test in [*((n, F.col("b") == i) for i, n in enumerate(RESPONSE_BUCKETS)), ("total", F.lit(True))]
                      for kind, churn in (("all", F.lit(True)), ("gone", F.col("churned") == 1))])

    def percent(name: str) -> Column:
        return F.try_divide(100.0 * F.col(f"gone_{name}"), F.col(f"all_{name}"))

    return sums.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("bucket"), F.col(f"all_{name}").alias("customers"), F.col(f"gone_{name}").alias("churned"),
        percent(name).alias("churn_pct"),
        (F.lit(None).cast("double") if name == "total" else F.try_divide(percent(name), percent("under_2h"))).alias("risk_ratio"))
        for name in (*RESPONSE_BUCKETS, "total")])).alias("r")).select("r.*")


# --------------------------------------------------------------------------- table bindings
def run_segment_insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_insights(Tables(spark, tables_dir).accounts)


def run_behavior_segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_segments(Tables(spark, tables_dir).accounts)


def run_segment_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_leaders(behavior_segments(Tables(spark, tables_dir).accounts))


def run_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_stages(Tables(spark, tables_dir).signups)


def run_funnel_bottleneck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_bottleneck(Tables(spark, tables_dir).signups)


def run_funnel_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_impact(funnel_stages(Tables(spark, tables_dir).signups))
