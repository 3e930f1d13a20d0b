"""How likely each owner is to stay away in the coming months.

The past is a set of trials.  For every earlier month the same question is asked that is
now open: who of the owners known by then bought nothing in the months that followed?
Owners are described by how long ago they last bought, in how many of their recent months
they did, and on how many days; the share that stayed away among owners described alike
is the forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import calendar_date
from grocerlens.plans.sales import item_sales
from grocerlens.workspace import materialize

#: Months of a window, months looked back on, and earlier windows to learn from.
WINDOW, RECENT, TRIALS = 3, 12, 24
#: Trials by which a description's own share is drawn to that of the wider one.
PRIOR = 5.0


def _month(day: str) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def _described(owners: DataFrame) -> DataFrame:
    """``owners`` (card_no, months, start) by what is known before ``start``; those unknown then are left out.

    ``months`` holds each month with a purchase and its number of days.
    """
    start = F.col("start")
    known = F.filter("months", lambda one: one["month"] < F.col("start"))
    recent = F.filter("known", lambda one: one["month"] >= F.col("start") - RECENT)
    months = F.transform("known", lambda one: one["month"])
    span = F.least(start - F.array_min(months), F.lit(RECENT))  # a new owner has fewer months to look back on
    days = F.aggregate("recent", F.lit(0).cast("bigint"), lambda total, one: total + one["days"])
    return (
        owners.withColumn("known", known)
        .where(F.size("known") > 0)
        .withColumn("recent", recent)
        .select(
            "card_no",
            "start",
            F.least(start - F.array_max(months), F.lit(RECENT + 1)).alias("since"),
            F.round(F.size("recent") * 6 / span).cast("int").alias("active"),
            F.round(F.log2(1 + days * F.lit(RECENT) / span)).cast("int").alias("often"),
            (~F.exists("months", lambda one: one["month"].between(F.col("start"), F.col("start") + WINDOW - 1))).alias("lapsed"),
        )
    )


def lapse_risk(prepared: DataFrame, first_month: tuple[int, int] | None = None) -> DataFrame:
    """``(card_no, risk, lapsed)`` for every owner with an item sale before a window of three months.

    ``first_month`` (year, month) begins the window; by default it ends with the latest
    month.  ``risk`` is the forecast probability of no item sale in the window, learned
    from sales before it alone.  ``lapsed`` says what happened, or is null when the window
    isn't over.  Without an earlier window to learn from the risk is 0.5.
    """
    days = item_sales(prepared).where("card_no is not null and trans_date is not null").select("card_no", calendar_date("trans_date").alias("day"))
    monthly = days.groupBy("card_no", _month("day").alias("month")).agg(F.count_distinct("day").alias("days"))
    owners = materialize(  # one row per owner, with at most one entry for each calendar month
        monthly.groupBy("card_no").agg(F.collect_list(F.struct("month", "days")).alias("months")), name="owner-months"
    )
    latest = owners.agg(F.max(F.array_max(F.transform("months", lambda one: one["month"])))).first()[0] or 0
    start = latest - WINDOW + 1 if first_month is None else first_month[0] * 12 + first_month[1] - 1

    # a trial's own window must be over before this one begins
    starts = F.sequence(F.lit(start - WINDOW - TRIALS + 1), F.lit(start - WINDOW))
    trials = _described(owners.withColumn("start", F.explode(starts)))
    cells = materialize(  # at most some hundred rows, whatever the number of owners
        trials.groupBy("since", "active", "often").agg(F.count(F.lit(1)).alias("n"), F.count_if("lapsed").alias("gone")),
        name="lapse-trials",
    )
    whole = cells.agg(F.sum("n").alias("n"), F.sum("gone").alias("gone")).first()
    share = whole.gone / whole.n if whole.n else 0.5

    def drawn(lower: Column) -> Column:
        return (F.coalesce("gone", F.lit(0)) + PRIOR * lower) / (F.coalesce("n", F.lit(0)) + PRIOR)

    now = _described(owners.withColumn("start", F.lit(start)))
    risk = F.lit(share)
    for keys in (["since"], ["since", "active"], ["since", "active", "often"]):
        rates = cells.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("gone").alias("gone"))
        now = now.join(F.broadcast(rates), keys, "left").withColumn("risk", drawn(risk)).drop("n", "gone")
        risk = F.col("risk")
    is_over = start + WINDOW - 1 <= latest
    return now.select("card_no", "risk", (F.col("lapsed") if is_over else F.lit(None).cast("boolean")).alias("lapsed"))
