"""What shoppers do across events: funnel, sessions, items bought together, lists that sell.

Events come from the stored raw table.  One user may send a large share of them, so no step brings
all events of a user or an item into one task: they are first combined per stretch of time, in
parallel, and only these few combined rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflat.functions.columns import utc_date
from eventflat.plans.flat_reports import PURCHASE
from eventflat.sources.tables import read_table

FUNNEL = {"viewers": "view_item", "carts": "add_to_cart", "checkouts": "begin_checkout", "buyers": PURCHASE}
LIST_EVENTS = ("view_item_list", "select_item")
SESSION_GAP_US = 30 * 60 * 1_000_000
_DAY_US = 24 * 60 * 60 * 1_000_000


def _events(spark: SparkSession, tables_dir: str, **leaves: Column) -> DataFrame:
    body = F.col("body")
    return read_table(spark, tables_dir, "raw_snapshot").select(
        body.getField("user_id").alias("user_id"),
        body.getField("event_timestamp").alias("at"),
        body.getField("event_name").alias("event_name"),
        *[leaf.alias(name) for name, leaf in leaves.items()],
    )


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who reach each step from viewing an item to buying, by the UTC day of their first view.

    A step counts when it happens at or after the step before.  Events without a user or a time are left out.
    """
    events = _events(spark, tables_dir).where("user_id IS NOT NULL AND at IS NOT NULL")
    (first, view), *later = FUNNEL.items()
    reached = events.where(F.col("event_name") == view).groupBy("user_id").agg(F.min("at").alias(first))
    before = first
    for step, name in later:
        done = events.where(F.col("event_name") == name).select("user_id", "at")
        times = (
            done.join(reached.select("user_id", before), "user_id")
            .where(F.col("at") >= F.col(before))
            .groupBy("user_id")
            .agg(F.min("at").alias(step))
        )
        reached = reached.join(times, "user_id", "left")
        before = step
    day = utc_date(F.timestamp_micros(F.col(first))).alias("day")
    return reached.groupBy(day).agg(*[F.count(step).alias(step) for step in FUNNEL])


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events in sessions, a new one after more than thirty minutes without an event.

    Events of one user in the same half hour always share a session, so they are combined first; a user
    then has at most 48 rows a day to put in order.  Events without a user or a time are left out.
    """
    revenues = F.filter(F.col("body").getField("items").getField("item_revenue_in_usd"), lambda x: x.isNotNull())
    total = F.when(F.size(revenues) > 0, F.aggregate(revenues, F.lit(0.0), lambda a, x: a + x))
    bought = F.col("event_name") == PURCHASE
    halves = (
        _events(spark, tables_dir, revenue=total)
        .where("user_id IS NOT NULL AND at IS NOT NULL")
        .groupBy("user_id", F.floor(F.col("at") / SESSION_GAP_US).alias("half_hour"))
        .agg(
            F.min("at").alias("started_us"),
            F.max("at").alias("ended_us"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(bought).alias("purchases"),
            F.sum(F.when(bought, F.col("revenue"))).alias("revenue_usd"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.col("started_us") - F.lag("ended_us").over(in_order)
    numbered = halves.withColumn("opens", (pause > SESSION_GAP_US).cast("int")).withColumn(
        "session", F.coalesce(F.sum("opens").over(in_order), F.lit(0))
    )
    return (
        numbered.groupBy("user_id", "session")
        .agg(
            F.min("started_us").alias("started_us"),
            F.max("ended_us").alias("ended_us"),
            *[F.sum(c).alias(c) for c in ("events", "purchases", "revenue_usd")],
        )
        .drop("session")
    )


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items in the same purchase, with how many purchases hold both, and each of them."""
    ids = F.array_sort(F.array_distinct(F.array_compact(F.col("body").getField("items").getField("item_id"))))
    baskets = _events(spark, tables_dir, ids=ids).where(F.col("event_name") == PURCHASE).select("ids")
    alone = baskets.select(F.explode("ids").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select("ids", F.posexplode("ids").alias("pos", "item_a"))
        .select("item_a", F.explode(F.slice("ids", F.col("pos") + 2, F.size("ids"))).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    return (
        pairs.join(alone.select(F.col("item").alias("item_a"), F.col("n").alias("a_purchases")), "item_a")
        .join(alone.select(F.col("item").alias("item_b"), F.col("n").alias("b_purchases")), "item_b")
        .select("item_a", "item_b", "together", "a_purchases", "b_purchases")
    )


_SUMS = ("items", "units", "revenue_usd")


def _credit(touches: DataFrame, purchases: DataFrame, within: list[str], time: str) -> DataFrame:
    """``purchases`` with ``item_list_id``: that of the last touch before them in their group, or null."""
    rows = purchases.withColumn("touch", F.lit(0)).unionByName(
        touches.withColumn("touch", F.lit(1)), allowMissingColumns=True
    )
    # At equal times purchases sort first, so they see only earlier touches.
    so_far = Window.partitionBy(*within).orderBy(time, "touch").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("item_list_id", F.last("item_list_id", ignorenulls=True).over(so_far)).where("touch = 0")


def revenue_by_item_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchased items, units and revenue by the item list where the buyer last met the item.

    Purchases look for a list among the touches of their own day first.  Those that find none are summed per
    day and look among the last touches of earlier days.  Purchases without any touch, or without a
    user, item or time, come under a null list.
    """
    items = F.col("body").getField("items")
    fields = ("item_id", "item_list_id", "quantity", "item_revenue_in_usd")
    # An item that is null itself gives a null entry, which is dropped.
    entries = (
        _events(spark, tables_dir, items=items)
        .where(F.col("event_name").isin(PURCHASE, *LIST_EVENTS))
        .select("user_id", "at", "event_name", F.explode("items").alias("item"))
        .where("item IS NOT NULL")
        .select("user_id", "at", "event_name", *[F.col("item").getField(f).alias(f) for f in fields])
        .withColumn("day", F.floor(F.col("at") / _DAY_US))
    )
    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("at").isNotNull()
    shopper = ["user_id", "item_id"]
    touches = (
        entries.where(F.col("event_name").isin(*LIST_EVENTS) & known & F.col("item_list_id").isNotNull())
        .groupBy(*shopper, "day", "at")
        .agg(F.min("item_list_id").alias("item_list_id"))
    )
    purchases = (
        entries.where(F.col("event_name") == PURCHASE)
        .groupBy(*[F.when(known, F.col(c)).alias(c) for c in (*shopper, "day", "at")])
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("quantity").alias("units"),
            F.sum("item_revenue_in_usd").alias("revenue_usd"),
        )
    )
    sums = [F.sum(c).alias(c) for c in _SUMS]
    same_day = _credit(touches, purchases.withColumn("item_list_id", F.lit(None).cast("string")), [*shopper, "day"], "at")
    open_days = same_day.where("item_list_id IS NULL").groupBy(*shopper, "day", "item_list_id").agg(*sums)
    last_touches = touches.groupBy(*shopper, "day").agg(F.max_by("item_list_id", "at").alias("item_list_id"))
    earlier = _credit(last_touches, open_days, shopper, "day")
    found = same_day.where("item_list_id IS NOT NULL").select("item_list_id", *_SUMS)
    return found.unionByName(earlier.select("item_list_id", *_SUMS)).groupBy("item_list_id").agg(*sums)
