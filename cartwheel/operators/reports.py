"""Report outputs per date-range request: the insight brief and the long report table.

Both assemble the per-request figures of ``cartwheel.operators.ranges`` with the
RFM segment figures of the stored users, which do not depend on dates.  The
segment figures have at most six rows and are attached to every request with a
broadcast equi-join on a constant key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.config import CODES, WINDOW_END, WINDOW_START
from cartwheel.operators import ranges
from cartwheel.operators.funnel import step_rate
from cartwheel.operators.rfm import high_value_ratio, segment_counts, segment_shares


def _attach_constant(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a small, request-independent table to every row of ``left``.

    ``right`` must be bounded by construction (a one-row aggregate or at most
    six segment rows), which is what makes the broadcast safe.
    """
    return (left.withColumn("_k", F.lit(1))
            .join(F.broadcast(right.withColumn("_k", F.lit(1))), "_k", "inner").drop("_k"))


def _listed(rows: DataFrame, order: str, name: str, shown: dict[str, str]) -> DataFrame:
    """``request_id`` and the list ``name`` of its rows, sorted by ``order``, with the fields ``shown``.

    Callers pass rows that are few for each request: hours, or the best of something.
    """
    fields = [order, *[c for c in shown if c != order]]
    lists = rows.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_l"))
    return lists.select("request_id", F.transform(
        "_l", lambda r: F.struct(*[r[c].cast(kind).alias(c) for c, kind in shown.items()])).alias(name))


def dashboard_page(ev: DataFrame, windows: DataFrame, rfm: DataFrame, start: _dt.date = WINDOW_START,
                   end: _dt.date = WINDOW_END, activity: DataFrame | None = None,
                   plan: ranges.RequestPlan | None = None, preview: int = 100) -> DataFrame:
    """One row per request with all that its page shows.

    Headline numbers, users per funnel step, hourly counts, the five best-selling categories,
    the segments of the stored users and the first ``preview`` events.  A request that selects
    nothing has zeros and empty lists, but for the segments, which do not depend on dates.
    """
    activity = ranges.request_activity(ev) if activity is None else activity
    plan = plan or ranges.RequestPlan(windows, start, end)
    users = ranges.funnel_step_users(ev, windows, start, end, activity=activity, plan=plan).select(
        "request_id", F.array(*[F.col(c).cast("bigint") for c in CODES]).alias("funnel_users"))
    hours = _listed(ranges.hourly_by_window(ev, windows, CODES, start, end, activity, plan), "hour", "hours",
                    {"hour": "int", **dict.fromkeys(CODES, "bigint")})
    top = _listed(ranges.top_categories_by_window(ev, windows, 5, start, end, activity, plan), "position",
                  "top_categories", {"category_id": "bigint", "purchases": "bigint"})
    first = ranges.with_range(windows, start, end).select("request_id", "range_id").join(
        ranges.first_events_by_range(ev, plan.dates, preview), "range_id").drop("range_id")
    by_size = F.struct((-F.col("users")).alias("n"), "segment")
    sizes = segment_counts(rfm).agg(F.sort_array(F.collect_list(by_size)).alias("_s"))
    sizes = sizes.select(F.transform("_s", lambda r: F.struct(
        r["segment"].alias("segment"), (-r["n"]).alias("users"))).alias("segments"))

    out = ranges.dashboard_kpis(ev, windows, start, end, activity, plan).join(users, "request_id")
    lists = {"hours": hours, "top_categories": top, "preview": first}
    for name, rows in lists.items():
        out = out.join(rows, "request_id", "left").withColumn(
            name, F.coalesce(name, F.array().cast(rows.schema[name].dataType)))
    return _attach_constant(out, sizes).select(
        "request_id", "start_date", "end_date", "total_users", "total_pv", "total_buy", "conversion", "retention",
        "funnel_users", "hours", "top_categories", "segments", "preview")


def insight_brief(ev: DataFrame, windows: DataFrame, rfm: DataFrame,
                  start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                  activity: DataFrame | None = None,
                  plan: ranges.RequestPlan | None = None) -> DataFrame:
    """One row per request with every fact handed to the insight writer."""
    activity = ranges.request_activity(ev) if activity is None else activity
    kpis = ranges.dashboard_kpis(ev, windows, start, end, activity, plan)
    steps = ranges.funnel_step_users(ev, windows, start, end, activity=activity, plan=plan)
    funnel = steps.select(
        "request_id",
        F.array(*[F.col(c).cast("bigint") for c in CODES]).alias("funnel_users"),
        F.array(*[step_rate(F.col(CODES[i]), F.col(CODES[i - 1]))
                  for i in range(1, len(CODES))]).alias("funnel_rates"))
    peaks = (ranges.peak_hours_by_window(ev, windows, ("buy",), start, end, activity, plan)
             .select("request_id", F.col("peak_hour").alias("buy_peak")))
    top3 = ranges.top_categories_by_window(ev, windows, 3, start, end, activity, plan)
    top_lists = top3.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "category_id"))).alias("_t"))
    top_lists = top_lists.select("request_id",
                                 F.transform("_t", lambda s: s["category_id"]).alias("top_categories"))
    ratio = high_value_ratio(rfm).select("high_value_ratio")
    out = (kpis.join(funnel, "request_id", "left").join(peaks, "request_id", "left")
           .join(top_lists, "request_id", "left"))
    out = out.withColumn("top_categories", F.coalesce(
        F.col("top_categories"), F.array().cast("array<bigint>")))
    return _attach_constant(out, ratio).select(
        "request_id", "start_date", "end_date", "total_users", "total_pv", "total_buy",
        "conversion", "retention", "funnel_users", "funnel_rates",
        F.col("buy_peak").cast("int").alias("buy_peak"), "top_categories", "high_value_ratio")


def report_table(ev: DataFrame, windows: DataFrame, rfm: DataFrame,
                 start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                 activity: DataFrame | None = None,
                 plan: ranges.RequestPlan | None = None) -> DataFrame:
    """The report's figures per request as rows (section, position, item, value, pct)."""
    activity = ranges.request_activity(ev) if activity is None else activity
    kpis = ranges.dashboard_kpis(ev, windows, start, end, activity, plan)
    kpi_items = ["total_users", "total_pv", "total_buy", "conversion", "retention"]
    kpi_rows = kpis.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(item).alias("item"),
                 F.col(item).cast("double").alias("value"), F.lit(None).cast("double").alias("pct"))
        for i, item in enumerate(kpi_items)])).alias("r")).select(
        "request_id", F.lit("kpi").alias("section"), "r.*")

    funnel = ranges.funnel_by_window(ev, windows, start, end, activity=activity, plan=plan)
    funnel_rows = funnel.select("request_id", F.lit("funnel").alias("section"),
                                F.col("step_no").alias("position"), F.col("step").alias("item"),
                                F.col("users").cast("double").alias("value"),
                                F.col("rate").alias("pct"))

    shares = segment_shares(rfm)
    seg = shares.select(
        F.row_number().over(Window.orderBy(F.desc("users"), "segment")).alias("position"),
        F.col("segment").alias("item"), F.col("users").cast("double").alias("value"),
        F.col("share").alias("pct"))
    seg_rows = _attach_constant(windows.select("request_id"), seg).select(
        "request_id", F.lit("segment").alias("section"), "position", "item", "value", "pct")

    top3 = ranges.top_categories_by_window(ev, windows, 3, start, end, activity, plan)
    top_rows = top3.select("request_id", F.lit("top_category").alias("section"), "position",
                           F.col("category_id").cast("string").alias("item"),
                           F.col("purchases").cast("double").alias("value"),
                           F.lit(None).cast("double").alias("pct"))
    out = kpi_rows.unionByName(funnel_rows).unionByName(seg_rows).unionByName(top_rows)
    return out.select("request_id", "section", F.col("position").cast("int").alias("position"),
                      "item", "value", "pct")


def insight_markdown(brief: DataFrame) -> DataFrame:
    """A short Chinese Markdown note per request that says what its figures call for.

    The note opens with the size of the range.  Each further line appears only when its
    figures give reason for it: carts that are not paid for, buyers who come at another
    hour than right after midnight, few returning users, and the categories to restock.
    A range without events gets a note that says so, and no advice.
    """
    users, carts, buyers = F.col("total_users"), F.col("funnel_users")[2], F.col("funnel_users")[3]
    unpaid = carts - buyers
    lines = [
        F.format_string("**%s 至 %s**：%d 人来访，共浏览 %d 次、下单 %d 次。",
                        F.col("start_date").cast("string"), F.col("end_date").cast("string"), users,
                        F.col("total_pv"), F.col("total_buy")),
        F.when(unpaid > 0, F.format_string(
            "- 加购的人比付款的人多 %d 位（%d 对 %d）。先核对这些商品的库存和运费，再决定是否降价。",
            unpaid, carts, buyers)),
        F.when(F.col("buy_peak").isNotNull(), F.format_string(
            "- 下单最集中的是 %d 点。客服排班和系统维护应避开或覆盖这一小时。", F.col("buy_peak"))),
        F.when((F.col("start_date") < F.col("end_date")) & (F.col("retention") < 50), F.format_string(
            "- 首次来访后，第二天又来的只有 %.2f%%。可抽查首日浏览而未收藏的用户看过什么。", F.col("retention"))),
        F.when(F.size("top_categories") > 0, F.concat(
            F.lit("- 卖得最多的品类编号："), F.array_join(F.col("top_categories").cast("array<string>"), "、"),
            F.lit("。补货时先看它们。"))),
    ]
    text = F.when(users == 0, F.lit("该日期范围内没有数据。")).otherwise(F.concat_ws("\n", *lines))
    shown = F.array_join(F.col("funnel_users").cast("array<string>"), "→")
    return brief.select("request_id", "start_date", "end_date",
                        F.coalesce(shown, F.lit("")).alias("funnel"), text.alias("insight_markdown"))
