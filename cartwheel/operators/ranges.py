"""Figures for date-range report requests, all requests in one job.

Each request selects the cleaned events dated ``start_date..end_date``; a null
date or a start after the end selects none, and requests are independent even
when their ranges repeat.

The events are read once and reduced to counts that no longer hold users, and
only then meet the requested ranges.  A log window of n days has at most
n * (n + 1) / 2 different ranges, so this join stays small however many requests
there are; each request then looks up the figures of its range.

Distinct users of a range need no grouping of users by range: a user is counted
at the first active date in the range, which is the one whose previous active
date is before the range starts.  So user-days are counted by date, previous
active date and activity on the next day, and ranges add up these counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cartwheel.config import CODES, WINDOW_END, WINDOW_START
from cartwheel.functions.labels import is_known
from cartwheel.operators.categories import top_categories_per
from cartwheel.operators.funnel import step_rate
from cartwheel.operators.hourly import conversion

REQUEST_KEYS = ["request_id", "start_date", "end_date"]


def with_range(windows: DataFrame, start: _dt.date = WINDOW_START,
               end: _dt.date = WINDOW_END) -> DataFrame:
    """Requests with ``range_id``, equal for requests that select the same dates of the
    log window, and null for those that select none."""
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.col("end_date"), F.lit(end))
    days = (end - start).days + 1
    number = F.datediff(lo, F.lit(start)) * days + F.datediff(hi, F.lit(start))
    selects = (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
               & (F.col("start_date") <= F.col("end_date")) & (lo <= hi))
    return windows.select(*REQUEST_KEYS, F.when(selects, number).alias("range_id"))


def range_dates(windows: DataFrame, start: _dt.date = WINDOW_START,
                end: _dt.date = WINDOW_END) -> DataFrame:
    """(range_id, first_day, last_day, date) for each date of each different range.

    Bounded by the length of the log window, which makes its broadcast safe.
    """
    days = (end - start).days + 1
    ranges = with_range(windows, start, end).where("range_id is not null").select("range_id").distinct()
    first = F.date_add(F.lit(start), F.floor(F.col("range_id") / days).cast("int"))
    last = F.date_add(F.lit(start), (F.col("range_id") % days).cast("int"))
    return F.broadcast(ranges.select("range_id", first.alias("first_day"), last.alias("last_day"))
                       .select("*", F.explode(F.sequence("first_day", "last_day")).alias("date")))


class RequestPlan:
    """The different ranges of the requests, and the runs of dates that they select."""

    def __init__(self, windows: DataFrame, start: _dt.date = WINDOW_START,
                 end: _dt.date = WINDOW_END):
        self.windows = windows
        self.dates = range_dates(windows, start, end)
        wanted = sorted(r["date"] for r in self.dates.select("date").distinct().collect())
        self.spans: list[tuple[_dt.date, _dt.date]] = []
        for day in wanted:
            if self.spans and (day - self.spans[-1][1]).days == 1:
                self.spans[-1] = (self.spans[-1][0], day)
            else:
                self.spans.append((day, day))


def _dates(windows: DataFrame, start: _dt.date, end: _dt.date,
           plan: "RequestPlan | None") -> DataFrame:
    return plan.dates if plan is not None else range_dates(windows, start, end)


# Grouping sets of the request activity table, one scan and one shuffle for all
# per-request figures: rows per user and code, and a detail set per hour, code
# and category from which hourly counts and category purchases are sums.
_ACTIVITY_COLUMNS = ["date", "user_id", "behavior_type", "hour", "category_id"]
_ACTIVITY_SETS = {
    "user": ["date", "user_id", "behavior_type"],
    "detail": ["date", "hour", "behavior_type", "category_id"],
}
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("user_id", T.LongType()),
    T.StructField("behavior_type", T.StringType()), T.StructField("hour", T.IntegerType()),
    T.StructField("category_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("_set", T.LongType())])


def _set_id(name: str) -> int:
    """Spark's grouping id of a set: one bit per column left out, first column highest."""
    used = set(_ACTIVITY_SETS[name])
    n = len(_ACTIVITY_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_ACTIVITY_COLUMNS) if c not in used)


def request_activity(ev: DataFrame) -> DataFrame:
    """Events reduced once to everything the date-range figures need.

    One ``GROUPING SETS`` aggregate over the events: events per (date, user,
    code) and per (date, hour, code, category).  The event table is read once;
    each set is pre-aggregated in the scan task, so a hot user or category
    ships one row per task and set.
    """
    return (ev.groupingSets([_ACTIVITY_SETS[k] for k in ("user", "detail")], *_ACTIVITY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().cast("long").alias("_set")))


def activity_set(activity: DataFrame, name: str) -> DataFrame:
    """The rows of one grouping set, with only that set's columns."""
    return activity.where(F.col("_set") == _set_id(name)).select(*_ACTIVITY_SETS[name], "n")


def _per_user(activity: DataFrame) -> DataFrame:
    """Per-user activity rows, hash-partitioned by user so that both the per-user
    and the per-(user, code) windows below run without another shuffle.  A user
    has at most one row per day and code, so no partition holds a hot user's events."""
    return activity_set(activity, "user").repartition("user_id")


def _with_neighbours(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_prev`` (previous active date) and ``_next_day`` (active the next day)
    to rows with one row per (keys, date)."""
    w = Window.partitionBy(*keys).orderBy("date")
    return rows.withColumns({
        "_prev": F.lag("date").over(w),
        "_next_day": F.lead("date").over(w) == F.date_add(F.col("date"), 1)})


def _firsts_in_range(rows: DataFrame, dates: DataFrame, *keys: str) -> DataFrame:
    """How many users (``n``) are first active in a range on each date, by ``keys``.

    Counted over all users before the join with the ranges.
    """
    counted = rows.groupBy("date", "_prev", "_next_day", *keys).agg(F.count(F.lit(1)).alias("n"))
    return (counted.join(dates, "date", "inner")
            .where(F.col("_prev").isNull() | (F.col("_prev") < F.col("first_day"))))


def users_and_retention(activity: DataFrame, dates: DataFrame) -> DataFrame:
    """Per range: distinct users selected and users retained next day.

    A user is retained when active, within the range, on the day after their
    first active date in the range.
    """
    user_days = _per_user(activity).select("user_id", "date").distinct()
    firsts = _firsts_in_range(_with_neighbours(user_days, ["user_id"]), dates)
    retained = F.coalesce(F.col("_next_day"), F.lit(False)) & (
        F.date_add(F.col("date"), 1) <= F.col("last_day"))
    return firsts.groupBy("range_id").agg(
        F.sum("n").alias("total_users"),
        F.sum(F.when(retained, F.col("n")).otherwise(0)).alias("retained"))


def event_totals(activity: DataFrame, dates: DataFrame) -> DataFrame:
    """Per range: views and purchases selected."""
    code = F.col("behavior_type")
    per_date = (activity_set(activity, "detail").where(code.isin("pv", "buy"))
                .groupBy("date").agg(F.sum(F.when(code == "pv", F.col("n"))).alias("pv"),
                                     F.sum(F.when(code == "buy", F.col("n"))).alias("buy")))
    return (per_date.join(dates, "date", "inner").groupBy("range_id")
            .agg(F.coalesce(F.sum("pv"), F.lit(0)).cast("bigint").alias("total_pv"),
                 F.coalesce(F.sum("buy"), F.lit(0)).cast("bigint").alias("total_buy")))


def _retention(retained, users):
    return F.when(users == 0, F.lit(0.0)).otherwise(F.try_divide(retained, users) * 100)


def dashboard_kpis(ev: DataFrame, windows: DataFrame, start: _dt.date = WINDOW_START,
                   end: _dt.date = WINDOW_END, activity: DataFrame | None = None,
                   plan: RequestPlan | None = None) -> DataFrame:
    """Per request: users, views, purchases, conversion and next-day retention."""
    dates = _dates(windows, start, end, plan)
    activity = request_activity(ev) if activity is None else activity
    users = users_and_retention(activity, dates)
    totals = event_totals(activity, dates)
    out = (with_range(windows, start, end)
           .join(users, "range_id", "left").join(totals, "range_id", "left")
           .fillna(0, ["total_users", "retained", "total_pv", "total_buy"]))
    return out.select(*REQUEST_KEYS, "total_users", "total_pv", "total_buy",
                      conversion("total_buy", "total_pv").alias("conversion"),
                      _retention(F.col("retained"), F.col("total_users")).alias("retention"))


def retention_by_window(ev: DataFrame, windows: DataFrame, start: _dt.date = WINDOW_START,
                        end: _dt.date = WINDOW_END, activity: DataFrame | None = None,
                        plan: RequestPlan | None = None) -> DataFrame:
    """Per request: users, retained users and next-day retention."""
    activity = request_activity(ev) if activity is None else activity
    users = users_and_retention(activity, _dates(windows, start, end, plan))
    out = (with_range(windows, start, end).join(users, "range_id", "left")
           .fillna(0, ["total_users", "retained"]))
    return out.select("request_id", F.col("total_users").alias("users"), "retained",
                      _retention(F.col("retained"), F.col("total_users")).alias("retention"))


def funnel_step_users(ev: DataFrame, windows: DataFrame, start: _dt.date = WINDOW_START,
                      end: _dt.date = WINDOW_END, codes: tuple[str, ...] = CODES,
                      activity: DataFrame | None = None,
                      plan: RequestPlan | None = None) -> DataFrame:
    """Per request: one column per code with the distinct users of that step."""
    dates = _dates(windows, start, end, plan)
    activity = request_activity(ev) if activity is None else activity
    steps = _per_user(activity).where(is_known(F.col("behavior_type"), codes))
    firsts = _firsts_in_range(_with_neighbours(steps, ["user_id", "behavior_type"]), dates,
                              "behavior_type")
    per_code = firsts.groupBy("range_id").agg(
        *[F.sum(F.when(F.col("behavior_type") == c, F.col("n"))).alias(c) for c in codes])
    return (with_range(windows, start, end).join(per_code, "range_id", "left")
            .fillna(0, list(codes)).select("request_id", *codes))


def funnel_by_window(ev: DataFrame, windows: DataFrame, start: _dt.date = WINDOW_START,
                     end: _dt.date = WINDOW_END, codes: tuple[str, ...] = CODES,
                     activity: DataFrame | None = None,
                     plan: RequestPlan | None = None) -> DataFrame:
    """Four rows per request: step users and step-to-step rates."""
    wide = funnel_step_users(ev, windows, start, end, codes, activity, plan)
    steps = []
    for i, code in enumerate(codes):
        rate = (F.lit(None).cast("double") if i == 0
                else step_rate(F.col(code), F.col(codes[i - 1])))
        steps.append(F.struct(F.lit(i + 1).alias("step_no"), F.lit(code).alias("step"),
                              F.col(code).cast("bigint").alias("users"), rate.alias("rate")))
    return (wide.select("request_id", F.explode(F.array(*steps)).alias("s"))
            .select("request_id", F.col("s.step_no").cast("int").alias("step_no"),
                    "s.step", "s.users", "s.rate"))


def top_categories_by_window(ev: DataFrame, windows: DataFrame, k: int = 3,
                             start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                             activity: DataFrame | None = None,
                             plan: RequestPlan | None = None) -> DataFrame:
    """Per request: the ``k`` best-selling categories, numbered from 1."""
    dates = _dates(windows, start, end, plan)
    activity = request_activity(ev) if activity is None else activity
    per_date = (activity_set(activity, "detail")
                .where((F.col("behavior_type") == "buy") & F.col("category_id").isNotNull())
                .groupBy("date", "category_id").agg(F.sum("n").alias("n")))
    per_range = (per_date.join(dates, "date", "inner").groupBy("range_id", "category_id")
                 .agg(F.sum("n").cast("bigint").alias("purchases")))
    top = top_categories_per(per_range, ["range_id"], k)
    return with_range(windows, start, end).join(top, "range_id").select(
        "request_id", "position", "category_id", "purchases")


def _per_hour(activity: DataFrame, codes: Column) -> DataFrame:
    """Events of the given codes per date and hour."""
    return (activity_set(activity, "detail").where(codes)
            .groupBy("date", "hour", "behavior_type").agg(F.sum("n").alias("n")))


def peak_hours_by_window(ev: DataFrame, windows: DataFrame, codes: tuple[str, ...] = ("pv", "buy"),
                         start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                         activity: DataFrame | None = None,
                         plan: RequestPlan | None = None) -> DataFrame:
    """Per request and code: busiest hour of day (earliest on ties) and its count."""
    dates = _dates(windows, start, end, plan)
    activity = request_activity(ev) if activity is None else activity
    per_date = _per_hour(activity, F.col("behavior_type").isin(*codes))
    per_range = (per_date.join(dates, "date", "inner").groupBy("range_id", "behavior_type", "hour")
                 .agg(F.sum("n").cast("bigint").alias("n")))
    best = F.max_by(F.struct("hour", "n"), F.struct(F.col("n"), -F.col("hour")))
    peaks = per_range.groupBy("range_id", "behavior_type").agg(best.alias("_b"))
    return (with_range(windows, start, end).join(peaks, "range_id")
            .select("request_id", "behavior_type", F.col("_b.hour").cast("int").alias("peak_hour"),
                    F.col("_b.n").alias("n")))


def hourly_by_window(ev: DataFrame, windows: DataFrame, codes: tuple[str, ...] = CODES,
                     start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                     activity: DataFrame | None = None,
                     plan: RequestPlan | None = None) -> DataFrame:
    """Per request and hour of day: events of each known code (the hourly chart).

    Only hours with a known-code event in the range appear; counts are zero-filled.
    """
    dates = _dates(windows, start, end, plan)
    activity = request_activity(ev) if activity is None else activity
    code = F.col("behavior_type")
    hours = (_per_hour(activity, is_known(code, codes)).join(dates, "date", "inner")
             .groupBy("range_id", "hour")
             .agg(*[F.coalesce(F.sum(F.when(code == c, F.col("n"))), F.lit(0))
                    .cast("bigint").alias(c) for c in codes]))
    return (with_range(windows, start, end).join(hours, "range_id")
            .select("request_id", F.col("hour").cast("int").alias("hour"), *codes))


def first_events_by_range(ev: DataFrame, dates: DataFrame, n: int) -> DataFrame:
    """``range_id, preview``: the first ``n`` events of each range, by time and then all columns.

    Each date keeps its own first ``n`` events; only those meet the ranges.
    """
    order = ["timestamp", "user_id", "item_id", "category_id", "behavior_type"]
    first = [F.col(c).asc_nulls_first() for c in order]
    by_date = ev.select("date", *order).withColumn("_n", F.row_number().over(Window.partitionBy("date").orderBy(*first)))
    rows = by_date.where(F.col("_n") <= n).join(dates, "date")
    by_range = rows.withColumn("_n", F.row_number().over(Window.partitionBy("range_id").orderBy(*first)))
    listed = (by_range.where(F.col("_n") <= n).groupBy("range_id")
              .agg(F.sort_array(F.collect_list(F.struct("_n", *order))).alias("rows")))
    shown = ["user_id", "item_id", "category_id", "behavior_type", "timestamp"]
    rows = F.transform("rows", lambda r: F.struct(*[r[c].alias(c) for c in shown]))
    return listed.select("range_id", rows.alias("preview"))
