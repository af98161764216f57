"""Product-analytics reports over the raw-event feed.

Most reports count each event once, using the earliest-received copy of each
uuid (:func:`eventlake.operators.dedup.dedup_events`), and carry only the
columns they need through that step so the Parquet scan stays pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.props import parse_doc, parse_texts, prop_kind, prop_string, prop_text, value_kind
from eventlake.operators.dedup import dedup_events
from eventlake.operators.rolling import active_counts, coverage_deltas
from eventlake.operators.sessionize import change_points, next_in_order, sessionize_by_gap
from eventlake.operators.stats import exact_median
from eventlake.plans.silver import PAGE_VIEWED

ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase_completed"
PAGE_COUNTER_KEY = "[Tracker] Page Counter"
PAGE_PATH_KEY = "[Tracker] Page Path"
REFERRING_DOMAIN_KEY = "referring_domain"


def seconds_between(later, earlier):
    """``later - earlier`` in seconds with microsecond precision.

    Computed on the wall-clock values themselves, so the session time zone (and
    any daylight-saving change in it) never shifts the result.
    """
    return (F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / 1_000_000).cast("double")


def week_start(ts):
    """Monday on or before the date of ``ts`` (zone-free date arithmetic)."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def date_spine(dates: DataFrame, column: str, out: str) -> DataFrame:
    """Every date from the least to the greatest value of ``column`` (one row each)."""
    bounds = dates.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    return (bounds.where(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence("_lo", "_hi")).alias(out)))


def _page_views(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == PAGE_VIEWED)


def page_views_once(raw: DataFrame, name: str, value: Column, columns: list[str]) -> DataFrame:
    """Each page view once: ``columns``, and ``value`` of its properties as ``name``.

    The value is read where events are scanned, so the properties themselves aren't shuffled.
    """
    viewed = F.col("event_type") == PAGE_VIEWED
    others = [c for c in columns if c != "uuid"]
    read = raw.select("uuid", "server_upload_time", *others, viewed.alias("_viewed"), F.when(viewed, value).alias(name))
    return dedup_events(read, [*columns, "_viewed", name]).where("_viewed").drop("_viewed")


def page_path(doc_col: str = "event_properties"):
    return prop_string(parse_doc(doc_col), PAGE_PATH_KEY)


# ---------------------------------------------------------------- volume reports

def daily_event_counts(raw: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["event_time", "event_type", "user_id"])
    return (ev.groupBy(F.to_date("event_time").alias("event_date"), "event_type")
            .agg(F.count("*").alias("events"), F.countDistinct("user_id").alias("users")))


def geo_breakdown(raw: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["country", "region", "city", "user_id"])
    return (ev.groupBy("country", "region", "city")
            .agg(F.count("*").alias("events"), F.countDistinct("user_id").alias("users")))


def device_os_breakdown(raw: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["platform", "os_name", "os_version", "device_id", "user_id"])
    return (ev.groupBy("platform", "os_name", "os_version")
            .agg(F.count("*").alias("events"), F.countDistinct("device_id").alias("devices"),
                 F.countDistinct("user_id").alias("users")))


def hourly_weekday_profile(raw: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["event_time"]).where(F.col("event_time").isNotNull())
    # dayofweek is 1 = Sunday .. 7 = Saturday; shift to 1 = Monday .. 7 = Sunday.
    dow = ((F.dayofweek("event_time") + 5) % 7 + 1).cast("int")
    return (ev.groupBy(dow.alias("day_of_week"), F.hour("event_time").cast("int").alias("hour_of_day"))
            .agg(F.count("*").alias("events")))


def heavy_users_top(raw: DataFrame, top: int = 20) -> DataFrame:
    ev = dedup_events(raw, ["user_id"])
    total = ev.select(F.count("*")).scalar()
    per_user = (ev.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count("*").alias("events")))
    # orderBy + limit plans a per-partition top-k; only `top` rows meet at the end.
    leaders = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "user_id", "events",
                          (F.col("events") / total).cast("double").alias("share"))


def user_device_counts(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.countDistinct("device_id").alias("devices"),
                 F.countDistinct("platform").alias("platforms"),
                 F.countDistinct("profile_id").alias("profiles")))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    lag = seconds_between("server_upload_time", "event_time")
    return (raw.select(F.to_date("server_upload_time").alias("upload_date"), lag.alias("_lag"))
            .groupBy("upload_date")
            .agg(F.count("*").alias("row_count"),
                 F.count(F.when(F.col("_lag") > 86400, 1)).alias("late_rows"),
                 F.max("_lag").alias("max_lag_seconds")))


def annotated_daily_volume(raw: DataFrame, annotations: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["event_time"]).select(F.to_date("event_time").alias("event_date"))
    counts = ev.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count("*").alias("events"))
    spine = date_spine(counts, "event_date", "event_date")
    labels = (annotations.select(F.col("annotation_date").alias("event_date"), "label").distinct()
              .groupBy("event_date").agg(F.array_sort(F.collect_list("label")).alias("labels")))
    return (spine.join(counts, "event_date", "left").join(labels, "event_date", "left")
            .select("event_date", F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("labels", F.array().cast("array<string>")).alias("labels")))


# ---------------------------------------------------------------- data quality

def clock_skew_by_device(raw: DataFrame, min_abs_seconds: float = 60.0) -> DataFrame:
    ev = dedup_events(raw, ["device_id", "event_time", "client_event_time"])
    ev = ev.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
                  & F.col("client_event_time").isNotNull())
    skews = ev.select("device_id", seconds_between("client_event_time", "event_time").alias("skew"))
    med = exact_median(skews, ["device_id"], "skew", out="median_skew_seconds", count_out="events")
    return med.where(F.abs("median_skew_seconds") >= min_abs_seconds).select(
        "device_id", "events", "median_skew_seconds")


def _property_entries(raw: DataFrame) -> DataFrame:
    """``(prop_key, _value)`` for every top-level entry of every valid object
    document, the value kept as a VARIANT (no re-serialization)."""
    parsed = raw.select(parse_doc("event_properties").alias("_doc"))
    entries = F.try_variant_get("_doc", "$", "map<string,variant>")
    return parsed.select(F.explode(entries).alias("prop_key", "_value"))


def property_key_census(raw: DataFrame) -> DataFrame:
    """Top-level keys of the event-property documents with row and JSON-null counts.

    Each row's document is parsed where it is read and its keys are counted by
    a keyed aggregation that collapses to one row per key in every task before
    the shuffle, so the documents themselves are never shuffled.
    """
    return (_property_entries(raw).groupBy("prop_key")
            .agg(F.count("*").alias("row_count"),
                 F.count(F.when(F.is_variant_null("_value"), 1)).alias("null_values")))


def property_key_census_by_day(raw: DataFrame) -> DataFrame:
    """The key census per event date (NULL date for events without a time), to
    see when producers start or stop sending a key."""
    parsed = raw.select(F.to_date("event_time").alias("event_date"),
                        parse_doc("event_properties").alias("_doc"))
    entries = parsed.select("event_date", F.explode(
        F.try_variant_get("_doc", "$", "map<string,variant>")).alias("prop_key", "_value"))
    return (entries.groupBy("event_date", "prop_key")
            .agg(F.count("*").alias("row_count"),
                 F.count(F.when(F.is_variant_null("_value"), 1)).alias("null_values")))


def property_value_types(raw: DataFrame) -> DataFrame:
    """Per top-level event-property key, the kinds of JSON values seen and how often:
    'integer' (no fractional part), 'fraction', 'string', 'boolean', 'object',
    'array' or 'null'. A drift monitor next to the key census."""
    return (_property_entries(raw).groupBy("prop_key", value_kind("_value").alias("value_kind"))
            .agg(F.count("*").alias("row_count")))


def property_type_violations(raw: DataFrame) -> DataFrame:
    doc = parse_doc("event_properties")
    kinds = raw.select("uuid", F.schema_of_variant(doc).alias("_t"),
                       prop_kind(doc, PAGE_COUNTER_KEY).alias("value_kind"))
    return (kinds.where(F.col("_t").startswith("OBJECT")
                        & F.col("value_kind").isin("string", "fraction", "other"))
            .select("uuid", "value_kind"))


def event_type_coverage(raw: DataFrame, event_list: DataFrame) -> DataFrame:
    used = raw.groupBy("event_type").agg(F.count("*").alias("events"))
    names = event_list.select(F.col("name").alias("event_type")).distinct()
    unlisted = used.join(names, "event_type", "left_anti").select(
        F.lit("unlisted").alias("side"), F.col("event_type").alias("name"), "events")
    unused = names.join(used.select("event_type"), "event_type", "left_anti").select(
        F.lit("unused").alias("side"), F.col("event_type").alias("name"),
        F.lit(0).cast("bigint").alias("events"))
    return unlisted.unionByName(unused)


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Uuids delivered more than once: copies, distinct versions and upload span.

    Versions are told apart by a 128-bit fingerprint of the whole row (field
    names included, so NULLs in different columns differ), so the shuffle
    carries the uuid, a digest and the upload time instead of every column.
    """
    # Timestamps keep their microseconds (the default JSON form stops at milliseconds).
    fingerprint = F.md5(F.to_json(F.struct(*[F.col(c) for c in raw.columns]),
                                  {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                                   "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}))
    slim = raw.select("uuid", "server_upload_time", fingerprint.alias("_fp"))
    per_uuid = slim.groupBy("uuid").agg(
        F.count("*").alias("copies"), F.countDistinct("_fp").alias("versions"),
        F.min("server_upload_time").alias("first_upload"),
        F.max("server_upload_time").alias("last_upload"))
    return per_uuid.where(F.col("copies") >= 2)


def session_order_gaps(raw: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["device_id", "session_id", "event_id"]).where(~F.col("session_id").eqNullSafe(-1))
    per = ev.groupBy("device_id", "session_id").agg(
        F.count("*").alias("events"), F.countDistinct("event_id").alias("distinct_orders"),
        F.max("event_id").alias("max_order"))
    return per.where((F.col("distinct_orders") != F.col("events"))
                     | (F.col("max_order") != F.col("events")))


def cohort_latest(cohorts: DataFrame) -> DataFrame:
    cols = cohorts.columns
    latest = cohorts.groupBy("cohort_id").agg(
        F.max_by(F.struct(*cols), F.col("last_computed")).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


# ---------------------------------------------------------------- users

def _user_days(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["user_id", *(extra or [])]
    return (raw.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .select(*cols, F.to_date("event_time").alias("day")).distinct())


def rolling_active_users(raw: DataFrame) -> DataFrame:
    days = _user_days(raw)
    spine = date_spine(raw.select(F.to_date("event_time").alias("d")), "d", "day")
    lengths = [("dau", 1), ("wau", 7), ("mau", 30)]
    activity = None
    targets = None
    for _, n in lengths:
        a = days.withColumn("_len", F.lit(n))
        t = spine.withColumn("_len", F.lit(n))
        activity = a if activity is None else activity.unionByName(a)
        targets = t if targets is None else targets.unionByName(t)
    deltas = coverage_deltas(activity, [], "user_id", "day", "_len")
    counts = active_counts(deltas, targets, [], "day", "_len")
    pivoted = counts.groupBy("day").agg(*[
        F.coalesce(F.max(F.when(F.col("_len") == n, F.col("active"))), F.lit(0)).cast("bigint").alias(name)
        for name, n in lengths])
    return pivoted.select(F.col("day").alias("activity_date"), "dau", "wau", "mau")


def new_vs_returning_users(raw: DataFrame) -> DataFrame:
    days = _user_days(raw)
    first = days.groupBy("user_id").agg(F.min("day").alias("_first"))
    flagged = days.join(first, "user_id")
    per_day = flagged.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("new_users"),
        F.count(F.when(F.col("day") > F.col("_first"), 1)).alias("returning_users"))
    spine = date_spine(raw.select(F.to_date("event_time").alias("d")), "d", "day")
    return (spine.join(per_day, "day", "left")
            .select(F.col("day").alias("activity_date"),
                    F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
                    F.coalesce("returning_users", F.lit(0)).cast("bigint").alias("returning_users")))


def retention_weekly(raw: DataFrame) -> DataFrame:
    weeks = (raw.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
             .select("user_id", week_start("event_time").alias("week"))
             .distinct())
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohort, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "user_id")
    grid = active.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("users"))
    sizes = cohort.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return grid.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users",
                                                   "cohort_size")


def utm_first_touch(raw: DataFrame) -> DataFrame:
    order = F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col("uuid"),
                     F.col("server_upload_time").isNull(), F.col("server_upload_time"))
    first = (raw.where(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.min_by(F.struct("event_time", "user_properties"), order).alias("_first")))
    doc = parse_texts("_first.user_properties")
    return first.select(
        "user_id", F.col("_first.event_time").alias("first_seen"),
        prop_text(doc, "initial_utm_source").alias("utm_source"),
        prop_text(doc, "initial_utm_medium").alias("utm_medium"),
        prop_text(doc, "initial_utm_campaign").alias("utm_campaign"))


def latest_user_state(raw: DataFrame) -> DataFrame:
    """Each user's latest raw row: greatest event_time, then upload time, then uuid."""
    order = F.struct(F.col("event_time").isNotNull(), F.col("event_time"),
                     F.col("server_upload_time").isNotNull(), F.col("server_upload_time"),
                     F.col("uuid"))
    payload = F.struct("event_time", "server_upload_time", "uuid", "user_properties",
                       "platform", "country", "city")
    latest = (raw.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.max_by(payload, order).alias("_l")))
    doc = parse_texts("_l.user_properties")
    return latest.select(
        "user_id", F.col("_l.event_time").alias("last_seen"),
        prop_text(doc, "plan").alias("plan"), prop_text(doc, "locale").alias("locale"),
        F.col("_l.platform").alias("platform"), F.col("_l.country").alias("country"),
        F.col("_l.city").alias("city"),
        F.col("_l.server_upload_time").alias("_upload"), F.col("_l.uuid").alias("_uuid"))


def user_plan_history(raw: DataFrame) -> DataFrame:
    # The plan is read where events are scanned, so that only it is shuffled.
    read = raw.select("uuid", "server_upload_time", "user_id", "event_time",
                      prop_text(parse_texts("user_properties"), "plan").alias("plan"))
    ev = dedup_events(read, ["uuid", "user_id", "event_time", "plan"]).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    changes = change_points(ev, "user_id", "event_time", "uuid", "plan")
    return changes.select("user_id", F.col("event_time").alias("valid_from"),
                          F.col("_next_change").alias("valid_to"), "plan")


# ---------------------------------------------------------------- sessions

def session_summary(raw: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["device_id", "session_id", "user_id", "app_id", "event_time"])
    ev = ev.where((~F.col("session_id").eqNullSafe(-1)) & F.col("event_time").isNotNull())
    per = ev.groupBy("device_id", "session_id").agg(
        F.min("user_id").alias("user_id"), F.min("app_id").alias("app_id"),
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count("*").alias("events"))
    return per.withColumn("duration_seconds", seconds_between("end_time", "start_time"))


def session_length_reconciliation(raw: DataFrame, reported: DataFrame) -> DataFrame:
    sessions = session_summary(raw)
    computed = (sessions.groupBy("app_id", F.to_date("start_time").alias("report_date"))
                .agg(F.avg("duration_seconds").alias("computed_seconds")))
    rep = reported.select("report_date", "app_id",
                          F.col("avg_session_seconds").alias("reported_seconds")).distinct()
    return (rep.join(computed, ["report_date", "app_id"], "left")
            .select("report_date", "app_id", "reported_seconds", "computed_seconds",
                    (F.col("computed_seconds") - F.col("reported_seconds")).alias("difference")))


def sessionize_by_gap_events(raw: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    ev = dedup_events(raw, ["uuid", "device_id", "event_time"])
    ev = ev.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    out = sessionize_by_gap(ev, "device_id", "event_time", "uuid", gap_seconds)
    return out.select("uuid", "device_id", F.col("session_no").cast("bigint"), "session_start")


def sessions_from_gap(raw: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    ev = dedup_events(raw, ["uuid", "device_id", "event_time"])
    ev = ev.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    out = sessionize_by_gap(ev, "device_id", "event_time", "uuid", gap_seconds)
    return (out.groupBy("device_id", "session_start")
            .agg(F.max("event_time").alias("session_end"), F.count("*").alias("events"))
            .select("device_id", "session_start", "session_end", "events"))


def funnel_conversion(raw: DataFrame) -> DataFrame:
    ev = dedup_events(raw, ["device_id", "session_id", "app_id", "event_type", "event_time"])
    ev = ev.where(F.col("device_id").isNotNull() & (~F.col("session_id").eqNullSafe(-1)))
    sess = ["device_id", "session_id"]
    step1 = (ev.groupBy(*sess)
             .agg(F.min("app_id").alias("app_id"),
                  F.count(F.when(F.col("event_type") == PAGE_VIEWED, 1)).alias("_pv"),
                  F.min(F.when(F.col("event_type") == PAGE_VIEWED, F.col("event_time"))).alias("t1"))
             .where(F.col("_pv") > 0))
    carts = ev.where(F.col("event_type") == ADD_TO_CART).select(*sess, F.col("event_time").alias("_t"))
    step2 = (carts.join(step1.select(*sess, "t1"), sess)
             .where(F.col("_t") >= F.col("t1"))
             .groupBy(*sess).agg(F.min("_t").alias("t2")))
    buys = ev.where(F.col("event_type") == PURCHASE).select(*sess, F.col("event_time").alias("_t"))
    step3 = (buys.join(step2, sess).where(F.col("_t") >= F.col("t2")).select(*sess).distinct()
             .withColumn("_s3", F.lit(True)))
    flags = (step1.select(*sess, "app_id")
             .join(step2.withColumn("_s2", F.lit(True)).select(*sess, "_s2"), sess, "left")
             .join(step3, sess, "left"))
    per_app = flags.groupBy("app_id").agg(
        F.count("*").alias("s1"), F.count("_s2").alias("s2"), F.count("_s3").alias("s3"))
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"s{i}").alias("sessions"))
                      for i in (1, 2, 3)])
    return per_app.select("app_id", F.inline(steps)).select(
        "app_id", F.col("step").cast("int"), F.col("sessions").cast("bigint"))


def page_transitions(raw: DataFrame) -> DataFrame:
    """Consecutive page-view pairs within sessions, counted per (from, to) path.

    The following view of each view comes from a bucketed scan, so one very
    long session is split by hour across tasks instead of sorted in one.
    """
    views = page_views_once(raw, "path", page_path(), ["uuid", "device_id", "session_id", "event_time", "event_id"])
    views = views.where(~F.col("session_id").eqNullSafe(-1))
    pairs = next_in_order(views, ["device_id", "session_id"], "event_time", ["event_id", "uuid"],
                          "path").select(F.col("path").alias("from_path"), F.col("_next").alias("to_path"))
    return (pairs.where(F.col("from_path").isNotNull() & F.col("to_path").isNotNull())
            .groupBy("from_path", "to_path").agg(F.count("*").alias("transitions")))


# ---------------------------------------------------------------- pages and attribution

def _path_views(raw: DataFrame) -> DataFrame:
    return page_views_once(raw, "page_path", page_path(), ["event_time"]).where(F.col("page_path").isNotNull())


def top_pages_daily(raw: DataFrame, top: int = 10, salts: int = 64) -> DataFrame:
    """The ``top`` most viewed paths per day, ties broken by path.

    Two exact phases keep a day with very many distinct paths from being ranked
    in one task: the top paths per (day, path-hash salt), then the top paths of
    the day among those few candidates; every path of the day's top list is in
    the top list of its own salt.
    """
    views = _path_views(raw)
    per = (views.groupBy(F.to_date("event_time").alias("event_date"), "page_path")
           .agg(F.count("*").alias("views")))
    order = [F.col("views").desc(), F.col("page_path").asc()]
    salted = per.withColumn("_salt", F.pmod(F.xxhash64("page_path"), F.lit(salts)))
    first = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("event_date", "_salt").orderBy(*order)))
             .where(F.col("_r") <= top).drop("_r", "_salt"))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("event_date").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= top).select("event_date", "rank", "page_path", "views")


def approx_top_pages(raw: DataFrame, top: int = 10) -> DataFrame:
    """Ten most viewed paths. Counts are exact (a map-side partial aggregation
    per path), which meets any stated error bound; ranks break ties by path."""
    views = _path_views(raw)
    per = views.groupBy("page_path").agg(F.count("*").cast("double").alias("views_estimate"))
    leaders = per.orderBy(F.col("views_estimate").desc(), F.col("page_path").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("views_estimate").desc(), F.col("page_path").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "page_path", "views_estimate")


def referrer_attribution(raw: DataFrame) -> DataFrame:
    domain = prop_string(parse_doc("event_properties"), REFERRING_DOMAIN_KEY)
    views = page_views_once(raw, "referring_domain", domain, ["user_id"])
    return views.groupBy("referring_domain").agg(F.count("*").alias("views"),
                                                 F.countDistinct("user_id").alias("users"))


# ---------------------------------------------------------------- approximate reports

def approx_daily_users(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per day; ``rsd`` 0.01 keeps the error far
    inside 5% (five standard errors)."""
    return (raw.where(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def approx_upload_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of upload lag; rank error at most N / ``accuracy``."""
    qs = [0.5, 0.9, 0.99, 0.999]
    lags = raw.select(seconds_between("server_upload_time", "event_time").alias("lag")).where(
        F.col("lag").isNotNull())
    est = lags.agg(F.percentile_approx("lag", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("lag_seconds"))
    return est.select(F.inline(pairs)).select(F.col("quantile").cast("double"),
                                              F.col("lag_seconds").cast("double"))


def active_users_reconciliation(raw: DataFrame, reported: DataFrame) -> DataFrame:
    rep = (reported.where(F.col("segment") == "All Users")
           .select("report_date", "app_id", "interval_days", "users").distinct())
    lengths = rep.select("app_id", F.col("interval_days").alias("_len")).distinct()
    activity = (_user_days(raw.where(F.col("app_id").isNotNull()), ["app_id"])
                .join(lengths, "app_id"))
    deltas = coverage_deltas(activity, ["app_id"], "user_id", "day", "_len")
    targets = rep.select("app_id", F.col("interval_days").alias("_len"),
                         F.col("report_date").alias("day")).distinct()
    counts = active_counts(deltas, targets, ["app_id"], "day", "_len")
    out = rep.join(counts.withColumnRenamed("day", "report_date").withColumnRenamed("_len", "interval_days"),
                   ["app_id", "interval_days", "report_date"], "left")
    computed = F.coalesce("active", F.lit(0)).cast("bigint")
    return out.select("report_date", "app_id", "interval_days",
                      F.col("users").alias("reported_users"), computed.alias("computed_users"),
                      (computed - F.col("users")).alias("difference"))


def identity_stitching(raw: DataFrame) -> DataFrame:
    """Devices and users linked through shared events, grouped into components.

    A component is named by its least device id, or by the user itself when it
    has no device. Edges are the distinct (device, user) pairs, so a heavy user
    contributes one edge per device, not one per event.
    """
    from eventlake.operators.components import bipartite_components

    edges = (raw.where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull())
             .select("device_id", "user_id").distinct())
    dev_labels, user_labels = bipartite_components(edges, "device_id", "user_id")
    devices = raw.where(F.col("device_id").isNotNull()).select(F.col("device_id").alias("node")).distinct()
    users = raw.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("node")).distinct()
    dev_nodes = devices.join(dev_labels, "node", "left").select(
        F.lit("device").alias("node_kind"), "node",
        F.coalesce("label", "node").alias("component"), F.lit(True).alias("_has_device"))
    user_nodes = users.join(user_labels, "node", "left").select(
        F.lit("user").alias("node_kind"), "node",
        F.coalesce("label", "node").alias("component"), F.col("label").isNotNull().alias("_has_device"))
    nodes = dev_nodes.unionByName(user_nodes)
    sizes = nodes.groupBy("component", "_has_device").agg(F.count("*").alias("members"))
    return nodes.join(sizes, ["component", "_has_device"]).select(
        "node_kind", "node", "component", "members")


def late_arrival_by_app(raw: DataFrame) -> DataFrame:
    """Late arrivals per upload day and project: rows, rows more than a day late,
    and the longest delay, since upload delays differ by SDK and app."""
    lag = seconds_between("server_upload_time", "event_time")
    return (raw.select("app_id", F.to_date("server_upload_time").alias("upload_date"), lag.alias("_lag"))
            .groupBy("upload_date", "app_id")
            .agg(F.count("*").alias("row_count"),
                 F.count(F.when(F.col("_lag") > 86400, 1)).alias("late_rows"),
                 F.max("_lag").alias("max_lag_seconds")))


def funnel_conversion_by_platform(raw: DataFrame) -> DataFrame:
    """The three-step in-session funnel per project and platform.

    A session's platform is the least non-NULL platform of its events (NULL when
    none); steps are those of :func:`funnel_conversion`.
    """
    ev = dedup_events(raw, ["device_id", "session_id", "app_id", "platform", "event_type", "event_time"])
    ev = ev.where(F.col("device_id").isNotNull() & (~F.col("session_id").eqNullSafe(-1)))
    sess = ["device_id", "session_id"]
    step1 = (ev.groupBy(*sess)
             .agg(F.min("app_id").alias("app_id"), F.min("platform").alias("platform"),
                  F.count(F.when(F.col("event_type") == PAGE_VIEWED, 1)).alias("_pv"),
                  F.min(F.when(F.col("event_type") == PAGE_VIEWED, F.col("event_time"))).alias("t1"))
             .where(F.col("_pv") > 0))
    carts = ev.where(F.col("event_type") == ADD_TO_CART).select(*sess, F.col("event_time").alias("_t"))
    step2 = (carts.join(step1.select(*sess, "t1"), sess).where(F.col("_t") >= F.col("t1"))
             .groupBy(*sess).agg(F.min("_t").alias("t2")))
    buys = ev.where(F.col("event_type") == PURCHASE).select(*sess, F.col("event_time").alias("_t"))
    step3 = (buys.join(step2, sess).where(F.col("_t") >= F.col("t2")).select(*sess).distinct()
             .withColumn("_s3", F.lit(True)))
    flags = (step1.select(*sess, "app_id", "platform")
             .join(step2.withColumn("_s2", F.lit(True)).select(*sess, "_s2"), sess, "left")
             .join(step3, sess, "left"))
    per = flags.groupBy("app_id", "platform").agg(
        F.count("*").alias("s1"), F.count("_s2").alias("s2"), F.count("_s3").alias("s3"))
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"s{i}").alias("sessions")) for i in (1, 2, 3)])
    return per.select("app_id", "platform", F.inline(steps)).select(
        "app_id", "platform", F.col("step").cast("int"), F.col("sessions").cast("bigint"))
