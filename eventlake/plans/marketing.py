"""Revenue by referring site, and the members of cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.props import is_number, parse_doc, prop_string, prop_type, prop_value
from eventlake.operators.asof import with_last_earlier
from eventlake.operators.dedup import dedup_events
from eventlake.plans.reports import PURCHASE, REFERRING_DOMAIN_KEY, cohort_latest
from eventlake.plans.silver import PAGE_VIEWED

HOURS_24 = 24 * 3600 * 1_000_000


def referrer_revenue(raw: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by the site that last referred the device before each purchase.

    Prices that aren't JSON numbers and currencies that aren't text count as missing.
    The properties are read where events are scanned, so their text is never shuffled.
    """
    doc = parse_doc("event_properties")
    view, bought = F.col("event_type") == PAGE_VIEWED, F.col("event_type") == PURCHASE
    price = F.when(is_number(prop_type(doc, "price")), F.try_variant_get(prop_value(doc, "price"), "$", "double"))
    currency = F.when(prop_type(doc, "currency") == "STRING", prop_string(doc, "currency"))
    read = raw.select("uuid", "server_upload_time", "device_id", "user_id", "event_time", "event_id", bought.alias("bought"),
                      F.when(view, prop_string(doc, REFERRING_DOMAIN_KEY)).alias("domain"),
                      F.when(bought, price).alias("price"), F.when(bought, currency).alias("currency"))
    events = dedup_events(read).where(F.col("bought") | F.col("domain").isNotNull())
    known = with_last_earlier(events.where(F.col("device_id").isNotNull()), "device_id", ["event_time", "event_id", "uuid"],
                              F.col("domain"), "referring_domain")
    unknown = events.where(F.col("device_id").isNull()).withColumn("referring_domain", F.lit(None).cast("string"))
    return (known.unionByName(unknown).where("bought").groupBy("referring_domain", "currency")
            .agg(F.count("*").alias("purchases"), F.countDistinct("user_id").alias("buyers"), F.sum("price").alias("revenue")))


def cohort_rules(cohorts: DataFrame) -> DataFrame:
    """The latest version of each cohort with its ``event`` and ``window_days``, or the ``reason`` why it has none."""
    doc = F.col("_doc")
    days = F.try_variant_get(prop_value(doc, "window_days"), "$", "double")
    reason = (F.when(F.col("definition").isNull(), "no definition")
              .when(doc.isNull() | ~F.schema_of_variant(doc).startswith("OBJECT"), "not a JSON object")
              .when(~F.coalesce((prop_type(doc, "type") == "STRING") & (prop_string(doc, "type") == "event"), F.lit(False)),
                    "unknown type")
              .when(~F.coalesce(prop_type(doc, "event") == "STRING", F.lit(False)), "no event")
              .when(~F.coalesce(is_number(prop_type(doc, "window_days")) & (days > 0) & (days % 1 == 0), F.lit(False)),
                    "no whole number of days"))
    return (cohort_latest(cohorts).withColumn("_doc", parse_doc("definition"))
            .select("cohort_id", "app_id", "name", "last_computed", "definition", prop_string(doc, "event").alias("event"),
                    days.alias("window_days"), reason.alias("reason")))


def cohort_members(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Users who did a cohort's event within its window, with the number of events and the latest.

    Repeated copies of an event count once. Rules with a ``reason`` have no members.
    """
    usable = rules.where(F.col("reason").isNull()).select("cohort_id", "app_id", F.col("event").alias("event_type"),
                                                          "last_computed", "window_days")
    events = raw.where(F.col("user_id").isNotNull()).select("app_id", "event_type", "user_id", "uuid", "event_time")
    age = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("last_computed"))
    return (events.join(usable, ["app_id", "event_type"]).where((age >= 0) & (age < F.col("window_days") * HOURS_24))
            .groupBy("cohort_id", "user_id")
            .agg(F.countDistinct("uuid").alias("matching_events"), F.max("event_time").alias("last_match")))
