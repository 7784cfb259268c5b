"""Reports over the behaviour-log topic.

Each public function takes ``(spark, folder)``, reads the ``base_log`` table
below ``folder`` and returns a DataFrame; the ``*_of`` forms take already
cleaned logs so jobs can share one parse.  Day keys are UTC dates of the log's
event time ``ts`` as ``yyyyMMdd``; copies of a message count as separate logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T
from shoptide.functions import variant as V
from shoptide.functions.text import normalize_keyword
from shoptide.operators import logs as L
from shoptide.operators import visits as VS
from shoptide.sources.tables import read_table


def _doc():
    return F.col("doc")


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return L.valid_logs(read_table(spark, folder, "base_log"))


def _common_text(name: str):
    return V.as_string(V.field(_doc(), f"$.common.{name}"))


def _int_field(path: str):
    return V.integer(V.field(_doc(), path))


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the log job refuses, with the first reason that applies."""
    return L.log_rejects(read_table(spark, folder, "base_log"))


def log_split(spark: SparkSession, folder: str) -> DataFrame:
    """The log split as rows: one per start log, page log and display element."""
    return L.split_rows(L.repair_new_visitors(_logs(spark, folder)))


def start_entry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """App launches per UTC day and launch entry: launches, devices, mean loading time."""
    starts = L.start_logs(_logs(spark, folder))
    return (starts.select(T.day_key(F.col("ts")).alias("day"),
                          V.as_string(V.field(_doc(), "$.start.entry")).alias("entry"), "mid",
                          _int_field("$.start.loading_time").alias("loading"))
            .groupBy("day", "entry")
            .agg(F.count(F.lit(1)).alias("starts"), F.count_distinct("mid").alias("devices"),
                 F.avg("loading").cast("double").alias("avg_loading_ms")))


def heavy_device_days(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Device-days holding at least ``min_share`` of the day's logs (test rigs, crawlers)."""
    logs = _logs(spark, folder).select("mid", "is_start", "page_id", T.day_key(F.col("ts")).alias("day"))
    per_device = (logs.groupBy("mid", "day")
                  .agg(F.count(F.lit(1)).alias("logs"),
                       F.count(F.when(~F.col("is_start"), 1)).alias("pages"),
                       F.count_distinct("page_id").alias("distinct_pages")))
    per_day = per_device.groupBy("day").agg(F.sum("logs").alias("day_logs"))
    return (per_device.join(per_day, "day")
            .where(F.col("logs") >= F.lit(min_share) * F.col("day_logs"))
            .select("mid", "day", "logs", "pages", "distinct_pages",
                    (F.col("logs") / F.col("day_logs")).cast("double").alias("share")))


def item_display_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Product impressions against product-detail views, per item text."""
    logs = _logs(spark, folder)
    pages = L.page_logs(logs)
    el = F.col("element")
    impressions = (L.display_rows(pages)
                   .where(V.text(V.field(el, "$.item_type")) == "sku_id")
                   .groupBy(V.as_string(V.field(el, "$.item")).alias("item"))
                   .agg(F.count(F.lit(1)).alias("impressions")))
    views = (pages.where((F.col("page_id") == "good_detail")
                         & (V.text(V.field(_doc(), "$.page.item_type")) == "sku_id"))
             .groupBy(V.as_string(V.field(_doc(), "$.page.item")).alias("item"))
             .agg(F.count(F.lit(1)).alias("views")))
    joined = impressions.alias("i").join(views.alias("v"), F.col("i.item").eqNullSafe(F.col("v.item")), "full")
    imp = F.coalesce(F.col("i.impressions"), F.lit(0))
    vws = F.coalesce(F.col("v.views"), F.lit(0))
    return joined.select(F.coalesce(F.col("i.item"), F.col("v.item")).alias("item"),
                         imp.alias("impressions"), vws.alias("views"),
                         F.when(imp > 0, vws / imp).cast("double").alias("ctr"))


def search_keyword_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Search keywords per UTC day after NFKC, lower-casing and white-space folding."""
    pages = L.page_logs(_logs(spark, folder))
    item = V.field(_doc(), "$.page.item")
    searches = (pages.where((V.text(V.field(_doc(), "$.page.item_type")) == "keyword") & V.is_text(item))
                .select("mid", T.day_key(F.col("ts")).alias("day"), V.text(item).alias("raw")))
    # Normalise the distinct raw keywords only, then join back: the Python
    # step sees each spelling once instead of once per search.
    spellings = searches.select("raw").distinct().withColumn("keyword", normalize_keyword(F.col("raw")))
    return (searches.join(spellings, "raw")
            .where(F.col("keyword") != "")
            .groupBy("day", "keyword")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("mid").alias("devices")))


PROFILE_FIELDS = ("brand", "model", "os", "app_version", "channel", "area")


def device_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per device from its latest log by (ts, seq)."""
    logs = _logs(spark, folder)
    latest = F.max_by(F.struct(*[_common_text(f).alias(f) for f in PROFILE_FIELDS]),
                      F.struct("ts", "seq")).alias("latest")
    return (logs.groupBy("mid")
            .agg(latest, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("logs"))
            .select("mid", *[F.col(f"latest.{f}").alias(f) for f in PROFILE_FIELDS],
                    "first_ts", "last_ts", "logs"))


def uid_device_links(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in users and the devices they used, with first and last time seen."""
    uid = V.field(_doc(), "$.common.uid")
    logs = _logs(spark, folder)
    return (logs.where(V.is_text(uid) & (V.text(uid) != ""))
            .groupBy(V.text(uid).alias("uid"), "mid")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("logs")))


def app_version_adoption_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per UTC day and app version, and their share of the day's devices."""
    logs = _logs(spark, folder).select("mid", T.day_key(F.col("ts")).alias("day"),
                                       _common_text("app_version").alias("app_version"))
    device_days = logs.distinct()
    per_version = device_days.groupBy("day", "app_version").agg(F.count(F.lit(1)).alias("devices"))
    per_day = device_days.select("day", "mid").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("day_devices"))
    return (per_version.join(per_day, "day")
            .select("day", "app_version", "devices",
                    (F.col("devices") / F.col("day_devices")).cast("double").alias("share")))


def hourly_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices and logs per epoch-aligned UTC hour of event time."""
    return (_logs(spark, folder)
            .groupBy(T.utc_hour_of_millis(F.col("ts")).alias("hour_start"))
            .agg(F.count_distinct("mid").alias("devices"), F.count(F.lit(1)).alias("logs")))


def page_view_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, viewing devices and total dwell time per page per UTC day."""
    pages = L.page_logs(_logs(spark, folder))
    return (pages.groupBy(T.day_key(F.col("ts")).alias("day"), "page_id")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("mid").alias("devices"),
                 F.coalesce(F.sum(_int_field("$.page.during_time")), F.lit(0)).cast("bigint").alias("dur_sum")))


def display_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product impressions per page and item from the exploded display rows."""
    displays = L.display_rows(L.page_logs(_logs(spark, folder)))
    el = F.col("element")
    return (displays.groupBy("page_id", V.as_string(V.field(el, "$.item_type")).alias("item_type"),
                             V.as_string(V.field(el, "$.item")).alias("item"))
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_distinct("seq").alias("pages")))


def new_visitor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """True first visits and false new-visitor claims reset by the repair, per UTC day."""
    repaired = L.repair_new_visitors(_logs(spark, folder))
    return (repaired.groupBy(T.day_key(F.col("ts")).alias("day"))
            .agg(F.count_distinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("new_devices"),
                 F.count(F.when(F.col("claim"), 1)).alias("claims"),
                 F.count(F.when(F.col("claim") & (F.col("is_new") == "0"), 1)).alias("resets"))
            .where(F.col("claims") > 0))


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts by first-claim day and how many come back 1, 3 and 6 days later.

    Device clocks outside years 1 to 9999 have no date and form no cohort.
    """
    logs = _logs(spark, folder)
    day = F.floor(F.col("ts") / F.lit(T.MS_PER_DAY))
    cohort = L.claim_days(logs).select("mid", F.col("claim_day").alias("cday"))
    active = logs.select("mid", day.alias("aday")).distinct()
    offset = F.col("aday") - F.col("cday")
    returns = (active.join(cohort, "mid")
               .where(offset.isin(1, 3, 6))
               .groupBy("cday").agg(*[F.count(F.when(offset == n, 1)).alias(f"d{n}") for n in (1, 3, 6)]))
    sizes = cohort.where(T.date_of_days(F.col("cday")).isNotNull()).groupBy("cday").agg(F.count(F.lit(1)).alias("cohort"))
    return (sizes.join(returns, "cday", "left")
            .select(T.date_of_days(F.col("cday")).alias("cohort_day"), "cohort",
                    *[F.coalesce(F.col(f"d{n}"), F.lit(0)).alias(f"d{n}") for n in (1, 3, 6)]))


def page_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits cut at entry pages, one summary row per visit."""
    return VS.sessions(L.page_logs(_logs(spark, folder)))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """The navigation graph reported by the app: moves between pages and their shares."""
    last = V.field(_doc(), "$.page.last_page_id")
    moves = (L.page_logs(_logs(spark, folder))
             .where(V.is_text(last) & (V.text(last) != ""))
             .groupBy(V.text(last).alias("from_page"), F.col("page_id").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("mid").alias("devices")))
    totals = moves.groupBy("from_page").agg(F.sum("moves").alias("from_moves"))
    return (moves.join(totals, "from_page")
            .select("from_page", "to_page", "moves", "devices",
                    (F.col("moves") / F.col("from_moves")).cast("double").alias("share")))


def conversion_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per UTC day reaching product detail, cart, checkout and payment in order."""
    reached = VS.funnel(L.page_logs(_logs(spark, folder)))
    return (reached.groupBy("day")
            .agg(*[F.count(F.when(F.col("reached") >= k, 1)).alias(name)
                   for k, name in enumerate(("detail", "cart", "trade", "payment"), start=1)]))


def action_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """User actions (cart adds, favourites, coupon grabs) per UTC day, action and item."""
    actions = L.action_rows(L.page_logs(_logs(spark, folder)))
    el = F.col("element")
    return (actions.groupBy(T.day_key(F.col("action_ts")).alias("day"),
                            V.as_string(V.field(el, "$.action_id")).alias("action_id"),
                            V.as_string(V.field(el, "$.item")).alias("item"))
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("mid").alias("devices")))


def error_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """App errors per UTC day, error code and app version."""
    logs = _logs(spark, folder)
    msg = V.field(_doc(), "$.err.msg")
    return (logs.where(V.is_object(V.field(_doc(), "$.err")))
            .groupBy(T.day_key(F.col("ts")).alias("day"), _int_field("$.err.error_code").alias("error_code"),
                     _common_text("app_version").alias("app_version"))
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("mid").alias("devices"),
                 F.max(F.length(V.text(msg))).cast("int").alias("max_msg_len")))


def late_log_rows(spark: SparkSession, folder: str, delay_ms: int = 3000,
                  range_rows: int = 1 << 20) -> DataFrame:
    """Logs arriving behind an event-time watermark (largest earlier ts minus ``delay_ms``).

    The running max over arrival order is computed in seq ranges: a max per
    range, a prefix max over the (few) ranges, then a running max inside each
    range, so no single task walks the whole topic.
    """
    logs = _logs(spark, folder).select("seq", "mid", "ts",
                                       F.floor(F.col("seq") / F.lit(range_rows)).alias("seq_range"))
    range_max = logs.groupBy("seq_range").agg(F.max("ts").alias("range_max"))
    before = F.max("range_max").over(Window.orderBy("seq_range").rowsBetween(Window.unboundedPreceding, -1))
    carried = range_max.select("seq_range", before.alias("carried_max"))
    inside = F.max("ts").over(Window.partitionBy("seq_range").orderBy("seq")
                              .rowsBetween(Window.unboundedPreceding, -1))
    marked = (logs.withColumn("inside_max", inside)
              .join(carried, "seq_range", "left")
              .withColumn("watermark", F.try_subtract(F.greatest("inside_max", "carried_max"), F.lit(delay_ms))))
    return (marked.where(F.col("ts") < F.col("watermark"))
            .select("seq", "mid", "ts", "watermark", F.coalesce(F.try_subtract("watermark", "ts"), F.lit(T.LONGEST_MS)).alias("lateness_ms")))


def approx_device_count_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return (_logs(spark, folder).groupBy(T.day_key(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct("mid", rsd).alias("devices")))


def approx_page_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of dwell time per page."""
    pages = (L.page_logs(_logs(spark, folder))
             .select("page_id", _int_field("$.page.during_time").alias("during"))
             .where(F.col("during").isNotNull()))
    q = F.percentile_approx("during", [0.5, 0.9, 0.99], accuracy)
    return (pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("page_id", "n", *[F.col("q")[i].cast("bigint").alias(n)
                                      for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_hot_items(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of all impressions, with their counts.

    Counts per item are combined map-side, so the shuffle carries one row per
    item and map task; the total is a scalar subquery over those counts.
    """
    displays = L.display_rows(L.page_logs(_logs(spark, folder)))
    counts = (displays.groupBy(V.as_string(V.field(F.col("element"), "$.item")).alias("item"))
              .agg(F.count(F.lit(1)).alias("impressions")))
    total = counts.select(F.sum("impressions")).scalar()
    return counts.where(F.col("impressions") >= F.lit(support) * total)


# Visit reports -----------------------------------------------------------------

def _pages(spark: SparkSession, folder: str, repaired: bool = False) -> DataFrame:
    logs = _logs(spark, folder)
    if repaired:
        logs = L.repair_new_visitors(logs)
    return L.page_logs(logs)


def unique_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's first-arrived entry page of every UTC day."""
    return VS.unique_visits(_pages(spark, folder, repaired=True))


def bounce(spark: SparkSession, folder: str, timeout_ms: int = VS.DEFAULT_BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Entry pages after which the device shows no further page within the timeout."""
    return VS.bounces(_pages(spark, folder), timeout_ms)


def daily_bounce_rate(spark: SparkSession, folder: str,
                      timeout_ms: int = VS.DEFAULT_BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Entry pages, bounces and bounce rate per UTC day."""
    flagged = VS.with_bounce_flag(_pages(spark, folder), timeout_ms).where(F.col("is_entry"))
    return (flagged.groupBy(T.day_key(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("entries"), F.count(F.when(F.col("is_bounce"), 1)).alias("bounces"))
            .withColumn("rate", (F.col("bounces") / F.col("entries")).cast("double")))


def entry_page_mix_daily(spark: SparkSession, folder: str,
                         timeout_ms: int = VS.DEFAULT_BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Per UTC day, the pages visits begin on and how many of those entries bounce."""
    flagged = VS.with_bounce_flag(_pages(spark, folder), timeout_ms).where(F.col("is_entry"))
    return (flagged.groupBy(T.day_key(F.col("ts")).alias("day"), "page_id")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("mid").alias("devices"),
                 F.count(F.when(F.col("is_bounce"), 1)).alias("bounces")))


def daily_uv_count(spark: SparkSession, folder: str) -> DataFrame:
    """Unique visiting devices per UTC day and how many of them are new."""
    return daily_uv_count_of(unique_visit(spark, folder))


def daily_uv_count_of(visits: DataFrame) -> DataFrame:
    return (visits.groupBy("day")
            .agg(F.count_distinct("mid").alias("uv"), F.count(F.when(F.col("is_new") == "1", 1)).alias("new_uv")))


def visitor_stats_window(spark: SparkSession, folder: str,
                         timeout_ms: int = VS.DEFAULT_BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Hourly visitor summary per channel, area, app version and repaired is_new:
    page views, unique visits, entries, bounces and dwell time."""
    pages = _pages(spark, folder, repaired=True)
    flagged = VS.with_bounce_flag(pages, timeout_ms)
    firsts = VS.unique_visits(flagged).select("seq", F.lit(True).alias("is_uv"))
    rows = flagged.join(firsts, "seq", "left")
    return (rows.groupBy(T.utc_hour_of_millis(F.col("ts")).alias("win_start"),
                         _common_text("channel").alias("channel"), _common_text("area").alias("area"),
                         _common_text("app_version").alias("app_version"), "is_new")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.count(F.when(F.col("is_uv"), 1)).alias("uv"),
                 F.count(F.when(F.col("is_entry"), 1)).alias("sv"),
                 F.count(F.when(F.col("is_bounce"), 1)).alias("uj"),
                 F.coalesce(F.sum(_int_field("$.page.during_time")), F.lit(0)).cast("bigint").alias("dur_sum")))


# Reports this module offers, by function name.
REPORTS = (
    "log_rejects",
    "log_split",
    "start_entry_stats",
    "heavy_device_days",
    "item_display_ctr",
    "search_keyword_daily",
    "device_profile",
    "uid_device_links",
    "app_version_adoption_daily",
    "hourly_active_devices",
    "page_view_daily",
    "display_item_counts",
    "new_visitor_daily",
    "device_retention",
    "page_sessions",
    "page_transitions",
    "conversion_funnel_daily",
    "action_daily_counts",
    "error_log_summary",
    "late_log_rows",
    "approx_device_count_daily",
    "approx_page_duration_quantiles",
    "approx_hot_items",
    "unique_visit",
    "bounce",
    "daily_bounce_rate",
    "entry_page_mix_daily",
    "daily_uv_count",
    "visitor_stats_window",
)
