"""Economics for many report settings in one plan.

All settings share one deduplication of each raw table.  Clean installs are
matched to every setting whose app and window contain them (each window is
spread out into its days, so this is an equi-join on app and day), and
per-install-day revenue is matched to those (setting, install) pairs and
windowed per setting.  Spark broadcasts the settings if they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from acqlens.functions import money as M
from acqlens.operators import economics
from acqlens.operators.cohorts import daily_install_revenue


def setting_cohorts(clean_installs: DataFrame, settings: DataFrame) -> DataFrame:
    """(config_id, clean install) for every setting whose app and inclusive
    window contain the install."""
    s = settings.where("window_start <= window_end").select(
        "config_id", "app_id", "window_start", "window_end",
        F.explode(F.sequence("window_start", "window_end")).alias("_day"))
    i = clean_installs
    return i.join(s, (i.client == s.app_id) & (i.install_event_date == s["_day"])).select(
        "config_id", "window_start", "window_end", "user_install_id", "geo_country_code",
        "client_version", "network_id", "install_event_date")


def setting_bases(clean_installs: DataFrame, clean_revenue: DataFrame,
                  settings: DataFrame) -> DataFrame:
    """The analysis base of every setting, keyed by config_id."""
    cohorts = setting_cohorts(clean_installs, settings)
    keyed = cohorts.where(F.col("user_install_id").isNotNull()) \
        .select("config_id", "user_install_id", "window_start", "window_end")
    revenue = (daily_install_revenue(clean_revenue).join(keyed, "user_install_id")
               .where((F.col("event_date") >= F.col("window_start")) &
                      (F.col("event_date") <= F.col("window_end")))
               .groupBy("config_id", "user_install_id")
               .agg(F.sum("amount").alias("revenue")))
    return (cohorts.drop("window_start", "window_end")
            .join(revenue, ["config_id", "user_install_id"], "left")
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0))
                        .cast(M.REVENUE_OUT)))


def headlines(clean_installs: DataFrame, clean_revenue: DataFrame,
              settings: DataFrame) -> DataFrame:
    """Headline economics per setting; settings with an empty cohort get
    counts 0, NULL sums and NULL ratios."""
    per = economics.totals(setting_bases(clean_installs, clean_revenue, settings),
                           ["config_id"])
    s = settings.select("config_id", "bid", "cashout_rate")
    joined = s.join(per, "config_id", "left").select(
        "config_id", "bid", "cashout_rate",
        F.coalesce(F.col("_n"), F.lit(0)).alias("_n"), "_g",
        F.coalesce(F.col("_p"), F.lit(0)).alias("_p"))
    cols = economics.headline_columns(F.col("bid"), F.col("cashout_rate"), 12)
    out = joined.select("config_id", *cols)
    return out.withColumn("acq_cost", F.col("acq_cost").cast(DecimalType(38, 12)))


def network_reports(clean_installs: DataFrame, clean_revenue: DataFrame,
                    settings: DataFrame) -> DataFrame:
    """Network economics per setting; a setting with an empty base has no
    rows."""
    per = economics.totals(setting_bases(clean_installs, clean_revenue, settings),
                           ["config_id", "network_id"])
    joined = per.join(settings.select("config_id", "bid", "cashout_rate"), "config_id")
    return joined.select("config_id", "network_id",
                         *economics.segment_metrics(F.col("bid"), F.col("cashout_rate")))


# What each breakdown of the report suite groups by, and its name.
_SUITE = {"overall": None, "network": "network_id", "country": "geo_country_code",
          "version": "client_version", "day": "install_event_date"}


def report_suite(clean_installs: DataFrame, clean_revenue: DataFrame,
                 settings: DataFrame) -> DataFrame:
    """Overall, network, country, version and install-day economics of every
    setting in one table.  Each base row is counted towards all five in the
    same partial aggregate; a setting with an empty base has no rows."""
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"),
                 (F.col(c) if c else F.lit(None)).cast("string").alias("segment"))
        for level, c in _SUITE.items()])
    rows = setting_bases(clean_installs, clean_revenue, settings).select(
        "config_id", "revenue", F.inline(levels))
    per = economics.totals(rows, ["config_id", "level", "segment"])
    joined = per.join(settings.select("config_id", "bid", "cashout_rate"), "config_id")
    return joined.select("config_id", "level", "segment",
                         *economics.segment_metrics(F.col("bid"), F.col("cashout_rate")))
