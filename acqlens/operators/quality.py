"""Read-only quality checks on the raw feeds.

Checks see every raw row, repeats and all apps included, and change nothing.
A NULL install id counts as missing, never as an orphan.  Dollar exposures
ignore NULL amounts, are rounded half away from zero to cents, and are NULL
when nothing was summed.

Every check is one aggregate.  ``quality_audit`` fuses them into few
passes: one over each raw table, one over each table's ids alone, and one left
join of revenue to the per-install first-seen values, which serves both the
orphan and the before-install checks.  Ids are counted apart from the rest, as
their tasks would otherwise hold all other figures once per id.  That join compares each event with its install, so
it meets raw revenue rows; the rows of a hot install are spread over several
tasks by a salted join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

from acqlens.config import DEFAULT_CONFIG, ReportConfig
from acqlens.functions.money import rounded
from acqlens.operators.model import in_window
from acqlens.operators.skew import many_to_one_join

USD = DecimalType(38, 2)


def exposure(predicate: Column, amount: str = "money_value_usd") -> tuple[Column, Column]:
    """Rows matching ``predicate`` and their summed amount in cents."""
    return (F.count_if(predicate).cast(LongType()),
            rounded(F.sum(F.when(predicate, F.col(amount))), 2))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` ascending, with their position.
    The output has one row per distinct value (app ids are few)."""
    from acqlens.operators.economics import with_position
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return with_position(values, [F.col(col).asc()]).select("position", col)


def value_range(df: DataFrame, col: str) -> DataFrame:
    """Smallest and largest non-NULL value of ``col``."""
    return df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def surplus_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct non-NULL keys: every NULL-key row is surplus."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).cast(LongType()).alias("n"))


def missing_install_id(revenue: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue without an install id, overall and inside the window."""
    missing = F.col("user_install_id").isNull()
    windowed = missing & in_window(F.col("event_date"), cfg.start_col(), cfg.end_col())
    n_all, usd_all = exposure(missing)
    n_win, usd_win = exposure(windowed)
    return revenue.agg(n_all.alias("n_all"), usd_all.alias("usd_all"),
                       n_win.alias("n_window"), usd_win.alias("usd_window"))


def flagged_exposure(revenue: DataFrame, predicate: Column) -> DataFrame:
    n, usd = exposure(predicate)
    return revenue.agg(n.alias("n"), usd.alias("usd"))


def negative_revenue(revenue: DataFrame) -> DataFrame:
    """Events with an amount below zero."""
    return flagged_exposure(revenue, F.col("money_value_usd") < 0)


def zero_event_count(revenue: DataFrame) -> DataFrame:
    """Events whose count is 0, whatever their amount."""
    return flagged_exposure(revenue, F.col("event_count") == 0)


def install_first_seen(installs: DataFrame) -> DataFrame:
    """Earliest install day and earliest install time per raw install id
    (NULL id included).  The two minima may come from different copies."""
    return installs.groupBy("user_install_id").agg(
        F.min("install_event_date").alias("install_date"),
        F.min("install_event_timestamp").alias("install_ts"))


def _revenue_vs_installs(revenue: DataFrame, installs: DataFrame) -> DataFrame:
    """Raw revenue with a non-NULL install id, each row with its install's
    first-seen values; ``_known`` is NULL for orphans.  The comparison is per
    event, so raw rows meet the one-row-per-install side; an install with
    millions of events is spread over many tasks (see
    :mod:`acqlens.operators.skew`)."""
    seen = (install_first_seen(installs.where(F.col("user_install_id").isNotNull()))
            .withColumn("_known", F.lit(True)))
    return many_to_one_join(revenue.where(F.col("user_install_id").isNotNull()),
                            seen, "user_install_id", "left")


def orphan_revenue(revenue: DataFrame, installs: DataFrame) -> DataFrame:
    """Revenue whose non-NULL install id matches no raw install row.  Revenue
    is first summed per install id, so the anti join sees one row per id."""
    per_id = (revenue.where(F.col("user_install_id").isNotNull())
              .groupBy("user_install_id")
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum("money_value_usd").alias("_usd")))
    known = installs.select("user_install_id").where(F.col("user_install_id").isNotNull())
    orphans = per_id.join(known, "user_install_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast(LongType()).alias("n"),
                       rounded(F.sum("_usd"), 2).alias("usd"))


def revenue_before_install(revenue: DataFrame, installs: DataFrame) -> DataFrame:
    """Events strictly before their install's first-seen time and day.
    NULL on either side does not count; repeated rows all count."""
    joined = _revenue_vs_installs(revenue, installs).where(F.col("_known"))
    return joined.agg(
        F.count_if(F.col("event_timestamp") < F.col("install_ts")).cast(LongType())
        .alias("ts_before"),
        F.count_if(F.col("event_date") < F.col("install_date")).cast(LongType())
        .alias("date_before"))


def _check(name: str, n: Column | None, usd: Column | None, detail: Column | None) -> Column:
    return F.struct(F.lit(name).alias("check_name"),
                    (n if n is not None else F.lit(None)).cast(LongType()).alias("n"),
                    (usd if usd is not None else F.lit(None)).cast(USD).alias("usd"),
                    (detail if detail is not None else F.lit(None)).cast(StringType())
                    .alias("detail"))


def _date_span(lo: Column, hi: Column) -> Column:
    return F.when(lo.isNotNull(), F.concat_ws("/", F.date_format(lo, "yyyy-MM-dd"),
                                              F.date_format(hi, "yyyy-MM-dd")))


def quality_audit(installs: DataFrame, revenue: DataFrame,
                  cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every raw-data check as one row: (check_name, n, usd, detail)."""
    apps = F.array_sort(F.collect_set("client"))
    inst = installs.agg(
        apps.alias("apps"),
        F.min("install_event_date").alias("lo"), F.max("install_event_date").alias("hi"))
    inst_rows = inst.select(F.inline(F.array(
        _check("dq_distinct_apps", F.size("apps"), None,
               F.array_join(F.transform("apps", lambda a: a.cast("string")), ",")),
        _check("dq_install_date_range", None, None, _date_span(F.col("lo"), F.col("hi"))))))

    missing = F.col("user_install_id").isNull()
    n_all, usd_all = exposure(missing)
    n_win, usd_win = exposure(missing & in_window(F.col("event_date"), cfg.start_col(),
                                                  cfg.end_col()))
    n_neg, usd_neg = exposure(F.col("money_value_usd") < 0)
    n_zero, usd_zero = exposure(F.col("event_count") == 0)
    rev = revenue.agg(
        n_all.alias("n_all"), usd_all.alias("usd_all"), n_win.alias("n_win"),
        usd_win.alias("usd_win"), n_neg.alias("n_neg"), usd_neg.alias("usd_neg"),
        n_zero.alias("n_zero"), usd_zero.alias("usd_zero"),
        F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    rev_rows = rev.select(F.inline(F.array(
        _check("dq_revenue_date_range", None, None, _date_span(F.col("lo"), F.col("hi"))),
        _check("dq_missing_install_id_all", F.col("n_all"), F.col("usd_all"), None),
        _check("dq_missing_install_id_window", F.col("n_win"), F.col("usd_win"), None),
        _check("dq_negative_revenue", F.col("n_neg"), F.col("usd_neg"), None),
        _check("dq_zero_event_count", F.col("n_zero"), F.col("usd_zero"), None))))

    joined = _revenue_vs_installs(revenue, installs)
    orphan = F.col("_known").isNull()
    n_orph, usd_orph = exposure(orphan)
    link = joined.agg(
        n_orph.alias("n_orph"), usd_orph.alias("usd_orph"),
        F.count_if(F.col("event_timestamp") < F.col("install_ts")).alias("ts_before"),
        F.count_if(F.col("event_date") < F.col("install_date")).alias("date_before"))
    link_rows = link.select(F.inline(F.array(
        _check("dq_orphan_revenue", F.col("n_orph"), F.col("usd_orph"), None),
        _check("dq_before_install_timestamp", F.col("ts_before"), None, None),
        _check("dq_before_install_date", F.col("date_before"), None, None))))

    surplus = [surplus_rows(df, key).select(F.inline(F.array(_check(name, F.col("n"), None, None))))
               for name, df, key in (("dq_duplicate_installs", installs, "user_install_id"),
                                     ("dq_duplicate_revenue", revenue, "id"))]
    return reduce(DataFrame.unionByName, [inst_rows, rev_rows, link_rows, *surplus])


def install_conflicts(installs: DataFrame) -> DataFrame:
    """Install ids delivered more than once and which fields disagree.

    Two aggregation passes, no distinct counts: copies are first collapsed
    to distinct whole rows (NULLs equal) with their multiplicity, then each
    id compares smallest and largest non-NULL value per field."""
    cols = ["client", "geo_country_code", "client_version", "network_id",
            "install_event_date", "install_event_timestamp"]
    rows = (installs.where(F.col("user_install_id").isNotNull())
            .groupBy("user_install_id", *cols).agg(F.count(F.lit(1)).alias("_copies")))

    def differs(c):
        return (F.min(c) < F.max(c)).alias(c)

    per_id = rows.groupBy("user_install_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        *[differs(c) for c in cols],
        F.sum(F.when(F.col("geo_country_code").isNull(), F.col("_copies")).otherwise(0))
        .alias("country_missing"))
    return per_id.where(F.col("copies") >= 2).select(
        "user_install_id",
        F.col("copies").cast(LongType()).alias("copies"),
        F.coalesce(F.col("client"), F.lit(False)).alias("client_differs"),
        F.coalesce(F.col("client_version"), F.lit(False)).alias("version_differs"),
        F.coalesce(F.col("network_id"), F.lit(False)).alias("network_differs"),
        F.coalesce(F.col("install_event_date"), F.lit(False)).alias("date_differs"),
        F.coalesce(F.col("install_event_timestamp"), F.lit(False)).alias("timestamp_differs"),
        F.coalesce(F.col("geo_country_code"), F.lit(False)).alias("country_differs"),
        F.col("country_missing").cast(LongType()).alias("country_missing"),
        (F.col("copies") - F.col("_distinct_rows")).cast(LongType()).alias("exact_copies"))


def feed_quality_by_network(installs: DataFrame) -> DataFrame:
    """Raw install feed quality per network (NULL network its own row)."""
    ts_day = F.col("install_event_timestamp").cast("date")
    return installs.groupBy("network_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("rows"),
        F.count_distinct("user_install_id").cast(LongType()).alias("distinct_ids"),
        (F.count(F.lit(1)) - F.count_distinct("user_install_id")).cast(LongType())
        .alias("surplus"),
        F.count_if(F.col("user_install_id").isNull()).cast(LongType()).alias("missing_id"),
        F.count_if(F.col("geo_country_code").isNull()).cast(LongType()).alias("missing_country"),
        F.count_if(F.col("client_version").isNull()).cast(LongType()).alias("missing_version"),
        F.count_if(F.col("install_event_date").isNull()).cast(LongType()).alias("missing_date"),
        F.count_if(F.col("install_event_date").isNotNull() & ts_day.isNotNull() &
                   (F.col("install_event_date") != ts_day)).cast(LongType())
        .alias("date_mismatch"))
