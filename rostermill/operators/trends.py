"""Level trends over the stored progress table.

A *series* is one student's rows in one subject at one centre: equal (full_name, subject, center),
nulls equal, ordered by progress_date then e-mail (binary, nulls first). Series are short (one row
per report month), so ordered windows per series are cheap; anything that only needs the first or
last row uses grouped ``min_by``/``max_by`` instead, which aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rostermill.operators.common import bounded_broadcast, materialize, split_lag

SERIES = ["full_name", "subject", "center"]
DROP_COLUMNS = ["full_name", "email", "subject", "center", "progress_date", "lvs", "prev_lvs"]


def series_window(keys=SERIES):
    return Window.partitionBy(*keys).orderBy(F.col("progress_date").asc(), F.col("email").asc_nulls_first())


def month_index(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def _order():
    return [F.col("progress_date").asc(), F.col("email").asc_nulls_first()]


def level_drops(progress: DataFrame, keys=SERIES) -> DataFrame:
    """Rows whose rank is below the previous observation of their series, even across gaps.

    The previous observation comes from ``split_lag``, so a series holding a large share of all rows
    is still spread over many tasks.
    """
    rows = progress.select("full_name", "email", "subject", "center", "progress_date", "lvs")
    rows = split_lag(rows, list(keys), _order(), F.col("lvs"), "prev_lvs")
    return rows.where(F.col("lvs") < F.col("prev_lvs")).select(*DROP_COLUMNS)


def active_level_drops(progress: DataFrame, month: str = "2025-12-01", keys=SERIES) -> DataFrame:
    """Level drops, over their whole history, of full names present in ``month``."""
    active = (progress.where(F.col("progress_date") == F.lit(month).cast("date"))
              .select("full_name").distinct())
    # A series belongs to one name, so other names can go before the series are compared.
    return level_drops(progress.join(active, "full_name", "left_semi"), keys)


def level_drop_summary(progress: DataFrame) -> DataFrame:
    d = level_drops(progress).withColumn("fall", F.col("prev_lvs") - F.col("lvs"))
    return d.groupBy("center", "progress_date", "subject").agg(
        F.count(F.lit(1)).alias("drops"), F.count_distinct("full_name").alias("students"),
        F.max("fall").alias("max_fall"), F.sum("fall").alias("total_fall"))


def current_levels(progress: DataFrame) -> DataFrame:
    """The last row of each series (grouped ``max_by``, no window)."""
    order = F.struct(F.col("progress_date"), F.col("email"))
    last = F.max_by(F.struct("email", "level", "lvs", "progress_date"), order)
    g = progress.groupBy(*SERIES).agg(last.alias("r"))
    return g.select("full_name", F.col("r.email").alias("email"), "subject", "center",
                    F.col("r.level").alias("level"), F.col("r.lvs").alias("lvs"),
                    F.col("r.progress_date").alias("progress_date"))


def expected_gains(steps: DataFrame, months: float = 24.0) -> DataFrame:
    """``subject, prev_lvs, rate, usual``: ranks gained a month from each rank, learnt from ``steps`` between observations.

    A rank seen over few months is drawn towards the ``usual`` rate of all steps, as if it had ``months`` more at that rate.
    """
    gain, time = F.col("lvs") - F.col("prev_lvs"), F.col("gap")
    steps = steps.where("lvs is not null and prev_lvs is not null")
    usual = steps.agg(F.coalesce(F.try_divide(F.sum(gain), F.sum(time)), F.lit(0.0)).alias("usual"))
    sums = steps.groupBy("subject", "prev_lvs").agg(F.sum(gain).alias("gain"), F.sum(time).alias("time"))
    # One row even without any step, so that forecasts always have the usual rate.
    return usual.join(sums, F.lit(True), "left").select(
        "subject", "prev_lvs", "usual", ((F.col("gain") + months * F.col("usual")) / (F.col("time") + months)).alias("rate"))


def next_level_forecast(progress: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """Expected rank of each current series in the month after the table's last, and the same for past rows as a backtest.

    The model learns from rows dated before ``cutoff`` only. Rows from then on that have an earlier one in their series
    are forecast from that earlier row alone; rows of the coming month have no ``lvs`` yet. A series whose last rank is
    unknown is expected at rank 0 plus the usual gain.
    """
    cutoff = F.lit(cutoff).cast("date")
    rows = progress.select("full_name", "email", "subject", "center", "progress_date", "lvs")
    seen = split_lag(rows, SERIES, _order(), F.struct("lvs", "progress_date"), "prev").where("prev is not null")
    last = F.max_by(F.struct("email", "lvs", "progress_date"), F.struct("progress_date", "email")).alias("r")
    latest = rows.agg(F.max("progress_date").alias("latest"))
    coming = rows.groupBy(*SERIES).agg(last).join(F.broadcast(latest), F.col("r.progress_date") == F.col("latest")).select(
        "full_name", "r.email", "subject", "center", F.add_months("latest", 1).alias("progress_date"), F.lit(None).cast("long").alias("lvs"),
        F.struct("r.lvs", "r.progress_date").alias("prev"))
    steps = [df.select("full_name", "email", "subject", "center", "progress_date", F.col("prev.lvs").alias("prev_lvs"), "lvs",
                       (month_index("progress_date") - month_index("prev.progress_date")).alias("gap")) for df in (seen, coming)]
    rates = materialize(expected_gains(steps[0].where(F.col("progress_date") < cutoff)))
    usual = rates.first()["usual"]
    asked = steps[0].where(F.col("progress_date") >= cutoff).unionByName(steps[1])
    known = bounded_broadcast(rates.where("prev_lvs is not null").select(F.col("subject").alias("s"), F.col("prev_lvs").alias("l"), "rate"))
    asked = asked.join(known, F.col("subject").eqNullSafe(F.col("s")) & (F.col("prev_lvs") == F.col("l")), "left")
    forecast = F.coalesce("prev_lvs", F.lit(0)) + F.coalesce("rate", F.lit(usual)) * F.col("gap")
    return asked.select("full_name", "email", "subject", "center", "progress_date", "prev_lvs", "lvs", forecast.cast("double").alias("forecast"))


def stalled_students(progress: DataFrame, k: int = 6) -> DataFrame:
    """Series of at least ``k`` rows whose last ``k`` rows share one rank."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("progress_date").desc(), F.col("email").desc_nulls_last())
    tail = progress.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    g = tail.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.min("lvs").alias("lo"), F.max("lvs").alias("hi"),
        F.count("lvs").alias("nn"),
        F.min_by("progress_date", "rn").alias("last_month"), F.max_by("progress_date", "rn").alias("since"))
    g = g.where((F.col("n") == k) & (F.col("nn") == k) & (F.col("lo") == F.col("hi")))
    return g.select("full_name", "subject", "center", F.col("lo").alias("lvs"), "since", "last_month")


def consecutive_pairs(progress: DataFrame) -> DataFrame:
    rows = progress.select(*SERIES, "email", "progress_date", "lvs")
    rows = split_lag(rows, SERIES, _order(), F.struct("progress_date", "lvs"), "__prev")
    rows = rows.select("*", F.col("__prev.progress_date").alias("prev_date"),
                       F.col("__prev.lvs").alias("prev_lvs")).drop("__prev")
    return rows.where(F.col("prev_date").isNotNull() & (F.col("progress_date") > F.col("prev_date")))


def center_progress_rates(progress: DataFrame) -> DataFrame:
    p = consecutive_pairs(progress).select(
        "center", "subject", (F.col("lvs") - F.col("prev_lvs")).alias("gain"),
        (month_index("progress_date") - month_index("prev_date")).alias("months"))
    g = p.groupBy("center", "subject").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("gain").alias("total_gain"),
        F.sum("months").cast("long").alias("total_months"),
        F.count_if(F.col("gain") < 0).alias("negative"))
    return g.select("center", "subject", "pairs", "total_gain", "total_months",
                    (F.col("total_gain") / F.col("total_months")).alias("rate"),
                    (F.col("negative") / F.col("pairs")).alias("drop_share"))


def months_per_level(progress: DataFrame) -> DataFrame:
    """Months from a series' first row at rank r to its first later row above r, per subject and r.

    Rows are ordered by ``struct(progress_date, email)`` (nulls first), so no window is needed. Starts
    are one row per (series, rank), so the range join below emits at most ``distinct ranks x rows``
    per series: bounded by the ladder, never all pairs of rows.
    """
    rows = (progress.where(F.col("lvs").isNotNull())
            .select(*SERIES, "lvs", "progress_date", F.struct("progress_date", "email").alias("ord")))
    starts = rows.groupBy(*SERIES, "lvs").agg(F.min("ord").alias("start"))
    later = rows.select(*[F.col(c).alias(f"l_{c}") for c in SERIES],
                        F.col("ord").alias("l_ord"), F.col("lvs").alias("l_lvs"))
    cond = ([starts[c].eqNullSafe(later[f"l_{c}"]) for c in SERIES]
            + [later["l_ord"] > starts["start"], later["l_lvs"] > starts["lvs"]])
    adv = (starts.join(later, cond, "inner").groupBy(*SERIES, "lvs", "start")
           .agg(F.min("l_ord").alias("advance")))
    months = (month_index(F.col("advance.progress_date")) - month_index(F.col("start.progress_date"))).cast("int")
    adv = adv.withColumn("months", months)
    return adv.groupBy("subject", "lvs").agg(
        F.count(F.lit(1)).alias("series"), F.avg("months").alias("avg_months"),
        F.max("months").alias("max_months"))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests as an independent check.
LEVEL_DROPS_SQL = """
SELECT full_name, email, subject, center, progress_date, lvs, prev_lvs FROM (
  SELECT *, lag(lvs) OVER (PARTITION BY full_name, subject, center
                           ORDER BY progress_date, email NULLS FIRST) AS prev_lvs
  FROM progress_store) WHERE lvs < prev_lvs
"""

ACTIVE_LEVEL_DROPS_SQL = f"""
SELECT d.* FROM ({LEVEL_DROPS_SQL}) d
WHERE d.full_name IN (SELECT full_name FROM progress_store WHERE progress_date = DATE '2025-12-01')
"""

LEVEL_DROP_SUMMARY_SQL = f"""
SELECT center, progress_date, subject, count(*) AS drops, count(DISTINCT full_name) AS students,
       max(prev_lvs - lvs) AS max_fall, sum(prev_lvs - lvs) AS total_fall
FROM ({LEVEL_DROPS_SQL}) GROUP BY ALL
"""

CURRENT_LEVELS_SQL = """
SELECT full_name, email, subject, center, level, lvs, progress_date FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name, subject, center
                               ORDER BY progress_date DESC, email DESC NULLS LAST) AS rn
  FROM progress_store) WHERE rn = 1
"""

STALLED_STUDENTS_SQL = """
SELECT full_name, subject, center, min(lvs) AS lvs, min(progress_date) AS since, max(progress_date) AS last_month
FROM (SELECT *, row_number() OVER (PARTITION BY full_name, subject, center
                                   ORDER BY progress_date DESC, email DESC NULLS LAST) AS rn
      FROM progress_store) WHERE rn <= 6
GROUP BY full_name, subject, center
HAVING count(*) = 6 AND count(lvs) = 6 AND min(lvs) = max(lvs)
"""

CENTER_PROGRESS_RATES_SQL = """
WITH p AS (
  SELECT center, subject, lvs - lag(lvs) OVER w AS gain,
         (year(progress_date) * 12 + month(progress_date))
           - (year(lag(progress_date) OVER w) * 12 + month(lag(progress_date) OVER w)) AS months,
         progress_date > lag(progress_date) OVER w AS later
  FROM progress_store
  WINDOW w AS (PARTITION BY full_name, subject, center ORDER BY progress_date, email NULLS FIRST))
SELECT center, subject, count(*) AS pairs, sum(gain) AS total_gain, sum(months) AS total_months,
       sum(gain) / sum(months) AS rate, count(*) FILTER (WHERE gain < 0) / count(*) AS drop_share
FROM p WHERE later GROUP BY center, subject
"""

MONTHS_PER_LEVEL_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY full_name, subject, center
                               ORDER BY progress_date, email NULLS FIRST) AS pos
  FROM progress_store),
s AS (SELECT full_name, subject, center, lvs, min(pos) AS start_pos FROM r WHERE lvs IS NOT NULL
      GROUP BY ALL),
a AS (
  SELECT s.subject, s.lvs,
         (SELECT year(progress_date) * 12 + month(progress_date) FROM r r2
          WHERE r2.full_name IS NOT DISTINCT FROM s.full_name AND r2.subject IS NOT DISTINCT FROM s.subject
            AND r2.center IS NOT DISTINCT FROM s.center AND r2.pos > s.start_pos AND r2.lvs > s.lvs
          ORDER BY r2.pos LIMIT 1)
         - (SELECT year(progress_date) * 12 + month(progress_date) FROM r r3
            WHERE r3.full_name IS NOT DISTINCT FROM s.full_name AND r3.subject IS NOT DISTINCT FROM s.subject
              AND r3.center IS NOT DISTINCT FROM s.center AND r3.pos = s.start_pos) AS months
  FROM s)
SELECT subject, lvs, count(*) AS series, avg(months) AS avg_months, max(months) AS max_months
FROM a WHERE months IS NOT NULL GROUP BY subject, lvs
"""
