"""Overviews for people outside the data team: head office, parents, and readers of published counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rostermill.operators.common import bounded_broadcast, materialize, split_lag
from rostermill.operators.loading import link_student_id
from rostermill.operators.progress import build_progress, with_center
from rostermill.operators.trends import SERIES
from rostermill.sources.report_lines import FILE_KEY, file_facts, lines_of


def region_report(progress: DataFrame, centers: DataFrame, month: str = "2025-12-01") -> DataFrame:
    """One month by region, centre and subject, with a row for every subtotal (``scope`` tells which).

    Students are counted once in each row, so subtotals need not add up. ``rose`` and ``fell`` compare a row with the
    one before it in its series. ``silent`` counts the open centres without a row, for all and for each region; regions
    without any row are listed too. Of folders that share a centre's label, the first gives its region and status.
    """
    day = F.lit(month).cast("date")
    labels = centers.groupBy("center").agg(F.min_by(F.struct("region", "status", "opened_on"), "folder").alias("c")).select("center", "c.*")
    rows = progress.where(F.col("progress_date") <= day).select(*SERIES, "email", "progress_date", "lvs")
    rows = split_lag(rows, SERIES, [F.col("progress_date").asc(), F.col("email").asc_nulls_first()], F.col("lvs"), "prev_lvs")
    rows = rows.where(F.col("progress_date") == day).join(bounded_broadcast(labels.select("center", "region")), "center", "left")
    levels = ["region", "center", "subject"]
    # The grouping id has one bit for each column that a row sums over.
    scope = F.element_at(F.create_map(*[F.lit(x) for x in (7, "all", 3, "region", 1, "center", 0, "subject")]), F.grouping_id().cast("int"))
    sums = rows.groupingSets([[], levels[:1], levels[:2], levels], *levels).agg(
        scope.alias("scope"), F.count_distinct(F.struct("full_name", "email")).alias("students"), F.avg("lvs").alias("avg_lvs"),
        F.count_if(F.col("lvs") > F.col("prev_lvs")).alias("rose"), F.count_if(F.col("lvs") < F.col("prev_lvs")).alias("fell"), F.lit(0).alias("silent"))
    seen = rows.select("center", F.lit(True).alias("seen")).distinct()
    quiet = labels.join(seen, "center", "left").select(
        "region", F.coalesce((F.col("status") == "open") & (F.col("opened_on") <= day) & F.col("seen").isNull(), F.lit(False)).cast("int").alias("silent"))
    quiet = quiet.unionByName(centers.select("region", F.lit(0).alias("silent")))
    count = F.coalesce(F.sum("silent"), F.lit(0)).alias("silent")
    empty = quiet.agg(count).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("region"), "silent").unionByName(
        quiet.groupBy("region").agg(count).select(F.lit("region").alias("scope"), "region", "silent"))
    both = sums.unionByName(empty, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return both.groupBy("scope", *levels).agg(
        total("students"), F.max("avg_lvs").alias("avg_lvs"), total("rose"), total("fell"),
        F.when(F.col("scope").isin("all", "region"), F.sum("silent")).alias("silent"))


def report_cards(progress: DataFrame, students: DataFrame) -> DataFrame:
    """A card for each series that reaches the table's latest month: rank, gain over a year, and standing among peers.

    Peers are the other cards of the same subject and year of birth, at all centres. ``standing`` is the share of them
    with a lower rank, equal ranks counting half; it is null without peers. A missing rank counts as the lowest.
    """
    latest = F.broadcast(progress.agg(F.max("progress_date").alias("latest")))
    order = F.struct("progress_date", "email")
    earlier = F.when(F.col("progress_date") <= F.add_months("latest", -12), order)
    cards = (progress.join(latest, F.lit(True)).groupBy(*SERIES, "latest")
             .agg(F.max_by(F.struct("email", "lvs", "student_id", "progress_date"), order).alias("r"), F.max_by("lvs", earlier).alias("year_ago"))
             .where("r.progress_date = latest")
             .select(*SERIES, "r.email", "r.lvs", "r.student_id", "year_ago"))
    births = students.groupBy("student_id").agg(F.year(F.min("dob")).alias("birth_year"))
    cards = link_student_id(cards, students).join(births, "student_id", "left")
    # At most one row for each subject, year of birth and rank.
    ranks = cards.where("birth_year is not null").groupBy("subject", "birth_year", "lvs").agg(F.count("*").alias("equal"))
    peers = Window.partitionBy("subject", "birth_year")
    ranks = ranks.select(F.struct("subject", "birth_year", "lvs").alias("place"), "equal", (F.sum("equal").over(peers) - 1).alias("others"),
                         (F.sum("equal").over(peers.orderBy("lvs")) - F.col("equal")).alias("lower"))
    cards = cards.withColumn("place", F.struct("subject", "birth_year", "lvs")).join(bounded_broadcast(ranks), "place", "left")
    return cards.select("full_name", "subject", "center", "email", "lvs", "year_ago", (F.col("lvs") - F.col("year_ago")).alias("gain"), "birth_year",
                        F.coalesce("others", F.lit(0)).alias("peers"),
                        F.try_divide(F.col("lower") + (F.col("equal") - 1) / 2, F.col("others")).alias("standing"))


def restated_months(lines: DataFrame, centers: DataFrame, ladder: DataFrame) -> DataFrame:
    """Centres and months whose row or student counts differ from those published.

    A month is published at midnight UTC on the first day of the second month after it, from the copies of reports
    that had landed by then. Only centres and months with a later landing are built again.
    """
    # Written once, so that the month of a file isn't worked out again in each later step.
    facts = materialize(with_center(file_facts(lines), centers).select(*FILE_KEY, "center", "report_month", "last_landed"))
    published = F.unix_date(F.add_months("report_month", 2)) * 86400
    late = facts.where(F.col("last_landed").cast("double") >= published).select("center", "report_month").distinct()
    files = facts.join(late, ["center", "report_month"], "left_semi").select(*FILE_KEY, published.alias("published"))
    now = lines_of(lines, files)
    then = now.join(bounded_broadcast(files), FILE_KEY).where(F.col("landed_at").cast("double") < F.col("published")).select(*now.columns)
    sides = [build_progress(part, centers, ladder).select("center", "progress_date", "full_name", "email", F.lit(k).alias("now"))
             for k, part in enumerate((then, now))]
    people = sides[0].unionByName(sides[1]).groupBy("center", "progress_date", "full_name", "email").agg(
        F.count_if(F.col("now") == 0).alias("p"), F.count_if(F.col("now") == 1).alias("c"))
    counts = people.groupBy("center", "progress_date").agg(
        F.sum("p").alias("published_rows"), F.sum("c").alias("current_rows"),
        F.count_if(F.col("p") > 0).alias("published_students"), F.count_if(F.col("c") > 0).alias("current_students"))
    return counts.where("published_rows != current_rows or published_students != current_students")


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests as an independent check.
REGION_REPORT_SQL = """
WITH c AS (SELECT center, arg_min(region, folder) AS region, arg_min(status, folder) AS status, arg_min(opened_on, folder) AS opened_on
           FROM centers GROUP BY center),
r AS (SELECT p.*, c.region FROM (
        SELECT *, lag(lvs) OVER (PARTITION BY full_name, subject, center ORDER BY progress_date, email NULLS FIRST) AS prev
        FROM progress_store) p LEFT JOIN c USING (center) WHERE progress_date = DATE '2025-12-01'),
q AS (SELECT * FROM c WHERE status = 'open' AND opened_on <= DATE '2025-12-01' AND center NOT IN (SELECT center FROM r)),
g AS (SELECT DISTINCT region FROM (SELECT region FROM centers UNION ALL SELECT region FROM r))
SELECT 'all' AS scope, NULL AS region, NULL AS center, NULL AS subject, count(DISTINCT (full_name, email)) AS students, avg(lvs) AS avg_lvs,
       count(*) FILTER (lvs > prev) AS rose, count(*) FILTER (lvs < prev) AS fell, (SELECT count(*) FROM q) AS silent FROM r
UNION ALL
SELECT 'region', g.region, NULL, NULL, count(DISTINCT (full_name, email)) FILTER (r.center IS NOT NULL), avg(lvs), count(*) FILTER (lvs > prev),
       count(*) FILTER (lvs < prev), (SELECT count(*) FROM q WHERE q.region IS NOT DISTINCT FROM g.region)
FROM g LEFT JOIN r ON r.region IS NOT DISTINCT FROM g.region GROUP BY g.region
UNION ALL
SELECT 'center', region, center, NULL, count(DISTINCT (full_name, email)), avg(lvs), count(*) FILTER (lvs > prev), count(*) FILTER (lvs < prev), NULL
FROM r GROUP BY region, center
UNION ALL
SELECT 'subject', region, center, subject, count(DISTINCT (full_name, email)), avg(lvs), count(*) FILTER (lvs > prev), count(*) FILTER (lvs < prev), NULL
FROM r GROUP BY region, center, subject
"""

REPORT_CARDS_SQL = """
WITH m AS (SELECT max(progress_date) AS latest FROM progress_store),
o AS (SELECT *, row_number() OVER (PARTITION BY full_name, subject, center ORDER BY progress_date DESC, email DESC NULLS LAST) AS back
      FROM progress_store),
cards AS (
  SELECT o.full_name, o.subject, o.center, o.email, o.lvs,
         (SELECT y.lvs FROM o y, m WHERE y.full_name IS NOT DISTINCT FROM o.full_name AND y.subject IS NOT DISTINCT FROM o.subject
            AND y.center IS NOT DISTINCT FROM o.center AND y.progress_date <= m.latest - INTERVAL 12 MONTH ORDER BY y.back LIMIT 1) AS year_ago,
         coalesce(o.student_id, (SELECT min(s.student_id) FROM student_store s WHERE s.full_name IS NOT DISTINCT FROM o.full_name
                                   AND s.email IS NOT DISTINCT FROM o.email)) AS sid
  FROM o, m WHERE o.back = 1 AND o.progress_date = m.latest),
b AS (SELECT cards.*, year(s.dob) AS birth_year FROM cards LEFT JOIN student_store s ON s.student_id = cards.sid)
SELECT full_name, subject, center, email, lvs, year_ago, lvs - year_ago AS gain, birth_year,
       (SELECT count(*) FROM b x WHERE x.subject = b.subject AND x.birth_year = b.birth_year) - (birth_year IS NOT NULL)::INT AS peers,
       CASE WHEN birth_year IS NOT NULL THEN
       ((SELECT count(*) FROM b x WHERE x.subject = b.subject AND x.birth_year = b.birth_year AND x.lvs < b.lvs)
        + ((SELECT count(*) FROM b x WHERE x.subject = b.subject AND x.birth_year = b.birth_year AND x.lvs = b.lvs) - 1) / 2)
       / nullif((SELECT count(*) FROM b x WHERE x.subject = b.subject AND x.birth_year = b.birth_year) - 1, 0) END AS standing
FROM b
"""
