"""Listening activity: charts, profiles, calendars, cohorts and trends.

Every aggregate is pre-reduced where it can be: counts per listener or per
track are computed first with partial (map-side) aggregation, and joins and
rankings run over those much smaller tables. Rankings per group use
:func:`cadence.operators.ranking.top_k_per_group` with a salt, so a listener
or an artist with a large share of the log is ranked across many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.config import use_utc
from cadence.operators import ingest as ing
from cadence.operators.ranking import rank_top, top_k_per_group
from cadence.plans.log_sql import LISTENING_PLAYS_CTE, LOG_FIELDS_CTE, SESSION_PLAYS_CTE
from cadence.sources import tables

TOP_N = 100


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.play_lines(spark, tables_dir)


def _session_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.session_plays(_lines(spark, tables_dir))


# ---- calendars ---------------------------------------------------------------


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, distinct listeners and distinct tracks per UTC date."""
    p = _session_plays(spark, tables_dir).withColumn("play_date", F.to_date("ts"))
    return p.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("track_id").alias("tracks"),
    )


DAILY_ACTIVITY_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """
SELECT CAST(ts AS DATE) AS play_date, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM session_plays GROUP BY 1"""
)


def hourly_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per (weekday 1=Monday..7=Sunday, UTC hour)."""
    p = _session_plays(spark, tables_dir)
    p = p.select(
        (F.weekday("ts") + 1).cast("int").alias("weekday"),
        F.hour("ts").cast("int").alias("hour"),
        "user_id",
    )
    return p.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


HOURLY_WEEKDAY_PROFILE_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM session_plays GROUP BY 1, 2"""
)


def _month(col: str = "ts"):
    return F.date_format(F.col(col), "yyyy-MM")


def monthly_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: active listeners, listeners first seen that month, plays."""
    p = _session_plays(spark, tables_dir)
    per_user_month = p.groupBy("user_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("_plays")
    )
    first = per_user_month.groupBy("user_id").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_listeners"))
    active = per_user_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("_plays").cast("long").alias("plays")
    )
    return active.join(new, "month", "left").select(
        "month",
        "active",
        F.coalesce("new_listeners", F.lit(0)).cast("long").alias("new_listeners"),
        "plays",
    )


MONTHLY_ACTIVE_LISTENERS_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """,
m AS (SELECT user_id, strftime(ts, '%Y-%m') AS month FROM session_plays),
f AS (SELECT user_id, min(month) AS month FROM m GROUP BY user_id),
n AS (SELECT month, count(*) AS new_listeners FROM f GROUP BY month),
a AS (SELECT month, count(DISTINCT user_id) AS active, count(*) AS plays FROM m GROUP BY month)
SELECT a.month, a.active, CAST(coalesce(n.new_listeners, 0) AS BIGINT) AS new_listeners, a.plays
FROM a LEFT JOIN n USING (month)"""
)


def listener_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of listeners first seen in a month, how many play in each later month."""
    p = _session_plays(spark, tables_dir)
    month_index = (F.year("ts") * 12 + F.month("ts") - 1).alias("_m")
    active = p.select("user_id", month_index).distinct()
    cohort = active.groupBy("user_id").agg(F.min("_m").alias("_c"))
    sizes = cohort.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "user_id")
    counts = joined.groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    label = F.format_string(
        "%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int")
    )
    return counts.join(sizes, "_c").select(
        label.alias("cohort"), "months_since", "active", "cohort_size"
    )


LISTENER_RETENTION_COHORTS_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """,
a AS (SELECT DISTINCT user_id, year(ts) * 12 + month(ts) - 1 AS m FROM session_plays),
c AS (SELECT user_id, min(m) AS c FROM a GROUP BY user_id),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c)
SELECT printf('%04d-%02d', CAST(floor(c.c / 12) AS INTEGER), CAST(c.c % 12 + 1 AS INTEGER)) AS cohort,
       CAST(a.m - c.c AS INTEGER) AS months_since, count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN s ON s.c = c.c
GROUP BY c.c, a.m - c.c"""
)


def trending_tracks_weekly(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per week (Monday start), the ``n`` tracks whose plays grew most."""
    p = _session_plays(spark, tables_dir)
    weekly = p.groupBy(F.to_date(F.date_trunc("week", "ts")).alias("week_start"), "track_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        "track_id",
        F.col("plays").alias("previous"),
    )
    g = weekly.join(prev, ["week_start", "track_id"], "left").select(
        "week_start",
        "track_id",
        "plays",
        F.coalesce("previous", F.lit(0)).cast("long").alias("previous"),
    )
    g = g.withColumn("growth", F.col("plays") - F.col("previous"))
    order = [F.col("growth").desc(), F.col("plays").desc(), F.col("track_id")]
    ranked = top_k_per_group(g, ["week_start"], order, n, salt_cols=["track_id"])
    return ranked.select("week_start", "rank", "track_id", "plays", "previous", "growth")


TRENDING_TRACKS_WEEKLY_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """,
w AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, track_id, count(*) AS plays
      FROM session_plays GROUP BY 1, 2),
g AS (SELECT w.week_start, w.track_id, w.plays, CAST(coalesce(p.plays, 0) AS BIGINT) AS previous,
             w.plays - coalesce(p.plays, 0) AS growth
      FROM w LEFT JOIN w p ON p.track_id = w.track_id AND p.week_start + 7 = w.week_start)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, plays DESC, track_id) AS BIGINT) AS rank,
       track_id, plays, previous, growth
FROM g QUALIFY rank <= 20"""
)


# ---- charts -------------------------------------------------------------------


def weekly_chart_history(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Each week's ``n`` most played tracks, with last week's rank, best rank and weeks on the chart.

    Only chart entries are followed over time, at most one a week for each track.
    """
    p = _session_plays(spark, tables_dir)
    weekly = p.groupBy(F.to_date(F.date_trunc("week", "ts")).alias("week_start"), "track_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    order = [F.col("plays").desc(), F.col("track_id")]
    chart = top_k_per_group(weekly, ["week_start"], order, n, salt_cols=["track_id"])
    track = Window.partitionBy("track_id").orderBy("week_start")
    so_far = track.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(track) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start",
        "rank",
        "track_id",
        "plays",
        F.when(week_before, F.lag("rank").over(track)).alias("last_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


WEEKLY_CHART_HISTORY_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """,
w AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, track_id, count(*) AS plays
      FROM session_plays GROUP BY 1, 2),
c AS (SELECT week_start, track_id, plays,
             row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id) AS rank
      FROM w QUALIFY rank <= 100)
SELECT week_start, rank, track_id, plays,
       (SELECT b.rank FROM c b WHERE b.track_id = c.track_id AND b.week_start + 7 = c.week_start) AS last_rank,
       (SELECT min(b.rank) FROM c b WHERE b.track_id = c.track_id AND b.week_start <= c.week_start) AS peak_rank,
       (SELECT count(*) FROM c b WHERE b.track_id = c.track_id AND b.week_start <= c.week_start) AS weeks_on_chart
FROM c"""
)


def longest_run(days: Column) -> Column:
    """The largest number of consecutive days in an array of distinct day numbers."""
    start = F.struct(F.lit(None).cast("int").alias("day"), F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("best"))

    def step(so_far: Column, day: Column) -> Column:
        run = F.when(day == so_far["day"] + 1, so_far["run"] + 1).otherwise(1)
        return F.struct(day.alias("day"), run.alias("run"), F.greatest(so_far["best"], run).alias("best"))

    return F.aggregate(F.sort_array(days), start, step, lambda end: end["best"])


def listener_year_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's year: plays, active days, longest daily streak, new tracks, favourite track and artist.

    The log is read once and reduced to plays per listener, year and day, track or
    artist. A year has at most 366 days, so a streak is found in one small array.
    """
    p = _session_plays(spark, tables_dir)
    facts = F.array(
        F.struct(F.lit("day").alias("kind"), F.unix_date(F.to_date("ts")).cast("string").alias("key")),
        F.struct(F.lit("track").alias("kind"), F.col("track_id").alias("key")),
        F.struct(F.lit("artist").alias("kind"), F.nullif("artist_id", F.lit("")).alias("key")),
    )
    counts = (
        p.select("user_id", F.year("ts").alias("year"), F.inline(facts))
        .where("key is not null")
        .groupBy("user_id", "year", "kind", "key")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    first_year = F.min("year").over(Window.partitionBy("user_id", "kind", "key"))
    counts = counts.withColumn("new", F.col("year") == first_year)
    is_day, is_track, is_artist = (F.col("kind") == kind for kind in ("day", "track", "artist"))
    favourite = F.struct((-F.col("plays")).alias("less"), "key")
    years = counts.groupBy("user_id", "year").agg(
        F.sum(F.when(is_day, F.col("plays"))).alias("plays"),
        F.collect_list(F.when(is_day, F.col("key").cast("int"))).alias("days"),
        F.count_if(is_track & F.col("new")).alias("new_tracks"),
        F.min(F.when(is_track, favourite)).alias("track"),
        F.min(F.when(is_artist, favourite)).alias("artist"),
    )
    return years.select(
        "user_id",
        "year",
        "plays",
        F.size("days").cast("long").alias("active_days"),
        longest_run(F.col("days")).alias("longest_streak"),
        "new_tracks",
        F.col("track.key").alias("top_track"),
        (-F.col("track.less")).alias("top_track_plays"),
        F.col("artist.key").alias("top_artist"),
        F.coalesce(-F.col("artist.less"), F.lit(0)).alias("top_artist_plays"),
    )


LISTENER_YEAR_REVIEW_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """,
p AS (SELECT user_id, CAST(year(ts) AS INTEGER) AS year, CAST(ts AS DATE) AS day, track_id, nullif(artist_id, '') AS artist_id
      FROM session_plays),
d AS (SELECT DISTINCT user_id, year, day FROM p),
runs AS (SELECT user_id, year, count(*) AS run
         FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY day) AS INTEGER) AS island FROM d)
         GROUP BY user_id, year, island),
streaks AS (SELECT user_id, year, max(run) AS longest_streak FROM runs GROUP BY ALL),
firsts AS (SELECT user_id, track_id, min(year) AS year FROM p GROUP BY 1, 2),
news AS (SELECT user_id, year, count(*) AS new_tracks FROM firsts GROUP BY 1, 2),
tracks AS (SELECT user_id, year, track_id AS top_track, count(*) AS top_track_plays FROM p GROUP BY 1, 2, 3
           QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, track_id) = 1),
artists AS (SELECT user_id, year, artist_id AS top_artist, count(*) AS top_artist_plays FROM p WHERE artist_id IS NOT NULL
            GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, artist_id) = 1),
years AS (SELECT user_id, year, count(*) AS plays, count(DISTINCT day) AS active_days FROM p GROUP BY 1, 2)
SELECT user_id, year, plays, active_days, longest_streak, coalesce(new_tracks, 0) AS new_tracks, top_track, top_track_plays,
       top_artist, coalesce(top_artist_plays, 0) AS top_artist_plays
FROM years JOIN streaks USING (user_id, year) JOIN tracks USING (user_id, year)
LEFT JOIN news USING (user_id, year) LEFT JOIN artists USING (user_id, year)"""
)


def artist_top_tracks(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each artist id's ``n`` most played tracks."""
    p = ing.plays_with(_lines(spark, tables_dir), 6, "artist_id", "track_id")
    counts = p.groupBy("artist_id", "track_id").agg(F.count(F.lit(1)).alias("play_count"))
    order = [F.col("play_count").desc(), F.col("track_id")]
    return top_k_per_group(counts, ["artist_id"], order, n, salt_cols=["track_id"]).select(
        "artist_id", "rank", "track_id", "play_count"
    )


ARTIST_TOP_TRACKS_SQL = (
    "WITH "
    + LOG_FIELDS_CTE
    + """,
c AS (SELECT artist_id, track_id, count(*) AS play_count FROM log_fields
      WHERE field_count >= 6 AND artist_id <> '' AND track_id <> '' GROUP BY 1, 2)
SELECT artist_id,
       CAST(row_number() OVER (PARTITION BY artist_id ORDER BY play_count DESC, track_id) AS BIGINT) AS rank,
       track_id, play_count
FROM c QUALIFY rank <= 5"""
)


def top_artists(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most played artist ids, with smallest name and distinct listeners."""
    p = ing.plays_with(_lines(spark, tables_dir), 6, "artist_id", "track_id")
    per_user = p.groupBy("artist_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("artist_name").alias("_name")
    )
    artists = per_user.groupBy("artist_id").agg(
        F.min("_name").alias("artist_name"),
        F.sum("_n").cast("long").alias("play_count"),
        F.count(F.when(F.col("user_id") != "", 1)).alias("listeners"),
    )
    return rank_top(artists, [F.col("play_count").desc(), F.col("artist_id")], n)


TOP_ARTISTS_SQL = (
    "WITH "
    + LOG_FIELDS_CTE
    + """,
a AS (SELECT artist_id, min(artist_name) AS artist_name, count(*) AS play_count,
             count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
      FROM log_fields WHERE field_count >= 6 AND artist_id <> '' AND track_id <> ''
      GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, artist_id) AS BIGINT) AS rank, *
FROM a QUALIFY rank <= 100"""
)


def top_tracks_per_user(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each listener's ``n`` most played tracks."""
    p = ing.listening_plays(_lines(spark, tables_dir))
    counts = p.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("play_count"))
    order = [F.col("play_count").desc(), F.col("track_id")]
    return top_k_per_group(counts, ["user_id"], order, n, salt_cols=["track_id"]).select(
        "user_id", "rank", "track_id", "play_count"
    )


TOP_TRACKS_PER_USER_SQL = (
    "WITH "
    + LISTENING_PLAYS_CTE
    + """,
c AS (SELECT user_id, track_id, count(*) AS play_count FROM listening_plays GROUP BY 1, 2)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, track_id) AS BIGINT) AS rank,
       track_id, play_count
FROM c QUALIFY rank <= 10"""
)


def top_listeners(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` heaviest listeners with their share of all listening plays."""
    p = ing.listening_plays(_lines(spark, tables_dir))
    per_user = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    total = per_user.agg(F.sum("plays")).scalar()
    ranked = rank_top(per_user, [F.col("plays").desc(), F.col("user_id")], n)
    return ranked.select("rank", "user_id", "plays", (F.col("plays") / total).alias("share"))


TOP_LISTENERS_SQL = (
    "WITH "
    + LISTENING_PLAYS_CTE
    + """,
u AS (SELECT user_id, count(*) AS plays FROM listening_plays GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS BIGINT) AS rank, user_id, plays,
       plays / (SELECT sum(plays) FROM u) AS share
FROM u QUALIFY rank <= 100"""
)


def top_tracks_by_listeners(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` tracks with the most distinct listeners, then most plays."""
    p = ing.listening_plays(_lines(spark, tables_dir))
    pairs = p.groupBy("track_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_track = pairs.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("_n").cast("long").alias("play_count")
    )
    order = [F.col("listeners").desc(), F.col("play_count").desc(), F.col("track_id")]
    return rank_top(per_track, order, n)


TOP_TRACKS_BY_LISTENERS_SQL = (
    "WITH "
    + LISTENING_PLAYS_CTE
    + """,
t AS (SELECT track_id, count(DISTINCT user_id) AS listeners, count(*) AS play_count
      FROM listening_plays GROUP BY track_id)
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, play_count DESC, track_id) AS BIGINT) AS rank, *
FROM t QUALIFY rank <= 100"""
)


# ---- listener profiles -----------------------------------------------------------


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listener: plays, distinct tracks and artists, first/last play, days."""
    p = ing.with_event_time(ing.full_plays(_lines(spark, tables_dir)))
    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct(F.when(F.col("artist_id") != "", F.col("artist_id"))).alias(
            "distinct_artists"
        ),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
    )


USER_LISTENING_SUMMARY_SQL = (
    "WITH "
    + LOG_FIELDS_CTE
    + """
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       count(DISTINCT CASE WHEN artist_id <> '' THEN artist_id END) AS distinct_artists,
       min(ts) AS first_play, max(ts) AS last_play, count(DISTINCT CAST(ts AS DATE)) AS active_days
FROM log_fields WHERE field_count >= 6 AND user_id <> '' AND track_id <> ''
GROUP BY user_id"""
)

#: Reference time of the affinity decay.
AFFINITY_REFERENCE = "2023-01-01T00:00:00"
#: Half-life of a play's weight: 30 days.
AFFINITY_HALF_LIFE_SECONDS = 2_592_000


def listener_affinity_scores(
    spark: SparkSession,
    tables_dir: str,
    reference: str = AFFINITY_REFERENCE,
    half_life_seconds: int = AFFINITY_HALF_LIFE_SECONDS,
) -> DataFrame:
    """Per (listener, artist id): plays and a time-decayed affinity.

    Each play weighs ``2 ** (-(T - ts) / half_life)``.
    """
    t = int(dt.datetime.fromisoformat(reference).replace(tzinfo=dt.timezone.utc).timestamp())
    p = _session_plays(spark, tables_dir).where(F.col("artist_id") != "")
    age = (F.lit(t) - F.unix_seconds("ts")) / F.lit(float(half_life_seconds))
    return p.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.pow(F.lit(2.0), -age)).alias("affinity"),
    )


LISTENER_AFFINITY_SCORES_SQL = (
    "WITH "
    + SESSION_PLAYS_CTE
    + """
SELECT user_id, artist_id, count(*) AS plays,
       sum(pow(2.0, -(epoch(TIMESTAMP '2023-01-01 00:00:00') - epoch(ts)) / 2592000.0)) AS affinity
FROM session_plays WHERE artist_id <> '' GROUP BY 1, 2"""
)
