"""What actors do: activity, sessions, sign-up funnels and cohorts, from raw events.

One actor may hold a large share of all rows. Rows are therefore counted into days, weeks or stretches of
time before anything is ordered per actor, so that what one actor's window holds is bounded by the
calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.ordering import values_at_ranks
from eventyard.session import written

MICROS = 1_000_000


def active_actors(raw: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct actors per day, and in the 7 and 30 days ending with it, for every day of the range.

    An active day makes its actor count from that day until the span has passed or the actor is active
    again. Each stretch adds one where it starts and takes one off where it ends, so no row is repeated for
    the days of a span. Returns day, daily, weekly, monthly and stickiness (daily / monthly, 0 without any).
    """
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    reach = first - dt.timedelta(days=29)
    day = F.col("day") if "day" in raw.columns else F.to_date("timestamp")
    days = raw.select("actor_id", day.alias("day")).where(F.col("day").between(F.lit(str(reach)), F.lit(str(last)))).distinct()
    days = days.withColumn("next", F.lead("day").over(Window.partitionBy("actor_id").orderBy("day")))
    spans = {"daily": 1, "weekly": 7, "monthly": 30}
    ends = {name: F.least(F.date_add("day", span), F.coalesce("next", F.date_add("day", span))) for name, span in spans.items()}
    changes = days.select(
        F.explode(
            F.array(
                F.struct(F.col("day").alias("at"), *[F.lit(1).alias(name) for name in spans]),
                *[
                    F.struct(end.alias("at"), *[F.lit(-1 if other == name else 0).alias(other) for other in spans])
                    for name, end in ends.items()
                ],
            )
        ).alias("c")
    ).select("c.*")
    # One row per day of the range and of the 29 days before it, so a plain window orders them.
    per_day = changes.groupBy("at").agg(*[F.sum(name).alias(name) for name in spans])
    calendar = raw.sparkSession.range((last - reach).days + 1).select(F.date_add(F.lit(str(reach)).cast("date"), F.col("id").cast("int")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(per_day, F.col("day") == F.col("at"), "left")
        .select("day", *[F.coalesce(F.sum(name).over(running), F.lit(0)).cast("long").alias(name) for name in spans])
        .where(F.col("day") >= F.lit(str(first)))
        .withColumn("stickiness", F.when(F.col("monthly") > 0, F.col("daily") / F.col("monthly")).otherwise(F.lit(0.0)))
    )


ACTIVE_ACTORS_SQL = """
WITH e AS (SELECT DISTINCT actor_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM events_raw),
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) g(x)),
c AS (SELECT day, count(DISTINCT actor_id) FILTER (WHERE d = day) AS daily,
             count(DISTINCT actor_id) FILTER (WHERE d > day - 7) AS weekly, count(DISTINCT actor_id) AS monthly
      FROM days LEFT JOIN e ON d <= day AND d > day - 30 GROUP BY day)
SELECT day, daily, weekly, monthly, CASE WHEN monthly = 0 THEN 0.0 ELSE daily / monthly END AS stickiness FROM c
"""


def actor_sessions(raw: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each actor's sessions: rows no more than ``gap_minutes`` apart, in order of (timestamp, id).

    Rows of one stretch of ``gap_minutes`` always share a session, so they are summed up per actor and
    stretch first, and only these sums are put in order. Rows that share a message id count as one event of
    the session. Returns actor_id, started_at, ended_at, events, event_types, entry_type and exit_type.
    """
    gap = gap_minutes * 60 * MICROS
    micros = F.unix_micros("timestamp")
    rows = raw.select(
        "actor_id", "event_type", "message_id", "timestamp", "id", (micros - F.pmod(micros, F.lit(gap))).alias("stretch")
    )
    place = F.struct("timestamp", "id", "event_type")
    stretches = rows.groupBy("actor_id", "stretch").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("rows")
    )
    in_order = Window.partitionBy("actor_id").orderBy("stretch")
    quiet = F.unix_micros("first.timestamp") - F.unix_micros(F.lag("last.timestamp").over(in_order))
    stretches = written(
        stretches.withColumn("opens", F.coalesce(quiet > gap, F.lit(True))).withColumn(
            "session", F.last(F.when(F.col("opens"), F.col("stretch")), ignorenulls=True).over(in_order)
        )
    )
    member = stretches.select("actor_id", "stretch", "session")
    session = ["actor_id", "session"]
    types = (
        rows.select("actor_id", "stretch", "event_type").distinct().join(member, ["actor_id", "stretch"])
        .select(*session, "event_type").distinct()
        .groupBy(*session).agg(F.count(F.lit(1)).alias("event_types"))
    )
    # Rows of messages stored more than once: all but one of each message and session are left out.
    copies = rows.where(F.col("message_id").isNotNull()).groupBy("actor_id", "message_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    copies = copies.withColumn("all", F.sum("n").over(Window.partitionBy("actor_id", "message_id"))).where(F.col("all") > 1)
    extra = (
        copies.join(member, ["actor_id", "stretch"])
        .groupBy(*session, "message_id").agg((F.sum("n") - 1).alias("extra"))
        .groupBy(*session).agg(F.sum("extra").alias("extra"))
    )
    found = stretches.groupBy(*session).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
    return found.join(types, session).join(extra, session, "left").select(
        "actor_id",
        F.col("first.timestamp").alias("started_at"),
        F.col("last.timestamp").alias("ended_at"),
        (F.col("rows") - F.coalesce("extra", F.lit(0))).alias("events"),
        "event_types",
        F.col("first.event_type").alias("entry_type"),
        F.col("last.event_type").alias("exit_type"),
    )


ACTOR_SESSIONS_SQL = """
WITH o AS (SELECT *, epoch_us("timestamp") AS us, row_number() OVER w AS n,
                  epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w AS quiet
           FROM events_raw WINDOW w AS (PARTITION BY actor_id ORDER BY "timestamp", id)),
s AS (SELECT *, sum(CASE WHEN quiet IS NULL OR quiet > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY actor_id ORDER BY n) AS session FROM o)
SELECT actor_id, timezone('UTC', min("timestamp")) AS started_at, timezone('UTC', max("timestamp")) AS ended_at,
       count(DISTINCT message_id) + count(*) FILTER (WHERE message_id IS NULL) AS events,
       count(DISTINCT event_type) AS event_types, arg_min(event_type, n) AS entry_type, arg_max(event_type, n) AS exit_type
FROM s GROUP BY actor_id, session
"""


def _earliest_from(events: DataFrame, actors: DataFrame, since: str, out: str) -> DataFrame:
    """Add ``out``: each actor's earliest of ``events`` at or after its time in the column ``since``."""
    hour = lambda time: F.date_trunc("hour", time).alias("hour")
    starts = actors.where(F.col(since).isNotNull()).select("actor_id", since, hour(since))
    # Of later hours the first event is enough; only those of the starting hour are compared one by one.
    hourly = events.groupBy("actor_id", hour("timestamp")).agg(F.min("timestamp").alias("timestamp"))
    later = hourly.join(starts.withColumnRenamed("hour", "start"), "actor_id").where("hour > start")
    within = events.withColumn("hour", hour("timestamp")).join(starts, ["actor_id", "hour"]).where(F.col("timestamp") >= F.col(since))
    found = later.select("actor_id", "timestamp").unionByName(within.select("actor_id", "timestamp"))
    return actors.join(found.groupBy("actor_id").agg(F.min("timestamp").alias(out)), "actor_id", "left")


def signup_funnel(raw: DataFrame, window_days: int = 14) -> DataFrame:
    """Actors from their first page view to a signup to a payment, per source of that first view.

    A signup is the first at or after the view, a payment the first at or after that signup; both count
    only within ``window_days`` of the view. Returns source, visited, signed_up, paid, signup_share and
    median_days_to_pay (exact, null if nobody paid).
    """
    of_type = lambda name: raw.where(F.col("event_type") == name).select("actor_id", "timestamp")
    views = raw.where(F.col("event_type") == "page_viewed")
    actors = (
        views.groupBy("actor_id").agg(F.min(F.struct("timestamp", "id", "source")).alias("v"))
        .select("actor_id", F.col("v.source").alias("source"), F.col("v.timestamp").alias("visit"))
    )
    actors = _earliest_from(of_type("user_signup"), actors, "visit", "signup")
    actors = _earliest_from(of_type("payment_completed"), actors, "signup", "payment")
    since_visit = lambda c: F.unix_micros(c) - F.unix_micros("visit")
    limit = window_days * 86400 * MICROS
    actors = written(
        actors.select(
            "source",
            (since_visit("signup") <= limit).alias("signed"),
            F.when(since_visit("payment") <= limit, since_visit("payment")).alias("to_pay"),
        )
    )
    middle = values_at_ranks(actors, ["source"], "to_pay", {"lower": "(n + 1) div 2", "upper": "n div 2 + 1"})
    return (
        actors.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("visited"),
            F.count(F.when(F.col("signed"), 1)).alias("signed_up"),
            F.count("to_pay").alias("paid"),
        )
        .join(middle, "source", "left")
        .select(
            "source",
            "visited",
            "signed_up",
            "paid",
            (F.col("signed_up") / F.col("visited")).alias("signup_share"),
            ((F.col("lower") + F.col("upper")) / 2 / (86400 * MICROS)).alias("median_days_to_pay"),
        )
    )


SIGNUP_FUNNEL_SQL = """
WITH v AS (SELECT actor_id, min("timestamp") AS visit, arg_min(source, ("timestamp", id)) AS source
           FROM events_raw WHERE event_type = 'page_viewed' GROUP BY actor_id),
s AS (SELECT v.actor_id, min(e."timestamp") AS signup FROM v JOIN events_raw e USING (actor_id)
      WHERE e.event_type = 'user_signup' AND e."timestamp" >= visit GROUP BY ALL),
p AS (SELECT s.actor_id, min(e."timestamp") AS payment FROM s JOIN events_raw e USING (actor_id)
      WHERE e.event_type = 'payment_completed' AND e."timestamp" >= signup GROUP BY ALL),
a AS (SELECT v.source, epoch_us(signup) - epoch_us(visit) <= 14 * 86400000000 AS signed,
             CASE WHEN epoch_us(payment) - epoch_us(visit) <= 14 * 86400000000
                  THEN (epoch_us(payment) - epoch_us(visit)) / 86400e6 END AS days
      FROM v LEFT JOIN s USING (actor_id) LEFT JOIN p USING (actor_id))
SELECT source, count(*) AS visited, count(*) FILTER (WHERE signed) AS signed_up, count(days) AS paid,
       count(*) FILTER (WHERE signed) / count(*) AS signup_share, CAST(median(days) AS DOUBLE) AS median_days_to_pay
FROM a GROUP BY source
"""


def signup_cohorts(raw: DataFrame, since: str, until: str) -> DataFrame:
    """Weekly retention from ``since`` to before ``until`` (both Mondays): for each week with signups and
    every week from it on, how many of its actors were active at or after their signup.

    Rows are first reduced to one per actor and week, with the week's last time. Returns cohort_week, week_no,
    cohort_size, active and share.
    """
    at = F.col("timestamp")
    weeks = (
        raw.where((at >= F.lit(since).cast("timestamp")) & (at < F.lit(until).cast("timestamp")))
        .groupBy("actor_id", F.to_date(F.date_trunc("week", at)).alias("week"))
        .agg(F.max(at).alias("last"), F.min(F.when(F.col("event_type") == "user_signup", at)).alias("signup"))
    )
    signup = F.min("signup").over(Window.partitionBy("actor_id"))
    active = weeks.withColumn("signup", signup).where(F.col("last") >= F.col("signup")).groupBy(
        F.to_date(F.date_trunc("week", "signup")).alias("cohort_week"), "week"
    ).agg(F.count(F.lit(1)).alias("active"))
    # In its own week every actor of a cohort is active, by its signup.
    size = active.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("active").alias("cohort_size"))
    last_week = F.date_sub(F.lit(until).cast("date"), 7)
    grid = size.withColumn("week", F.explode(F.sequence("cohort_week", last_week, F.expr("INTERVAL 7 DAYS"))))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("share"),
    )


SIGNUP_COHORTS_SQL = """
WITH e AS (SELECT actor_id, event_type, timezone('UTC', "timestamp") AS t FROM events_raw
           WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
s AS (SELECT actor_id, min(t) AS signup, CAST(date_trunc('week', min(t)) AS DATE) AS cohort_week
      FROM e WHERE event_type = 'user_signup' GROUP BY ALL),
c AS (SELECT cohort_week, count(*) AS cohort_size FROM s GROUP BY ALL),
g AS (SELECT cohort_week, cohort_size, CAST(w AS DATE) AS week FROM c,
      generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-25', INTERVAL 7 DAY) x(w) WHERE w >= cohort_week),
a AS (SELECT cohort_week, CAST(date_trunc('week', t) AS DATE) AS week, count(DISTINCT actor_id) AS active
      FROM s JOIN e USING (actor_id) WHERE t >= signup GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS week_no, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS share
FROM g LEFT JOIN a USING (cohort_week, week)
"""
