"""Scores and rankings over the stored ``rsvps`` table (backfills of the stream).

Accepted rows are answers exactly ``yes`` with a known ``mtime``; repeated
rows count again.  Unless a job says otherwise the key is ``event.event_id``
(a null event or id forms one null key), the batch is ``floor(mtime / 10 s)``
and the score halves every ten seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.defaults import ALPHA, PERIOD_MS
from trendwave.functions.scalars import batch_of, is_accepted
from trendwave.operators import approx, reports, rsvp_state, scoring, trending
from trendwave.operators.backtest import backtest_periods
from trendwave.operators.prepare import project_rsvps, scoring_input
from trendwave.sources.tables import read_table

HOUR_MS = 3_600_000


def _rsvps(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "rsvps")


def _event_rows(spark: SparkSession, table_dir: str, period_ms: int = PERIOD_MS) -> DataFrame:
    return scoring.with_batch(scoring_input(_rsvps(spark, table_dir)), "mtime", period_ms)


def _event_summary(spark: SparkSession, table_dir: str, period_ms: int = PERIOD_MS,
                   mode: str = "all") -> DataFrame:
    return scoring.batch_summary(_event_rows(spark, table_dir, period_ms), mode=mode)


# ---------------------------------------------------------------- projections

def project_yes_rsvps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted RSVPs as the flat scoring input (repeated rows stay)."""
    return scoring_input(_rsvps(spark, table_dir))


def rsvp_topic_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every RSVP's topic-name list, order and nulls kept."""
    rsvps = _rsvps(spark, table_dir)
    return project_rsvps(rsvps).select("rsvp_id", "mtime", "topic_name")


# ----------------------------------------------------------- batches and steps

def event_batch_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per event and batch: row count, latest mtime and the first row's topics."""
    return _event_summary(spark, table_dir)


def event_running_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Undecayed lifetime count of accepted RSVPs per event after every batch."""
    return scoring.running_counts(scoring.batch_summary(_event_rows(spark, table_dir), topics=None))


def event_decay_steps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per event and batch: whole periods since the previous batch and the decay."""
    return scoring.decay_steps(scoring.batch_summary(_event_rows(spark, table_dir), topics=None))


# -------------------------------------------------------------------- scores

def event_decayed_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final decayed score state of every event (closed form, no Python)."""
    return scoring.decayed_scores(_event_summary(spark, table_dir))


def event_score_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score state of every event after each of its batches."""
    return scoring.score_history(_event_summary(spark, table_dir))


def event_scores_first_row(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final score when each batch counts only its first row (one row per batch)."""
    return scoring.decayed_scores(_event_summary(spark, table_dir, mode="first"))


def event_scores_custom_decay(spark: SparkSession, table_dir: str,
                              period_ms: int = 60_000, alpha: float = 0.25) -> DataFrame:
    """Final score per event with a one-minute period and a weight of 0.25."""
    rows = _event_rows(spark, table_dir, period_ms)
    summary = scoring.batch_summary(rows, topics=None)
    return scoring.decayed_scores(summary, period_ms=period_ms, alpha=alpha)


def city_decayed_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final decayed score per group city, the city text compared exactly."""
    rows = _event_rows(spark, table_dir)
    summary = scoring.batch_summary(rows, key="group_city", topics=None)
    return scoring.decayed_scores(summary, key="group_city")


def group_decayed_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final decayed score per organising group, with its count of distinct events."""
    rsvps = _rsvps(spark, table_dir).where(is_accepted())
    rows = scoring.with_batch(rsvps.select(
        F.col("group.group_id").alias("group_id"), F.col("event.event_id").alias("event_id"),
        "mtime", "rsvp_id"))
    summary = scoring.batch_summary(rows, key="group_id", topics=None)
    scores = scoring.decayed_scores(summary, key="group_id")
    events = rows.groupBy("group_id").agg(F.countDistinct("event_id").alias("events"))
    # Both sides hold one row per group; the null-safe key keeps the null group.
    # Neither side has a proven size bound, so the join is a sort-merge join,
    # never a broadcast.
    joined = scores.join(events.hint("merge"), scores["group_id"].eqNullSafe(events["group_id"]), "left")
    return joined.select(scores["group_id"], "score", "last_mtime", "rsvp_count",
                         F.coalesce(events["events"], F.lit(0).cast("long")).alias("events"))


def _topic_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    names = F.array_distinct(F.filter("topic_name", lambda x: x.isNotNull()))
    rows = scoring_input(_rsvps(spark, table_dir)).select(F.explode(names).alias("topic"), "mtime", "rsvp_id")
    return scoring.with_batch(rows)


def topic_decayed_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Decayed score kept directly per topic: an RSVP counts once per distinct
    non-null topic name of its group."""
    summary = scoring.batch_summary(_topic_rows(spark, table_dir), key="topic", topics=None)
    return scoring.decayed_scores(summary, key="topic")


# ------------------------------------------------------------------- rankings

def trending_topics_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten topics of every hour with the highest score they reached in it.

    Scores run on from hour to hour; a batch belongs to the hour it starts in.
    """
    summary = scoring.batch_summary(_topic_rows(spark, table_dir), key="topic", topics=None)
    history = scoring.score_history(summary, key="topic")
    hour = batch_of(F.col("batch") * PERIOD_MS, HOUR_MS) * HOUR_MS
    counted = history.join(summary.select("topic", "batch", "n"), ["topic", "batch"])
    peaks = counted.groupBy(hour.alias("hour"), "topic").agg(F.max("score").alias("peak_score"), F.sum("n").alias("rsvps"))
    return trending.top_per_group(peaks, "hour", 10, "topic", "peak_score", keep=("rsvps",))


def decay_period_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well scores with a period of ten seconds, a minute, ten minutes and an hour
    foretell the ten events with the most yes answers in the next hour."""
    return backtest_periods(scoring_input(_rsvps(spark, table_dir)), (PERIOD_MS, 60_000, 600_000, HOUR_MS))


def event_scores_as_of(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every event's final score decayed to the latest ``last_mtime`` of all events."""
    return trending.scores_as_of(event_decayed_scores(spark, table_dir))


def topic_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Topic score: the sum of the as-of scores of the events carrying the topic."""
    final = event_decayed_scores(spark, table_dir)
    return trending.topic_scores(trending.scores_as_of(final, keep=("topics",)))


def top_trending_events(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` events with the highest final decayed score."""
    return trending.top_trending(event_decayed_scores(spark, table_dir), k)


def top_trending_topics(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` topics with the highest topic score."""
    return trending.top_trending(topic_scores(spark, table_dir), k, key="topic")


def top_trending_by_country(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best events (as-of score) within each group country.

    An event's country is the one on its latest accepted row.
    """
    scores = event_scores_as_of(spark, table_dir).where(F.col("event_id").isNotNull())
    rows = scoring_input(_rsvps(spark, table_dir)).where(F.col("event_id").isNotNull())
    country = rows.groupBy("event_id").agg(
        F.max(F.struct("mtime", "rsvp_id", "group_country")).getField("group_country")
        .alias("group_country"))
    # One row per event on both sides: a sort-merge join, never a broadcast.
    ranked = scores.join(country.hint("merge"), "event_id")
    return trending.top_per_group(ranked, "group_country", k)


# --------------------------------------------------------- DuckDB statements
# DuckDB statements over the ``rsvps`` table that state the same results with
# a recursive fold, independently of the closed form used above.

ACCEPTED_WHERE = "response = 'yes' AND mtime IS NOT NULL"
TOPIC_LIST = 'list_transform("group".group_topics, lambda x: x.topic_name)'


def _fold_sql(key_expr: str, key: str, period_ms: int = PERIOD_MS, alpha: float = ALPHA,
              with_topics: bool = True, final: bool = True, first_row: bool = False,
              accepted: str | None = None) -> str:
    """A recursive fold of the score over ``rsvps``, one step per key and batch.

    ``accepted`` replaces the accepted-rows query (it must give ``key``,
    ``mtime`` and ``rsvp_id``); ``first_row`` counts only each batch's first row.
    """
    keep = 1.0 - alpha
    topics_in = f", {TOPIC_LIST} AS topics" if with_topics else ""
    accepted = accepted or (f"SELECT {key_expr} AS {key}, mtime, rsvp_id{topics_in} "
                            f"FROM rsvps WHERE {ACCEPTED_WHERE}")
    topics_b = (", first(topics ORDER BY mtime, rsvp_id NULLS FIRST, topics NULLS FIRST) AS topics"
                if with_topics else "")
    topics_f = ", topics" if with_topics else ""
    topics_r = ", s.topics" if with_topics else ""
    n_expr, t_expr = ("1", "min(mtime)") if first_row else ("count(*)", "max(mtime)")
    qualify = f"QUALIFY i = max(i) OVER (PARTITION BY {key})" if final else ""
    batch_col = "" if final else ", batch"
    return f"""
WITH RECURSIVE accepted AS (
  {accepted}
), batches AS (
  SELECT {key}, mtime // {period_ms} AS batch, {n_expr} AS n, {t_expr} AS t{topics_b}
  FROM accepted GROUP BY ALL
), steps AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY batch) AS i FROM batches
), fold AS (
  SELECT {key}, i, batch{topics_f}, {alpha}::DOUBLE * n AS score, t AS last_mtime, n AS rsvp_count
  FROM steps WHERE i = 1
  UNION ALL
  SELECT s.{key}, s.i, s.batch{topics_r},
         f.score * pow({keep}::DOUBLE, (s.t - f.last_mtime) // {period_ms}) + {alpha}::DOUBLE * s.n,
         s.t, f.rsvp_count + s.n
  FROM fold f JOIN steps s ON s.{key} IS NOT DISTINCT FROM f.{key} AND s.i = f.i + 1
)
SELECT {key}{batch_col}{topics_f}, score, last_mtime, rsvp_count::BIGINT AS rsvp_count FROM fold
{qualify}
"""


EVENT_DECAYED_SCORES_SQL = _fold_sql("event.event_id", "event_id")
EVENT_SCORE_HISTORY_SQL = _fold_sql("event.event_id", "event_id", final=False)
EVENT_SCORES_FIRST_ROW_SQL = _fold_sql("event.event_id", "event_id", first_row=True)
EVENT_SCORES_CUSTOM_DECAY_SQL = _fold_sql("event.event_id", "event_id", 60_000, 0.25, with_topics=False)
CITY_DECAYED_SCORES_SQL = _fold_sql('"group".group_city', "group_city", with_topics=False)
TOPIC_DECAYED_SCORES_SQL = _fold_sql("", "topic", with_topics=False, accepted=f"""
  SELECT topic, mtime, rsvp_id FROM (
    SELECT unnest(list_distinct({TOPIC_LIST})) AS topic, mtime, rsvp_id
    FROM rsvps WHERE {ACCEPTED_WHERE})
  WHERE topic IS NOT NULL""")

GROUP_DECAYED_SCORES_SQL = f"""
WITH scores AS ({_fold_sql('"group".group_id', "group_id", with_topics=False)}),
events AS (
  SELECT "group".group_id AS group_id, count(DISTINCT event.event_id) AS events
  FROM rsvps WHERE {ACCEPTED_WHERE} GROUP BY ALL
)
SELECT s.group_id, s.score, s.last_mtime, s.rsvp_count, e.events::BIGINT AS events
FROM scores s JOIN events e ON s.group_id IS NOT DISTINCT FROM e.group_id
"""

EVENT_SCORES_AS_OF_SQL = f"""
WITH scores AS ({EVENT_DECAYED_SCORES_SQL}),
newest AS (SELECT max(last_mtime) AS as_of FROM scores)
SELECT event_id, score * pow(0.5::DOUBLE, (as_of - last_mtime) // 10000) AS score, last_mtime, as_of
FROM scores, newest
"""

TOPIC_SCORES_SQL = f"""
WITH scores AS ({EVENT_DECAYED_SCORES_SQL}),
newest AS (SELECT max(last_mtime) AS as_of FROM scores),
decayed AS (
  SELECT topics, score * pow(0.5::DOUBLE, (as_of - last_mtime) // 10000) AS score FROM scores, newest
)
SELECT topic, sum(score) AS score, count(*)::BIGINT AS events
FROM (SELECT unnest(list_distinct(topics)) AS topic, score FROM decayed)
WHERE topic IS NOT NULL GROUP BY topic
"""

TOP_TRENDING_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, event_id ASC NULLS LAST)::INTEGER AS rank, event_id, score
FROM ({EVENT_DECAYED_SCORES_SQL})
ORDER BY score DESC, event_id ASC NULLS LAST LIMIT 10
"""

TOP_TRENDING_TOPICS_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, topic ASC)::INTEGER AS rank, topic, score
FROM ({TOPIC_SCORES_SQL})
ORDER BY score DESC, topic ASC LIMIT 10
"""

TOP_TRENDING_BY_COUNTRY_SQL = f"""
WITH scored AS ({EVENT_SCORES_AS_OF_SQL}),
country AS (
  SELECT event.event_id AS event_id, "group".group_country AS group_country
  FROM rsvps WHERE {ACCEPTED_WHERE} AND event.event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event.event_id
                             ORDER BY mtime DESC, rsvp_id DESC NULLS LAST,
                                      "group".group_country DESC NULLS LAST) = 1
), ranked AS (
  SELECT c.group_country, s.event_id, s.score,
         row_number() OVER (PARTITION BY c.group_country
                            ORDER BY s.score DESC, s.event_id ASC) AS rank
  FROM scored s JOIN country c ON s.event_id = c.event_id
)
SELECT group_country, rank::INTEGER AS rank, event_id, score FROM ranked WHERE rank <= 3
"""

EVENT_BATCH_SUMMARY_SQL = """
SELECT event.event_id AS event_id, mtime // 10000 AS batch, count(*) AS n, max(mtime) AS last_mtime,
       first(list_transform("group".group_topics, lambda x: x.topic_name)
             ORDER BY mtime, rsvp_id NULLS FIRST) AS topics
FROM rsvps WHERE response = 'yes' AND mtime IS NOT NULL
GROUP BY ALL
"""

EVENT_RUNNING_COUNTS_SQL = """
SELECT event_id, batch, n, sum(n) OVER (PARTITION BY event_id ORDER BY batch)::BIGINT AS rsvp_count
FROM (SELECT event.event_id AS event_id, mtime // 10000 AS batch, count(*) AS n
      FROM rsvps WHERE response = 'yes' AND mtime IS NOT NULL GROUP BY ALL)
"""

EVENT_DECAY_STEPS_SQL = """
SELECT event_id, batch, periods, pow(0.5::DOUBLE, periods) AS decay
FROM (SELECT event_id, batch,
             (t - coalesce(lag(t) OVER (PARTITION BY event_id ORDER BY batch), 0)) // 10000 AS periods
      FROM (SELECT event.event_id AS event_id, mtime // 10000 AS batch, max(mtime) AS t
            FROM rsvps WHERE response = 'yes' AND mtime IS NOT NULL GROUP BY ALL))
"""

PROJECT_YES_RSVPS_SQL = """
SELECT mtime, event.event_id AS event_id, "group".group_city AS group_city,
       "group".group_country AS group_country, "group".group_lat AS group_lat,
       "group".group_lon AS group_lon, venue.lat AS lat, venue.lon AS lon,
       list_transform("group".group_topics, lambda x: x.topic_name) AS topic_name, rsvp_id
FROM rsvps WHERE response = 'yes' AND mtime IS NOT NULL
"""

RSVP_TOPIC_NAMES_SQL = """
SELECT rsvp_id, mtime, list_transform("group".group_topics, lambda x: x.topic_name) AS topic_name
FROM rsvps
"""


# ------------------------------------------------------- answers and reports

def current_rsvp_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of every RSVP, by ``mtime`` (one row per ``rsvp_id``)."""
    return rsvp_state.upsert_rsvp_state(_rsvps(spark, table_dir))


def current_yes_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current yes answers, guests and people per event, honouring changed answers."""
    return rsvp_state.current_yes_counts(current_rsvp_state(spark, table_dir))


def event_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """One descriptive row per event from its latest RSVP."""
    return rsvp_state.event_profiles(_rsvps(spark, table_dir))


def yes_rsvps_by_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """Yes answers, distinct events and distinct members per group country."""
    return reports.yes_by_country(_rsvps(spark, table_dir))


def topic_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every spelling of each topic url key, with how many entries carry it."""
    return reports.topic_name_variants(_rsvps(spark, table_dir))


def rsvp_null_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, exact copies and missing scoring fields of the RSVP table."""
    return reports.rsvp_null_report(_rsvps(spark, table_dir))


# ----------------------------------------------------------------- sketches

def approx_members_per_event(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct members answering yes per event (HLL sketch)."""
    yes = _rsvps(spark, table_dir).where(F.col("response") == "yes").select(
        F.col("event.event_id").alias("event_id"), F.col("member.member_id").alias("member_id"))
    return approx.approx_distinct(yes, "event_id", "member_id", name="members")


def approx_events_per_topic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct events with yes answers carrying each topic (HLL sketch)."""
    yes = _rsvps(spark, table_dir).where(F.col("response") == "yes")
    names = F.array_distinct(F.filter(F.col("group.group_topics.topic_name"), lambda x: x.isNotNull()))
    pairs = yes.select(F.explode(names).alias("topic"), F.col("event.event_id").alias("event_id"))
    return approx.approx_distinct(pairs, "topic", "event_id", name="events").drop("exact_rows")


def approx_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Heavy-hitter topics among accepted answers, with approximate pair counts."""
    rows = scoring_input(_rsvps(spark, table_dir))
    names = F.array_distinct(F.filter("topic_name", lambda x: x.isNotNull()))
    pairs = rows.select(F.explode(names).alias("topic"))
    return approx.heavy_hitters(pairs, "topic", report=0.01, error=0.001, name="topic")


def approx_score_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the final event scores."""
    return approx.approx_quantiles(event_decayed_scores(spark, table_dir), "score")


YES_RSVPS_BY_COUNTRY_SQL = """
SELECT "group".group_country AS group_country, count(*) AS yes_rsvps,
       count(DISTINCT event.event_id) AS events, count(DISTINCT member.member_id) AS members
FROM rsvps WHERE response = 'yes' GROUP BY ALL
"""

TOPIC_NAME_VARIANTS_SQL = """
SELECT t.urlkey AS urlkey, t.topic_name AS topic_name, count(*) AS rows
FROM (SELECT unnest("group".group_topics) AS t FROM rsvps)
WHERE t IS NOT NULL GROUP BY ALL
"""

RSVP_NULL_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM rsvps GROUP BY ALL)
SELECT sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       coalesce(sum(c) FILTER (WHERE mtime IS NULL), 0)::BIGINT AS null_mtime,
       coalesce(sum(c) FILTER (WHERE response IS NULL), 0)::BIGINT AS null_response,
       coalesce(sum(c) FILTER (WHERE event.event_id IS NULL), 0)::BIGINT AS null_event_id,
       coalesce(sum(c) FILTER (WHERE "group" IS NULL), 0)::BIGINT AS null_group,
       coalesce(sum(c) FILTER (WHERE "group".group_topics IS NULL), 0)::BIGINT AS null_topics,
       coalesce(sum(c) FILTER (WHERE response IS NOT NULL AND response NOT IN ('yes', 'no')), 0)::BIGINT AS not_yes_no,
       (SELECT count(*) FROM (SELECT rsvp_id FROM d WHERE rsvp_id IS NOT NULL
                              GROUP BY rsvp_id HAVING count(*) >= 2))::BIGINT AS repeated_rsvp_ids
FROM d
"""

CURRENT_YES_COUNTS_SQL = """
WITH latest AS (
  SELECT * FROM rsvps
  QUALIFY row_number() OVER (PARTITION BY rsvp_id
                             ORDER BY mtime DESC NULLS LAST, venue NULLS FIRST, visibility NULLS FIRST,
                                      response NULLS FIRST, guests NULLS FIRST) = 1
)
SELECT event.event_id AS event_id, count(*) FILTER (WHERE response = 'yes') AS yes_rsvps,
       coalesce(sum(coalesce(guests, 0)) FILTER (WHERE response = 'yes'), 0)::BIGINT AS guests,
       (count(*) FILTER (WHERE response = 'yes')
        + coalesce(sum(coalesce(guests, 0)) FILTER (WHERE response = 'yes'), 0))::BIGINT AS people
FROM latest GROUP BY ALL
"""

EVENT_PROFILES_SQL = """
SELECT event.event_id AS event_id, event.event_name AS event_name, event.event_url AS event_url,
       event.time AS event_time, "group".group_id AS group_id, "group".group_name AS group_name,
       "group".group_city AS group_city, "group".group_country AS group_country,
       count(*) OVER (PARTITION BY event.event_id) AS rsvp_rows
FROM rsvps WHERE event.event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event.event_id
                           ORDER BY mtime DESC NULLS LAST, rsvp_id DESC NULLS LAST,
                                    venue NULLS FIRST, visibility NULLS FIRST, response NULLS FIRST,
                                    guests NULLS FIRST, member NULLS FIRST) = 1
"""
