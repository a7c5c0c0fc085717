"""Jobs over ``rsvps`` that suggest more: related topics, and trending events nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.defaults import YES
from trendwave.functions.scalars import is_accepted, topic_names
from trendwave.operators import discovery
from trendwave.plans.rsvp_tables import EVENT_SCORES_AS_OF_SQL, event_scores_as_of
from trendwave.sources.tables import read_table


def related_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five topics whose yes-answering members overlap most with each topic's own."""
    answers = read_table(spark, table_dir, "rsvps").where(F.col("response") == YES)
    audience = answers.select(F.explode(topic_names("group")).alias("topic"), F.col("member.member_id").alias("member"))
    return discovery.related(audience, "topic", "member")


def trending_nearby(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three hottest other events within 25 km of each event whose place is known.

    An event is where its latest accepted RSVP with a valid place says.
    """
    lat, lon = F.col("venue.lat"), F.col("venue.lon")
    valid = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    rows = read_table(spark, table_dir, "rsvps").where(is_accepted() & valid & F.col("event.event_id").isNotNull())
    latest = F.max(F.struct("mtime", "rsvp_id", lat.alias("lat"), lon.alias("lon")))
    places = rows.groupBy(F.col("event.event_id").alias("event_id")).agg(latest.alias("latest")).select("event_id", "latest.lat", "latest.lon")
    return discovery.hottest_nearby(places.join(event_scores_as_of(spark, table_dir).select("event_id", "score"), "event_id"))


RELATED_TOPICS_SQL = """
WITH audience AS (
    SELECT DISTINCT t.topic_name AS topic, member.member_id AS member
    FROM (SELECT member, response, unnest("group".group_topics) AS t FROM rsvps)
    WHERE response = 'yes' AND t.topic_name IS NOT NULL AND member.member_id IS NOT NULL
), sizes AS (SELECT topic, count(*) AS size FROM audience GROUP BY topic
), pairs AS (
    SELECT a.topic, b.topic AS related_topic, count(*) AS shared
    FROM audience a JOIN audience b ON a.member = b.member AND a.topic <> b.topic GROUP BY ALL
), scored AS (
    SELECT p.*, shared / (s.size + r.size - shared) AS overlap
    FROM pairs p JOIN sizes s ON p.topic = s.topic JOIN sizes r ON p.related_topic = r.topic
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY overlap DESC, shared DESC, related_topic)::INT AS rank,
       related_topic, shared::BIGINT AS shared, overlap
FROM scored QUALIFY rank <= 5
"""

TRENDING_NEARBY_SQL = f"""
WITH scores AS ({EVENT_SCORES_AS_OF_SQL}
), placed AS (
    SELECT event.event_id AS event_id, radians(venue.lat) AS lat, radians(venue.lon) AS lon,
           row_number() OVER (PARTITION BY event.event_id ORDER BY mtime DESC, rsvp_id DESC NULLS LAST, venue.lat DESC, venue.lon DESC) AS n
    FROM rsvps WHERE response = 'yes' AND mtime IS NOT NULL AND event.event_id IS NOT NULL
        AND venue.lat BETWEEN -90 AND 90 AND venue.lon BETWEEN -180 AND 180 AND NOT (venue.lat = 0 AND venue.lon = 0)
), places AS (SELECT event_id, lat, lon, score FROM placed JOIN scores USING (event_id) WHERE n = 1
), pairs AS (
    SELECT a.event_id, b.event_id AS nearby_event_id, b.score, 2 * 6371 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS distance_km
    FROM places a JOIN places b ON a.event_id <> b.event_id
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY score DESC, nearby_event_id)::INT AS rank,
       nearby_event_id, score, distance_km
FROM pairs WHERE distance_km <= 25 QUALIFY rank <= 3
"""
