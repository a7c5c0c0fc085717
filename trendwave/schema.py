"""Record types shared by every job.

Field order is the Avro wire order of the RSVP record, so it must not change.
Every field, at every level, is nullable.  Times are epoch milliseconds.
"""

from pyspark.sql import types as T

IDENTIFIER = T.StructType([T.StructField("identifier", T.StringType())])

VENUE = T.StructType([
    T.StructField("venue_name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("venue_id", T.LongType()),
])

OTHER_SERVICES = T.StructType([
    T.StructField("facebook", IDENTIFIER),
    T.StructField("twitter", IDENTIFIER),
    T.StructField("tumblr", IDENTIFIER),
    T.StructField("flickr", IDENTIFIER),
    T.StructField("linkedin", IDENTIFIER),
])

MEMBER = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("photo", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("other_services", OTHER_SERVICES),
])

EVENT = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("event_url", T.StringType()),
])

TOPIC_ENTRY = T.StructType([
    T.StructField("urlkey", T.StringType()),
    T.StructField("topic_name", T.StringType()),
])

GROUP = T.StructType([
    T.StructField("group_topics", T.ArrayType(TOPIC_ENTRY)),
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_lon", T.DoubleType()),
    T.StructField("group_urlname", T.StringType()),
    T.StructField("group_lat", T.DoubleType()),
    T.StructField("group_state", T.StringType()),
])

RSVP = T.StructType([
    T.StructField("venue", VENUE),
    T.StructField("visibility", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("guests", T.LongType()),
    T.StructField("member", MEMBER),
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("event", EVENT),
    T.StructField("group", GROUP),
])

RSVP_FIELDS = [f.name for f in RSVP.fields]

# The top-level RSVP fields that scoring reads.
SCORING_FIELDS = ("response", "mtime", "rsvp_id", "event", "group")

# One message of the log: a topic name, a random key and one Avro datum.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The flat row the scorer reads; rsvp_id breaks ties between rows.
SCORING_INPUT = T.StructType([
    T.StructField("mtime", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("group_lat", T.DoubleType()),
    T.StructField("group_lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("topic_name", T.ArrayType(T.StringType())),
    T.StructField("rsvp_id", T.LongType()),
])

# Score state of one key, as kept by the stream and emitted on each update.
SCORE_STATE = T.StructType([
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("last_mtime", T.LongType()),
    T.StructField("rsvp_count", T.LongType()),
])
