"""Whole jobs over stored tables.

Every public function here takes ``(spark, table_dir)``, reads the tables it
needs from ``table_dir`` and returns the job's result as a DataFrame.

rsvp_tables   scores, rankings, sketches and reports over the ``rsvps`` table
message_log   decoding, lateness, retries and scores over ``rsvp_messages``
feed          framing, decoding, validation and ingestion of ``feed_chunks``
"""
