"""DataFrame -> DataFrame operators.

prepare    shape raw RSVP rows into the flat scoring input
scoring    per-batch summaries, decay steps and decayed scores
trending   scores decayed to a shared time, topic scores and rankings
approx     sketches: distinct counts, heavy hitters and quantiles
reports    validation and monitoring reports over RSVPs and messages
rsvp_state latest answer per RSVP and per-event profiles built on it
"""
