"""Default parameters of the trend score.

A batch of ``n`` accepted RSVPs adds ``ALPHA * n`` to a key's score; the old
score is multiplied by ``(1 - ALPHA)`` once for every whole ``PERIOD_MS`` that
passed since the key's previous batch.  With the defaults the score halves
every ten seconds.
"""

# Length of one decay period in milliseconds (half-life of the score).
PERIOD_MS = 10_000
# Weight of one RSVP; the old score keeps (1 - ALPHA) per period.
ALPHA = 0.5
# Name of the message-log topic that carries RSVP records.
TOPIC = "rsvp_events"
# Answer that counts towards a score.
YES = "yes"
