"""Default settings shared across jobs."""

from faultcast.functions.clock import DAY, HOUR, utc_datetime

# The production rule: three errors in three days.
RULE_WINDOW = 3 * DAY
RULE_MIN_ERRORS = 3

# Train/test cutoff: models train on data finalized by this time and are evaluated on later data.
CUTOFF = utc_datetime(2024, 2, 8)
# Fraction of negative (non-failure) samples used to train classifiers.
NEGATIVE_RATE = 0.1

ALARM_THRESHOLD = 0.5
ALARM_COOLDOWN = 3 * DAY

BURST_GAP = 6 * HOUR
BUCKET_WIDTH = 6 * HOUR
COUNTED_KINDS = ("error", "kernel", "throttle", "reboot")

# Allowed lateness: the maximum delay from event time to arrival before a row counts as late.
EVENT_DELAY = 6 * HOUR
SCORE_DELAY = 48 * HOUR
TICKET_DELAY = 10 * DAY
