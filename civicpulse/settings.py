"""Fixed parameters of the decision jobs.

The decision stream uses 10-minute tumbling windows, a 15-minute watermark
and a 30-second trigger; two ``new`` reports make a consensus. Report times
without a zone, and the timestamps written to decision CSV files, use the
city's local offset of UTC-04:00.
"""

WINDOW_DURATION = "10 minutes"
WINDOW_MICROS = 10 * 60 * 1_000_000

WATERMARK_DELAY = "15 minutes"
WATERMARK_MICROS = 15 * 60 * 1_000_000

TRIGGER_INTERVAL = "30 seconds"
TRIGGER_MICROS = 30 * 1_000_000

CONSENSUS_MIN_NEW = 2

DEFAULT_CITY = "Madrid"
PAYLOAD_SOURCE = "spark"

# The city's fixed local offset, used for zoneless report times and CSV text.
LOCAL_OFFSET_MINUTES = -4 * 60
LOCAL_OFFSET_TEXT = "-04:00"

DAY_MICROS = 86_400 * 1_000_000
HOUR_MICROS = 3_600 * 1_000_000
