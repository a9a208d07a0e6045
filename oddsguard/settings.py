"""Default thresholds and intervals for the detectors, streaming jobs and health checks."""

from dataclasses import dataclass

# Price swing threshold: max price minus min price within one window or minute.
SWING_THRESHOLD = 0.15
# Maximum allowed deviation from 1 for the sum of a market's outcome prices.
COHERENCE_TOLERANCE = 0.03
# Z-score threshold for volume outliers, in population standard deviations above the asset's mean.
VOLUME_Z_THRESHOLD = 3.0

WINDOW_SECONDS = 60
SLIDE_SECONDS = 30
LATENESS_SECONDS = 120
TRIGGER_SECONDS = 60
# Arrival-time span of each micro-batch when replaying a capture.
REPLAY_PERIOD_SECONDS = 86_400

# Minimum settlement price for an outcome to count as the winner.
WINNING_PRICE = 0.99

RETENTION_DAYS = 5
MAX_AGE_SECONDS = 1800
REJECT_RATE_WARNING = 0.02
AGREEMENT_TARGET = 0.99


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the three detectors, used by jobs that run more than one of them."""

    swing_range: float = SWING_THRESHOLD
    coherence_tolerance: float = COHERENCE_TOLERANCE
    volume_z: float = VOLUME_Z_THRESHOLD


DEFAULT_THRESHOLDS = Thresholds()
