"""Models trained on all wells: decline curves, forecasts, shut-ins, oil gravity and production profiles."""

# Spark ML requires an iteration limit. This one is effectively unbounded, so only the tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1
