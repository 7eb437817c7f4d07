"""DataFrame operators: conformance, cleaning, deduplication, merges,
time-bucketed aggregates, the calendar dimension, quality reports and
estimates."""
