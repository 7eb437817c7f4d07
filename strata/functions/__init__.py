"""Column expressions: time buckets, calendar parts and keys, lenient casts."""

from strata.functions.casting import lenient_cast
from strata.functions.time import (
    calendar_hash_key,
    calendar_ordinal_key,
    calendar_parts,
    epoch_ms_to_ntz,
    format_epoch_ms,
    time_bucket,
)

__all__ = [
    "calendar_hash_key",
    "calendar_ordinal_key",
    "calendar_parts",
    "epoch_ms_to_ntz",
    "format_epoch_ms",
    "lenient_cast",
    "time_bucket",
]
