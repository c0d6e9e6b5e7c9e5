"""Column-level helpers; each returns a Spark ``Column`` built from built-in functions."""

from fluxcast.functions.scalars import (
    bucketize, calendar_hour, calendar_weekday, clip, even_edges, hash_rank_key, month_index,
    month_number, parse_decimal_text, parse_number, parse_timestamp,
)
