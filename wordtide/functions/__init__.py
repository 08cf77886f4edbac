"""Column expressions: decoding, case folding, word splitting, time buckets and formats."""

from wordtide.functions.text import (
    REPORT_TIME_FORMAT,
    WORD_RUN,
    clean_request_word,
    decode_utf8,
    format_time,
    lower_line,
    word_runs,
)
from wordtide.functions.time import epoch_millis, utc_day, window_floor

__all__ = [
    "REPORT_TIME_FORMAT", "WORD_RUN", "clean_request_word", "decode_utf8", "format_time",
    "lower_line", "word_runs", "epoch_millis", "utc_day", "window_floor",
]
