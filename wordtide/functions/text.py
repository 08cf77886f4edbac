"""Text expressions that define what a word is.

A line is the record value decoded as UTF-8 (each maximal invalid byte
subsequence becomes one U+FFFD), lower-cased with the Unicode default full case
mapping.  Words are maximal runs of Unicode word characters: Alphabetic
(letters and letter numbers), marks (Mn, Mc, Me), decimal digits (Nd),
connector punctuation (Pc) and the joiners U+200C and U+200D.  Java's ``\\w``
under ``UNICODE_CHARACTER_CLASS`` is exactly that set, so the JVM regex engine
does the splitting inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One maximal run of Unicode word characters.
WORD_RUN = r"(?U)\w+"

# Leading or trailing Unicode white space of a requested word.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# How readers print window and session bounds: date and time to the second.
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text; each maximal invalid subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(F.col(col) if isinstance(col, str) else col)


def lower_line(col: Column | str) -> Column:
    """Unicode default full lower-case mapping (final sigma included)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def word_runs(line: Column | str) -> Column:
    """The maximal runs of word characters of a line, in order."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(WORD_RUN), F.lit(0))


def with_leading_empty(line: Column | str, runs: Column | str) -> Column:
    """Prefix one empty token when the line is empty, or holds a word but starts with a separator.

    A line that starts with a word character starts with its first run, so
    comparing the line's prefix with that run decides it without a second scan.
    """
    line = F.col(line) if isinstance(line, str) else line
    runs = F.col(runs) if isinstance(runs, str) else runs
    first = F.get(runs, 0)
    leading = (line == F.lit("")) | (first.isNotNull() & ~F.startswith(line, first))
    return F.when(leading, F.concat(F.array(F.lit("")), runs)).otherwise(runs)


def clean_request_word(col: Column | str) -> Column:
    """A word as a person typed it, made comparable: trimmed of white space, lower-cased."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def format_time(col: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC in every job).

    Milliseconds are dropped, never rounded.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.date_format(col, REPORT_TIME_FORMAT)
