"""Readers for the topic tables: input records, store changelog, offset commits, watch list."""

from wordtide.sources.topic import (
    CHANGELOG_SCHEMA,
    OFFSETS_SCHEMA,
    RECORD_ID,
    RECORD_SCHEMA,
    WATCH_SCHEMA,
    read_changelog,
    read_offsets,
    read_records,
    read_records_stream,
    read_watch_words,
    table_path,
)

__all__ = [
    "CHANGELOG_SCHEMA", "OFFSETS_SCHEMA", "RECORD_ID", "RECORD_SCHEMA", "WATCH_SCHEMA",
    "read_changelog", "read_offsets", "read_records", "read_records_stream",
    "read_watch_words", "table_path",
]
