"""Readers and writers: Parquet tables, text-only CSV, text lines and word lists, subtitle file trees."""
from batchlens.sources.subtitles import read_subtitle_tree
from batchlens.sources.tables import read_table
from batchlens.sources.text import read_lines, read_word_file

__all__ = ["read_lines", "read_subtitle_tree", "read_table", "read_word_file"]
