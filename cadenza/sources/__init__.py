"""Sources and sinks: landing tables, file trees, delimited text and per-file transforms."""

from cadenza.sources.delimited import export_delimited, load_delimited
from cadenza.sources.tables import artist_key_changes, artist_removals, log_lines, song_files
from cadenza.sources.transform import apply_file_transform

__all__ = [
    "apply_file_transform", "artist_key_changes", "artist_removals", "export_delimited",
    "load_delimited", "log_lines",
    "song_files",
]
