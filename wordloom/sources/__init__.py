"""Sources: tables, folders of files, CSV exports and in-memory records."""

from wordloom.sources.files import (
    SAMPLE_SENTENCES,
    from_records,
    read_csv,
    read_file_folder,
    read_lines,
    read_table,
    sample_files,
)
from wordloom.sources.releases import documents, file_lines, lines, with_text, write_documents

__all__ = [
    "SAMPLE_SENTENCES",
    "documents",
    "file_lines",
    "from_records",
    "lines",
    "read_csv",
    "read_file_folder",
    "read_lines",
    "read_table",
    "sample_files",
    "with_text",
    "write_documents",
]
