"""Readers: delimited text tables, message topics (broker or file-backed),
wide-column cells, search documents and committed consumer offsets."""
