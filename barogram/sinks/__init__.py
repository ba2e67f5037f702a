"""Writers: keyed tables, search document indexes and file-backed topics."""
