"""Output tables, stored as directories of immutable Parquet and text files."""
