"""Writers for Parquet tables, CSV exports and workbooks. Writers never delete files."""
