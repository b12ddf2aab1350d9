"""Writers: landed CSV datasets, date-partitioned Parquet snapshots and CSV exports."""
