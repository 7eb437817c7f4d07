"""Sources: folder listings, file lineage, drifting Parquet and table extracts."""
