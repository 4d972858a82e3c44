"""Jobs: extract (archive to snapshot CSV), load (CSV to raw table), transform (marts)."""
