"""Writers for job outputs: headered CSV reports, tab-separated indicator
results, the headerless serving export and serving-table snapshots."""
