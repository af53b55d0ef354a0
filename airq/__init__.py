"""Air-quality sensor analytics on Spark: typed readings from messy exports,
pollution indicators in batch and streaming, an event lake and a keyed
serving table."""
