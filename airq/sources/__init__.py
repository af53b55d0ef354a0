"""Readers for the formats the jobs receive: wide CSV exports, raw text lines,
the JSON event lake, tab-separated indicator results and topic messages."""
