"""Readers and writers: stored tables, CSV batch landings, the partner feed, sinks."""
