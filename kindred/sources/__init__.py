"""Readers and writers: archive tables, XML and JSON dumps, exported rankings and link lists."""
