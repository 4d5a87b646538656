"""Readers and writers: tables, broker topics, Avro, JSON exports and landing folders."""
