"""Readers and writers: lookup tables, topics, trace files and report folders."""
