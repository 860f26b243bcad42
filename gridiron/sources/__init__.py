"""Readers and writers: tables, the play feed, documents, the archive, sinks."""
