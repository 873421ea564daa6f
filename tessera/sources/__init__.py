"""Readers and writers: declared table schemas, files, the log archive, synthetic ledgers."""
