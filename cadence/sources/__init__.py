"""Readers and writers: input tables, raw log files, result sets and stores."""
