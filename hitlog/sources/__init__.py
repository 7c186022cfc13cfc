"""Readers and writers: the log topic, table folders, the partitioned lake and text extracts."""
