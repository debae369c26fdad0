"""Composed reports, the file-to-file job, sinks, table commits, merges and exports."""
