"""Typed scans, the request log, JDBC reads and table writers."""
