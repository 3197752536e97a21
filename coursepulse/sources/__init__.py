"""Readers and writers: the site's tables, raw text logs, the report store and JDBC."""
