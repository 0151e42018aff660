"""Readers and writers: the crawl landing zone, landed record files and JDBC."""
