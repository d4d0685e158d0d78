"""Ingestion of CSV drop files into the lake and the landing tables, and audits of both."""
