"""Readers and writers: Parquet tables, manifests, image folders, reports."""
