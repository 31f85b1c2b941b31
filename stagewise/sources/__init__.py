"""Readers: Parquet tables and load batches, workbook and CSV folders, drop folders, multi-source extracts."""
