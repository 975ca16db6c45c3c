"""Readers for input tables and workbook files, and storage for job outputs."""
