"""Readers for the stored input tables and for uploaded CSV files and workbooks."""
