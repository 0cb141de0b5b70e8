"""Streaming jobs that incrementally update stored tables from extract rows and corrections.

Corrections can arrive weeks late and must still be applied, so no job sets a watermark. Results are
independent of arrival order, batch boundaries and restarts.
"""
