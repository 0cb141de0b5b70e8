"""Lazy DataFrame transformations that process any number of accounts at once.

Data may be heavily skewed towards one account. To handle this, rows are pre-aggregated before shuffles,
windows process one row per day or only each task's top rows, and joins back to the detail rows can be
split across tasks; see `joins.join_lookup`.
"""
