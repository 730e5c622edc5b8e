"""Analytical queries over access logs. Each takes DataFrames and returns one; `requests` holds parsed requests.

Unless documented otherwise, rows are not deduplicated and strings are compared without normalization.
"""
