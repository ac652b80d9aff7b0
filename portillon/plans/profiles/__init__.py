"""Marts built from day-type profiles, which give each hour's share of daily station ridership instead of dated counts.

There are three variants for different consumers: ``strict`` rejects incomplete rows, ``lenient`` fills them with
defaults, and ``dashboard`` keeps one ranked row per source row.
"""
