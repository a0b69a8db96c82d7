"""Filters, windows and running totals over a stream of lines such as "key 7"."""
