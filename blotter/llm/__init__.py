"""Training-data operators: filters, deduplication, scoring, tokens and archives.

Each operator has a module of its own, with a general interface over any
DataFrame and, at its end, the query that applies it to a whole table of a
folder.  Nothing else in the library imports this subpackage.
"""
