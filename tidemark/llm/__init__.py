"""Preparation of text corpora for training language models.

Each module holds one operator with its general interface and, at its end,
the ready-to-run query that applies it to the tables of a folder. Operators
select the columns they need by name, so further columns of a table, whatever
their names, never get in the way. The package must be importable on the
workers, as their Python functions live here.
"""
