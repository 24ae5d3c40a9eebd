"""DataFrame-to-DataFrame transformations.

Wherever "first" matters, rows are ordered by the column `row_id`: any unique, sortable value that gives a
row's position in its export or feed. Participations are expected to have parsed amounts; see `curation`.
"""
