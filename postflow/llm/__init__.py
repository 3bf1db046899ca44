"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface. `queries.py` applies them to the
`documents` table. Nothing else in the library imports this subpackage.
"""
