"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator; ``queries`` applies them to the tables of a
source folder.  Nothing else in the package imports this subpackage.
"""
