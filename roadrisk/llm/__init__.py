"""Operators for preparing text corpora: de-duplication, filtering, mixing, formatting and tokenizing.

Every module offers an operator on DataFrames with its own parameters, and next
to it the ready-made query that applies the operator to the tables of a data
folder.  Nothing outside this package imports it.
"""
