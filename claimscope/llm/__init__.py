"""Operators for preparing text and embedding corpora for model training.

Each module holds one operator as a function over DataFrames, and
:mod:`claimscope.llm.jobs` applies the operators to the tables of a folder.
"""
