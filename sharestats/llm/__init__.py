"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators to the tables of a corpus folder.
"""
