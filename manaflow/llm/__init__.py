"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`manaflow.llm.jobs` applies them to the
tables of a source folder.
"""
