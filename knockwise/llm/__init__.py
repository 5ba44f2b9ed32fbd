"""Preparation of text corpora for training language models.

Every module holds one operator that takes and returns DataFrames.
``queries`` applies them to whole tables with their usual settings.
"""
