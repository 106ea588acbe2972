"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. ``queries`` applies them to whole tables.
"""
