"""Preparation of training text for language models.

Each module holds one operator (DataFrame in, DataFrame out); ``queries`` applies
them to whole tables. Nothing outside this package imports it.
"""
