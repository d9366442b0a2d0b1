"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
