"""Preparing text, web pages and embeddings for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies each
one to the tables of a folder.
"""
