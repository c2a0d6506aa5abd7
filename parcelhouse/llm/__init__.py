"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator with a general interface over DataFrames, and a
function of (spark, base_dir) that applies it to a whole table.
"""
