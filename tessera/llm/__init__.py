"""Operators for building language-model training data from a large document table.

Each module holds one operator as a function from DataFrame to DataFrame (or to files and
back); ``queries`` applies them to whole tables with production settings.
"""
