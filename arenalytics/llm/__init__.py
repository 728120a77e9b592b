"""Operators for building language-model training data, and their ready-made jobs.

Each module holds one operator with its general interface; ``queries`` binds the
operators to the tables in a folder.
"""
