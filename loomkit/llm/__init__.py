"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and the job that
applies it to the stored tables.
"""
