"""Operators that turn a crawled text corpus into training data.

Each module is one operator on DataFrames with its own interface; ``queries``
applies them to whole tables of a source folder. Nothing else in the library
imports this package.
"""
