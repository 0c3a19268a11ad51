"""Operators that turn raw web data into training data for language models.

Each module holds one operator with its own parameters; ``queries`` applies them
to whole tables. Nothing else in courtbook depends on this subpackage.
"""
