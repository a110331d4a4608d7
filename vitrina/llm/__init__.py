"""Preparing text for language-model training: sharding, cleaning, matching, encoding.

Nothing else in the library imports this subpackage.
"""
