"""Operators that turn a corpus of documents into training data: filtering, deduplication, search and
tokenisation.  Nothing outside this subpackage imports it."""
