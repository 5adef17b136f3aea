"""Operators that turn a crawl-sized table of documents into training data."""
