"""Operators that turn a crawl into training data for language models. Nothing else in the library depends on them."""
