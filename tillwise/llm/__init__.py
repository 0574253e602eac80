"""Turn web pages and documents into training data for language models.

The operators extract, identify, filter, deduplicate, tokenize, pack and archive text. They use
helpers from the rest of the library, which does not depend on this package.
"""
