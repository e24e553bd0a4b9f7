"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, packing and chat formatting.

Nothing else in the library depends on this package.
"""
