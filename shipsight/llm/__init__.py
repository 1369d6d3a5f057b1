"""Corpus preparation for language-model training: cleaning, de-duplication, mixing, packing and token output."""
