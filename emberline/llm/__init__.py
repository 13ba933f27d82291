"""Operators for preparing text corpora: cleaning, de-duplicating, screening and packing documents."""
