"""Batch DataFrame-to-DataFrame transformations. Reading input and writing output are left to the caller."""
