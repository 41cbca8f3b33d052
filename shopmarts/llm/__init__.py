"""Training-data operators: packing, search, de-duplication, filters, mixing and file formats for text corpora.

Nothing else in the package imports this subpackage.
"""
