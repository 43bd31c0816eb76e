"""Text corpus preparation for language models: cleaning, deduplication, mixing, packing and search.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. Nothing else in the
library depends on this package.
"""
