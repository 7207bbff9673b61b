"""Training data preparation for language models: extract, filter, deduplicate, mix, tokenize, search.

Spark handles partitioning and shuffling; within a task, NumPy and Arrow process batches of bounded
size. Nothing else in the library depends on this package.

Spark strings can hold arbitrary bytes, and crawled data does contain invalid UTF-8. Operators read
invalid bytes as U+FFFD, and any text they rewrite contains that replacement character instead.
"""
