"""hatesift: hate-speech text classification and corpus analytics on Spark.

The package turns annotated posts (three crowd votes per post) into a binary
hate label, builds hashed TF-IDF features, trains and tunes MLlib classifiers,
and reports on the corpus and on its landed JSON Lines feed, in batch and as
Structured Streaming jobs.

Layout:
    sources    readers and writers for the corpus, id lists and the feed
    functions  column expressions (labels, tokens, hashtags, hashing)
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end jobs, one function per named query
    streaming  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
