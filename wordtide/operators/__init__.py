"""DataFrame-to-DataFrame operators of the word-count service."""
