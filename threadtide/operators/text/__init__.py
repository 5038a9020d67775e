"""Text operators for tokenization, term extraction, vocabulary building and TF-IDF weighting."""
