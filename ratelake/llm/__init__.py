"""Training-data operators: filtering, deduplication, mixing and tokenizing of text corpora."""
