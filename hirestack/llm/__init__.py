"""Training-data preparation over document corpora: tokenising, filtering, de-duplication and sanitising."""
