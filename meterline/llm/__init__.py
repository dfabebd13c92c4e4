"""Training-data preparation: text operators that turn a crawled corpus into packed training sequences."""
