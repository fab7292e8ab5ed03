"""Models trained on listening history. Predictions use only data from before their cutoff."""
