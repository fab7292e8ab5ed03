"""Join, ranking and ordering operators that stay parallel under key skew."""
