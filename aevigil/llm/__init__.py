"""Operators that prepare training data for language models, each a distributed Spark job."""
