"""Operators that prepare training corpora: documents, web pages and benchmarks."""
