"""Candidate reranking with a churn-aware ranker, matrix factorization and language models."""
