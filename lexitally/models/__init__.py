"""Models built on word counts: similarity, latent semantics, topics and word embeddings.

Per-word and per-document data stays in DataFrames. Only matrices whose size is determined by a
model's hyperparameters are collected to the driver.
"""
