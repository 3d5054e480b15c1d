"""Purchase sequences, product embeddings and nearest-neighbour candidate retrieval."""
