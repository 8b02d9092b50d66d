"""Algorithms on the bipartite graph of entities and the documents that mention them."""
