"""The bipartite customer-merchant payment graph and the algorithms that run on it."""
