"""DataFrame operators: parsing, cleaning, sessions, ranks, sketches, PageRank, classifier."""
