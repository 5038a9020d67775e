"""Document mining: pairwise similarity, connected components, topic modelling and clustering."""
