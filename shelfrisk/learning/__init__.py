"""Machine learning on DataFrames: text vectorization, clustering, topic modelling and classification."""
