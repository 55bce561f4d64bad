"""Matrix factorisation: one latent vector per user and per product, whose dot product predicts a score.

The model is fitted by explicit-feedback alternating least squares (ALS) with regularisation weighted
by rating count (Zhou, Wilkinson, Schreiber and Pan, 2008) and has no bias terms.

``model`` holds the vectors and makes predictions, ``training`` fits them and ``tuning`` compares hyperparameters.
``sharding`` distributes each step across the cluster, and ``least_squares`` is the per-task solver.

``pyspark.ml``'s ALS fits the same model and is the accuracy baseline in the tests. It isn't used here
because it sends all ratings of a hot product to one task, supports only 32-bit ids, and can't
warm-start from saved vectors.
"""
