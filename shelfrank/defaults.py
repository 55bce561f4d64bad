"""Production defaults, which can be overridden through job arguments."""

# Length of a recommendation list.
LIST_LENGTH = 20

# Two products are similar if their similarity is strictly above this threshold.
MIN_SIMILARITY = 0.4

# Online scoring: candidates per rating, recent ratings per user, and the score that a
# rating must exceed to count as liked.
CANDIDATE_COUNT = 20
RECENT_COUNT = 21
GOOD_SCORE = 3.0

# ALS hyperparameters.
FACTOR_RANK = 50
ITERATIONS = 10
REGULARISATION = 0.1

# Hyperparameter grid search.
GRID_RANKS = (5, 10, 20, 50)
GRID_REGULARISATIONS = (1.0, 0.1, 0.01)
TRAIN_FRACTION = 0.8

# Rating stream settings.
TOPIC = "recommender"
TRIGGER_INTERVAL = "2 seconds"

# Computed scores that are equal to this many decimal places are treated as ties, so that
# rankings don't depend on Spark's nondeterministic floating-point summation order.
TIE_DECIMALS = 9

TIME_ZONE = "UTC"
SEED = 7
