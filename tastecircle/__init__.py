"""Friend-based collaborative filtering on Spark DataFrames.

From a review site's raw user dump lines, landed reviews and prediction
requests, the package builds each user's circle of friends, scores how alike
their tastes are, predicts held-out ratings, measures the error and exports the
weighted friend graph. Every operator maps DataFrames to DataFrames and works
for all users at once; one user is the one-row case.
"""

__all__ = ["jobs"]
