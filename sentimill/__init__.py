"""sentimill: happy/sad polarity analytics for large message collections on Apache Spark.

Messages are labeled by keyword or by a Naive Bayes labeler, balanced and split
repeatably, hashed into bag-of-words vectors, fitted with gradient-boosted trees
and reported per class and split. Every step is a DataFrame transformation, so
Catalyst plans the whole job and the work scales with the cluster.
"""

__all__ = ["config", "storage"]
