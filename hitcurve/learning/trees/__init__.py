"""Score the tree models in a grid search without fitting each one separately.

All trees are trained by Spark ML. Models that differ only in tree count or stopping criteria form a family, and only
the largest is fitted (``sweep``). Its nodes are exported to arrays (``export``), and the other models are scored as
truncated or pruned versions of it (``ensemble``).
"""
