"""DataFrame operators.

Column conventions: ``id`` identifies the account, ``label`` is 1 for a bad account and 0 for a
good one, and ``prob`` is the probability of default. ``keys`` lists the grouping columns, such as
model or segment. Groups are processed independently, and group keys are never null.
"""
