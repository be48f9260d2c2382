"""Pure ``DataFrame -> DataFrame`` operators over the event table.

Grouped operators take ``by``: extra grouping keys (usually ``["period"]``)
added to every grouping, window and join inside the operator, so one job
computes every month at once instead of one job per month.
"""
