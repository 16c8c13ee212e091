"""DataFrame transformations.

Grouping keys and thresholds are arguments, so the same code runs per category, per product or per
site. Two conventions limit data skew from hot keys:

* Order lines are always pre-aggregated before a shuffle. Windows and arrays cover only the daily
  rows of one key, so their size is bounded by the date range regardless of the number of lines.
* Rankings, medians and joins on low-cardinality keys use ``ranking`` and ``joins``, which
  distribute the work for one key across many tasks.
"""
