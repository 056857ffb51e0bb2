"""ordermart: a PySpark sales data-mart engine.

It turns landed order-line extracts into a bronze table of current lines, a
flattened and enriched silver layer split into consumer (B2C) and business
(B2B) segments, and one star schema per segment, plus the reports, checks and
streaming jobs a data team runs over them.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
