"""Published models and their downstream reports.

Each model is defined once, as a Spark SQL query over its input relation. The function of the same
name without ``_sql`` applies it to a DataFrame, and :mod:`relaylens.plans` registers it as a
catalog view. Unless stated otherwise, models count every sighting, including duplicates.
"""
