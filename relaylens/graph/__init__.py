"""Graph algorithms implemented as joins and aggregations over edge tables.

Every iteration is checkpointed to shared storage, so an executor failure recomputes one step rather
than the whole run. Only counts and other scalars are collected to the driver, to check convergence.
"""
