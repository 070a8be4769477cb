"""Row-level expressions for payloads, tags, timestamps and payment requests.

Each function takes and returns Spark SQL expression strings, so DataFrame jobs (through ``F.expr``
or ``selectExpr``) and catalog views share one definition. All expressions run in the JVM, return
null for invalid input, and are independent of the session time zone.
"""
