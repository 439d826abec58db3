"""emporium: retail warehouse jobs and reusable DataFrame operators on Spark.

The package turns raw marketplace inputs (orders, items, payments, reviews,
customers, sellers, zip geolocations, products) and a product-catalog posting
feed into star schemas, gold reports, profiles and business analyses.  Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans it and whole-stage code generation runs it.

Sub-packages:

* ``sources``   - declared input schemas, raw readers, CSV scans, table sinks.
* ``functions`` - column expressions: calendar, nested JSON, text, geography,
  exact money arithmetic.
* ``operators`` - distributed keys (dense ranks, row ids), geo lookups,
  grouped measures, profiling.
* ``plans``     - the warehouse jobs and analyses composed from the above.
* ``streaming`` - file-stream landing and running per-seller totals.
"""

__version__ = "0.1.0"
