"""shelfcast: store-by-product recommendations on Spark.

The library turns per-store, per-product depletion quantities into ratings,
fits implicit-feedback factor models with MLlib, scores stores against
products and ranks the products each store does not carry yet.  Every step
is a DataFrame transformation, so Catalyst plans it and the work spreads over
the cluster.

Sub-packages:

* ``sources``   - declared-schema readers and table writers.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - jobs composed from operators, addressed by a tables folder.
* ``streaming`` - the depletion feed read as a Structured Streaming source.
"""

__version__ = "0.1.0"
