"""ledgerframe: manifest-driven CSV loading and exact-decimal ledger reports on Spark.

Subpackages:

* ``sources``   -- landing files to CSV records, manifests, JDBC.
* ``functions`` -- column expressions: CSV field parsing, declared-type casts, currency text.
* ``operators`` -- ledger joins, balances and the reports built from them.
* ``plans``     -- end-to-end jobs: loading drops, reruns, exports.
* ``streaming`` -- the same balances and reports kept current over a transaction stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
