"""Sources: ledger tables, landing files as CSV records, manifests, JDBC."""
