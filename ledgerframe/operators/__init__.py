"""Ledger operators: joins, balances, reports and data-quality findings over ledger DataFrames."""
