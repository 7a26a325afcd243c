"""Core reports for any token, built as lazy DataFrames and materialized by `pegledger.plans`."""
