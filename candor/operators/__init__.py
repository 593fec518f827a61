"""DataFrame operators: exclusions, selection, scheduling, ledger upkeep, audits and estimates."""
