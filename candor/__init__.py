"""candor: batch candidate recommendation for job postings that never repeats a match.

Every step is a DataFrame operator that works on all postings at once:

* ``sources``   read the warehouse tables, landed request sheets and recommender replies;
* ``functions`` column helpers for JSON-typed IDs, ID arrays and message payloads;
* ``operators`` exclusions, candidate selection, ledger maintenance, audits and estimates;
* ``plans``     whole runs with their outbox and ledger sinks, restart-safe;
* ``streaming`` the same ledger, application, sheet and reply logic over streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
