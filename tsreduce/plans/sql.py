"""Registry of the DuckDB statements that state what a query returns.

Each statement is a constant beside its query in the plan modules; this module only collects
them by query name. The statements read the landed tables as views under their own names.
"""

from __future__ import annotations


def statements() -> dict[str, str]:
    from tsreduce.plans import clustering, features, hydro, load, maps, payloads, profile, reservoir, selection, upsert
    from tsreduce.streaming import hourly as streaming

    out: dict[str, str] = {}
    for module in (profile, features, selection, clustering, hydro, load, reservoir, maps, payloads, upsert,
                   streaming):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
