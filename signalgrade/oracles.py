"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement lives beside its query's code as a template; this module fills in the
business date and the shared sub-queries.  Views are named after the input tables.
"""

from __future__ import annotations

import datetime as dt

from signalgrade.plans import audits, history, network, quality, settlement
