"""Plain SQL statements of what the reports return, one file per report.

Each file states a report's result over the source tables (registered as views
under their own names) with the report's default parameters. They serve as
independent checks of the DataFrame code, which is written differently.
"""

from __future__ import annotations

from importlib import resources


def report_statements() -> dict[str, str]:
    """Report name -> SQL text for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
