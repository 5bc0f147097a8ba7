"""Portable SQL statements of what some queries return, for cross-engine checks.

Each ``<name>.sql`` beside the operators states one query's result over the
stored tables (registered as views under their table names) in plain SQL.
A statement may build on the Silver and Gold statements: a first line
``-- uses: cleaned_rates, aggregated_rates`` makes them available under those
names as common table expressions (``pull_entries``, every pull's cast
entries, is available the same way).  Tests run the statements on a second
engine and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources

# View name -> statement that defines it.  Statements whose name starts with an
# underscore define shared views only and state no query of their own.
VIEWS = {"cleaned_rates": "silver_cleaned_rates", "aggregated_rates": "gold_aggregated_rates",
         "pull_entries": "_pull_entries", "quality_report": "silver_quality_report"}


def sql_text(name: str) -> str:
    """The statement of ``name`` with the views it uses defined in front of it."""
    text = resources.files("ratelake.operators").joinpath(f"{name}.sql").read_text()
    uses = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return text
    ctes = ",\n".join(f"{u} AS (\n{sql_text(VIEWS[u])}\n)" for u in _closure(uses))
    body = text.lstrip()
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _closure(uses: list[str]) -> list[str]:
    """The views in ``uses`` preceded by the views they build on."""
    needs = {"aggregated_rates": ["cleaned_rates"], "quality_report": ["cleaned_rates"]}
    order = []
    for u in uses:
        for dep in needs.get(u, []):
            if dep not in order:
                order.append(dep)
        if u not in order:
            order.append(u)
    return order


def all_sql() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files("ratelake.operators").iterdir()
                   if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: sql_text(n) for n in names}
