"""Plain SQL statements of what some jobs compute, for checking the jobs against.

Each statement sits beside the operator code it describes, as ``<job>.sql``. It is
written the naive way (OR-joins, correlated first matches, recursive closure) over the
landed tables registered under their own names, so it checks the distributed rewrite
instead of repeating it.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("freightdesk.operators",)


def statement(name: str) -> str:
    """The SQL text of ``name``, looked up beside the operators."""
    for pkg in PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    """Names of every statement shipped with the package."""
    out = []
    for pkg in PACKAGES:
        out += sorted(p.name[:-4] for p in resources.files(pkg).iterdir()
                      if p.name.endswith(".sql"))
    return out
