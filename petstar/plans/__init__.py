"""Plans: the star job, the marts job, reports, checks, exports and analyses."""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what query ``name`` returns, if one is kept
    beside the plans (``<name>.sql``); it reads tables registered under their names."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
