"""Reference SQL for the jobs' outputs, written for DuckDB.

Each `<subject>/<name>.sql` defines one result as simply as possible, ignoring performance. A file
declares its dependencies in a `-- uses:` line, where `a as b` substitutes the result `a` for the
table `b`. Dependencies in a `-- uses apart:` line are resolved in isolation, so their aliases do not leak.
The tests compare the jobs' outputs against these queries.
"""

from pathlib import Path

_USES, _USES_APART = "-- uses:", "-- uses apart:"


def spec_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def spec_sql(name: str) -> str:
    """Return a spec as a single runnable statement over views named after the input tables."""
    return with_dependency_ctes(spec_files()[name].read_text(encoding="utf-8"))


def with_dependency_ctes(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as common table expressions."""
    files = spec_files()
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            if line.startswith(_USES):
                for entry in line.removeprefix(_USES).split(","):
                    name, _, alias = entry.strip().partition(" as ")
                    if (alias or name) not in ctes:
                        dependency_sql = files[name].read_text(encoding="utf-8")
                        add_dependencies(dependency_sql)
                        ctes[alias or name] = dependency_sql
            elif line.startswith(_USES_APART):
                for name in map(str.strip, line.removeprefix(_USES_APART).split(",")):
                    ctes[name] = spec_sql(name)

    add_dependencies(statement)
    if not ctes:
        return statement
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\nFROM (\n{statement})"
    )
