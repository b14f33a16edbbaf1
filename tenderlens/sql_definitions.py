"""Reference implementations of each query in plain DuckDB SQL.

The statements are in the ``sql`` folder next to each package's queries. They favour readability
over scalability, and the tests validate the Spark queries against them. A statement declares its
dependencies in ``-- uses:`` lines.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load(*extra_roots: Path) -> dict[str, str]:
    """Load SQL statements, keyed by name, from this library and packages under ``extra_roots``."""
    roots = (Path(__file__).parent, *extra_roots)
    paths = sorted(path for root in roots for path in root.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build a query with its dependencies inlined as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions[cte_name]})"
        for cte_name in _resolve_dependencies(name, definitions)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    declared_deps = " ".join(
        re.findall(r"^-- uses:(.+)$", definitions[name], re.MULTILINE)
    )
    resolved_deps = [
        dep
        for direct_dep in re.findall(r"\w+", declared_deps)
        for dep in _resolve_dependencies(direct_dep, definitions)
    ]
    return list(dict.fromkeys([*resolved_deps, name]))
