"""Independent DuckDB SQL reference implementations used to test job results.

Each subpackage keeps its queries in a ``duckdb`` directory, one file per job, assuming the default
settings. A query may reference any other by name; those under ``sources`` parse the payloads.
Sketches and ML models have no reference query. Production jobs never use these queries.
"""

import re
from pathlib import Path


def load_queries(*extra_roots: Path) -> dict[str, str]:
    """Load each SQL file as a self-contained query over views named after the source tables.

    ``extra_roots`` are additional directories with the same layout as this package.
    """
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for root in (Path(__file__).parent, *extra_roots)
        for path in sorted(root.glob("*/duckdb/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        references = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name])
        dependencies = [
            dep
            for ref in references
            if ref in sql_by_name
            for dep in resolve_dependencies(ref)
        ]
        return list(dict.fromkeys([*dependencies, name]))

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]}\n)" for dep in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
