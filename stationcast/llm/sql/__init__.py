"""Independent DuckDB SQL reference queries, used to test the exactly specified output columns of the corpus jobs."""

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
