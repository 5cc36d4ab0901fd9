"""Reference SQL for job outputs, which DuckDB can run against the same tables.

A job's SQL spec is the ``.sql`` file with the same name, next to its code. It expresses the rules
as directly as possible, ignoring scalability, and the tests compare the job's output against it.

A spec may reference any other spec by name, as well as these views of each feed:

* ``<feed>_timed``: all rows, with the parsed ``changed_at``;
* ``<feed>_changes``: the same rows, deduplicated;
* ``<feed>_latest``: the latest change for each key;
* ``<feed>_live``: the latest changes, excluding deletes.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from coursemill.sources.feeds import FEEDS

FEED_VIEWS = {
    "{feed}_timed": r"""
        SELECT *, CASE
            WHEN regexp_full_match({time}, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d(\.\d{{1,3}})?')
            THEN try_strptime({time}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S.%f'])
        END AS changed_at
        FROM {rows}""",
    "{feed}_changes": "SELECT DISTINCT * FROM {feed}_timed",
    "{feed}_latest": """
        SELECT * FROM {feed}_timed
        WHERE list_count([{key}]) = len([{key}])
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {key} ORDER BY changed_at DESC NULLS LAST, change_id DESC
        )""",
    "{feed}_live": "SELECT * FROM {feed}_latest WHERE tp_oper IS DISTINCT FROM 'D'",
}


def build_sql_spec(name: str) -> str:
    """Return a job's SQL spec as a single query, with its dependencies as CTEs."""
    definitions = _load_sql_definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = re.sub("--.*", "", definitions[cte_name])
        for token in dict.fromkeys(re.findall(r"\w+", sql)):
            if token in definitions and token != cte_name and token not in ctes:
                add_cte(token)
        ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def has_sql_spec(name: str) -> bool:
    """Return whether a job has a SQL spec; approximate and model-based jobs do not."""
    return name in _load_sql_definitions()


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_files = Path(__file__).parent.rglob("*.sql")
    definitions = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}
    for feed in FEEDS:
        decoded_view = f"{feed.name}_decoded"
        params = {
            "feed": feed.name,
            "rows": decoded_view if decoded_view in definitions else feed.name,
            "key": ", ".join(feed.key),
            "time": feed.time_column,
        }
        for view, statement in FEED_VIEWS.items():
            definitions[view.format(**params)] = statement.format(**params)
    return definitions
