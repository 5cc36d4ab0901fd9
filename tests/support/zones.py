"""Helpers for writing small raw zones in tests."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coursemill.sources.feeds import FEEDS

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")

TABLE_COLUMNS = {
    **{
        feed.name: dict.fromkeys(feed.schema.names, TEXT)
        | {"change_id": LONG, "landed_at": TIME}
        for feed in FEEDS
    },
    "code_maps": {"map_name": TEXT, "raw_code": TEXT, "std_code": TEXT},
    "customer": {
        "c_custkey": LONG,
        "c_name": TEXT,
        "c_nationkey": INT,
        "c_mktsegment": TEXT,
    },
    "orders": {
        "o_orderkey": LONG,
        "o_custkey": LONG,
        "o_orderstatus": TEXT,
        "o_orderdate": TIME,
    },
    "nation": {"n_nationkey": INT, "n_regionkey": INT},
    "region": {"r_regionkey": INT, "r_name": TEXT},
}


def make_change(change_id, time="01/01/2024 00:00:00", landed="2024-01-01", **values):
    """Build a change record for any feed. Omitted columns are written as null."""
    timestamps = {
        "dt_atlz": time,
        "dt_insr": time,
        "landed_at": datetime.fromisoformat(landed),
    }
    return {"change_id": change_id, **timestamps, **values}


def append_file(zone, table, rows, without=()):
    """Append a Parquet file to a table and return the file's path."""
    table_dir = Path(zone) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    schema = pa.schema(
        {
            name: dtype
            for name, dtype in TABLE_COLUMNS[table].items()
            if name not in without
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_zone(zone_dir, **tables):
    """Write all tables and return the zone's path. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        append_file(zone_dir, table, tables.get(table, []))
    return str(zone_dir)


def read_table(zone, table):
    """Read a table's rows as dictionaries."""
    return pq.read_table(Path(zone) / f"{table}.parquet").to_pylist()


def list_data_files(directory):
    """Map the path of each Parquet file under a directory to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }
