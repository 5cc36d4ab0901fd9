"""Customer dimension, built entirely from a declarative entity definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemill.functions.text import trim_to_null
from coursemill.plans.dimensions.definition import (
    CodeMap,
    EntityDefinition,
    Lookup,
    InputTable,
    build_entity,
    make_lookup_join,
)
from coursemill.schema import INT, LONG, STRING, TIMESTAMP, build_schema
from coursemill.sources.raw_zone import RawLocation
from coursemill.workspace import new_scratch_path

CUSTOMERS = InputTable(
    "customer",
    build_schema(c_custkey=LONG, c_name=STRING, c_nationkey=INT, c_mktsegment=STRING),
    ["c_custkey"],
)
ORDERS = InputTable(
    "orders",
    build_schema(
        o_orderkey=LONG, o_custkey=LONG, o_orderstatus=STRING, o_orderdate=TIMESTAMP
    ),
    ["o_orderkey"],
)
NATIONS = InputTable(
    "nation", build_schema(n_nationkey=INT, n_regionkey=INT), ["n_nationkey"]
)
REGIONS = InputTable(
    "region", build_schema(r_regionkey=INT, r_name=STRING), ["r_regionkey"]
)

SEGMENT_TO_SECTOR = {
    "AUTOMOBILE": "INDUSTRY",
    "MACHINERY": "INDUSTRY",
    "FURNITURE": "CONSUMER",
    "HOUSEHOLD": "CONSUMER",
}


def customer_definition() -> EntityDefinition:
    """Define the customer entity, with its sector, region and latest order status."""
    return EntityDefinition(
        source_id=9,
        inputs=[CUSTOMERS, ORDERS, NATIONS, REGIONS],
        join=make_lookup_join(
            CUSTOMERS,
            Lookup(
                ORDERS,
                on={"c_custkey": "o_custkey"},
                take=["o_orderstatus", "o_orderdate"],
                latest_by=["o_orderdate", "o_orderkey"],
            ),
            Lookup(NATIONS, on={"c_nationkey": "n_nationkey"}, take=["n_regionkey"]),
            Lookup(REGIONS, on={"n_regionkey": "r_regionkey"}, take=["r_name"]),
        ),
        columns={
            "customer_code": "c_custkey",
            "customer_name": trim_to_null("c_name"),
            "region_name": "r_name",
            "last_status": "o_orderstatus",
            "dt_oper": "o_orderdate",
        },
        code_maps={"sector": CodeMap("c_mktsegment", SEGMENT_TO_SECTOR)},
        keys={"customer_id": ["customer_code"]},
        target=build_schema(
            "customer_id",
            "customer_code",
            customer_id=STRING,
            customer_code=STRING,
            customer_name=STRING,
            sector=STRING,
            region_name=STRING,
            last_status=STRING,
            dt_oper=TIMESTAMP,
        ),
    )


def entity_build_from_definition(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    execution_id: int = 0,
) -> DataFrame:
    """Build the customer dimension using the generic entity pipeline."""
    output = output or new_scratch_path(spark, "customer-dimension")
    return build_entity(spark, raw, customer_definition(), output, execution_id).rows
