"""Queries for role-based access control and data masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.feeds import CREW, FLIGHTS
from flightloom.operators import crew, masking
from flightloom.operators.frames import with_labels, union_all
from flightloom.operators.masking import ENGINEER_ROLE, READ_ONLY_ROLE, TRUSTED_ROLES
from flightloom.operators.star import StarBuilder
from flightloom.plans.catalog import Catalog
from flightloom.plans.curated import build_star
from flightloom.plans.publish import build_inventory, publish
from flightloom.plans.staging import build_staging
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import AS_OF, read_clean_feeds, create_scratch_warehouse
from flightloom.schema import CREW_FACT_COUNTS, DIM_CREW
from flightloom.session import concurrently, run_concurrently

# The relations that contain crew ids, and the query each role runs against them.
CREW_RELATIONS = (
    "raw.crew_assignments",
    "stg.clean_crew",
    "stg.rejected_crew",
    "curated.dim_crew",
    "curated.kpi_crew_utilization",
)
VISIBLE_CREW_IDS_SQL = """
    SELECT true AS allowed, count(*) AS row_count, count(DISTINCT crew_id) AS distinct_crew_ids,
           count_if(startswith(crew_id, 'CR')) AS matching_rows
    FROM {}"""


def mask_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crew dimension as seen by the engineer and read-only roles."""
    dim_crew = StarBuilder(
        spark, read_clean_feeds(spark, data_dir), [DIM_CREW.name]
    ).table(DIM_CREW.name)
    return masking.mask_per_role(dim_crew, [ENGINEER_ROLE, READ_ONLY_ROLE])


def masked_crew_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's top 20 crew members per role. Read-only users get a single total."""
    clean = read_clean_feeds(spark, data_dir)
    flight_counts = crew.flights_handled(clean(CREW), clean(FLIGHTS, "flight_id"))
    return crew.busiest_crew(flight_counts, [*TRUSTED_ROLES, READ_ONLY_ROLE])


def publish_for_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish copies for the engineer and read-only roles, and return their inventories."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_star(warehouse.curated, warehouse.raw_feeds(), AS_OF.year)
    inventories = concurrently(
        spark,
        lambda role: build_inventory(publish(warehouse, role), role),
        [ENGINEER_ROLE, READ_ONLY_ROLE],
    )
    return union_all(inventories.values())


def read_as_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crew tables once, and return the result of querying each one as each role."""
    warehouse = Warehouse.scratch(spark, "scratch_roles_")
    warehouse.attach_history(data_dir, [CREW, FLIGHTS])
    raw = warehouse.raw_feeds()
    run_concurrently(
        spark,
        lambda: build_staging(warehouse, raw, AS_OF.year, [CREW]),
        lambda: build_star(
            warehouse.curated, raw, AS_OF.year, [DIM_CREW.name, CREW_FACT_COUNTS]
        ),
    )
    catalog = Catalog.register(warehouse)

    def query_as_role(role: str, relation: str) -> DataFrame:
        query = VISIBLE_CREW_IDS_SQL.format(warehouse.catalog_prefix + relation)
        try:
            result = catalog.sql(query, role)
        except PermissionError:
            result = spark.range(1, numPartitions=1).select(
                F.lit(False).alias("allowed")
            )
        return with_labels(result, role=role, relation=relation)

    roles = (*TRUSTED_ROLES, READ_ONLY_ROLE, "GUEST")
    return union_all(
        query_as_role(role, relation) for role in roles for relation in CREW_RELATIONS
    )
