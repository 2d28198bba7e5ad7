"""Where lateness begins: late departures followed back through their aircraft's late inbound legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.breakdowns import CAUSE_SQL, dominant_cause
from tarmac.plans.common import tables
from tarmac.plans.enrichment import departure_frame
from tarmac.plans.features import INBOUND_LEG_DELAYS_SQL, aircraft_key, inbound_legs
from tarmac.presets import CAUSE_COLUMNS
from tarmac.sources.stages import checkpoint_stage

#: Minutes from which a departure counts as late.
LATE = 15


def follow_links(links: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``steps`` up to it, for chains of ``id`` -> ``up`` (NULL at a root).

    Every ``up`` must be an ``id`` itself, and links must not run in circles. Each pass
    doubles the distance that all rows have covered, so chains of n links take log2(n)
    joins of narrow rows; a pass is written before the next, and finished rows aren't
    joined again.
    """
    first = links.select("id", F.coalesce("up", "id").alias("root"), F.col("up").isNotNull().cast("int").alias("steps"),
                         F.col("up").isNull().alias("done"))
    reached = checkpoint_stage(first, "chain-links")
    while not reached.where("not done").isEmpty():
        ahead = reached.select(F.col("id").alias("root"), F.col("root").alias("further"), F.col("steps").alias("more"),
                               F.col("done").alias("there"))
        moved = reached.where("not done").join(ahead, "root").select(
            "id", F.col("further").alias("root"), (F.col("steps") + F.col("more")).alias("steps"), F.col("there").alias("done"))
        reached = checkpoint_stage(reached.where("done").unionByName(moved), "chain-links")
    return reached.drop("done")


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each late flight, its place in a chain of late legs and the flight where the chain began.

    A late flight continues the chain of its inbound leg if that leg was late too, and
    otherwise begins one. ``root_cause`` is the largest reported cause of the first delay.
    """
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    f = departure_frame(flights, airports, zones, carry=["DEST", "TAIL_NUM", "DEP_DELAY", "CANCELLED", *CAUSE_COLUMNS])
    late = checkpoint_stage(
        f.where((F.col("DEP_DELAY") >= LATE) & ~F.col("CANCELLED").eqNullSafe(1.0))
        .select("flight_id", F.col("ORIGIN").alias("root_origin"), F.col("DEP_DELAY").alias("root_delay"),
                dominant_cause().alias("root_cause")), "late-flights")
    legs = inbound_legs(f.drop(*CAUSE_COLUMNS).withColumn("aircraft", aircraft_key())).where(F.col("inbound_delay") >= LATE)
    links = late.select("flight_id").join(legs, "flight_id", "left")
    chains = follow_links(links.select(F.col("flight_id").alias("id"), F.col("inbound_flight_id").alias("up")))
    return (chains.join(late.withColumnRenamed("flight_id", "root"), "root")
            .select(F.col("id").alias("flight_id"), (F.col("steps") + 1).alias("leg"), F.col("root").alias("root_flight_id"),
                    "root_origin", "root_delay", "root_cause"))


DELAY_CHAINS_SQL = f"""
WITH RECURSIVE legs AS MATERIALIZED ({INBOUND_LEG_DELAYS_SQL}),
late AS MATERIALIZED (
  SELECT DISTINCT flight_id, ORIGIN, DEP_DELAY, {CAUSE_SQL} AS cause
  FROM flights WHERE DEP_DELAY >= {LATE} AND CANCELLED IS DISTINCT FROM 1),
links AS MATERIALIZED (
  SELECT late.flight_id, up.flight_id AS up
  FROM late JOIN legs USING (flight_id) LEFT JOIN late up ON up.flight_id = legs.inbound_flight_id),
chains AS (
  SELECT flight_id, 1 AS leg, flight_id AS root FROM links WHERE up IS NULL
  UNION ALL
  SELECT links.flight_id, leg + 1, root FROM links JOIN chains ON links.up = chains.flight_id)
SELECT chains.flight_id, leg, root AS root_flight_id, ORIGIN AS root_origin, DEP_DELAY AS root_delay, cause AS root_cause
FROM chains JOIN late ON late.flight_id = root
"""
